-- InterPro domain pairs carried together by at least five registry genes.
WITH i AS (SELECT * FROM __interpro_domains__ x)
SELECT a.interpro AS domain_a, b.interpro AS domain_b, count(*) AS n_genes
FROM i a JOIN i b ON a.hgnc_id = b.hgnc_id AND a.interpro < b.interpro
GROUP BY a.interpro, b.interpro HAVING count(*) >= 5

-- Per InterPro domain of registry genes: genes carrying it, those at neither end of a coding pair
-- with another gene, and their share.
WITH d AS (SELECT * FROM __interpro_domains__ x),
p AS (SELECT * FROM __coding_pairs__ y WHERE hgnc_gene_id <> hp_hgnc_gene_id),
paired AS (SELECT hgnc_gene_id AS hgnc_id FROM p UNION SELECT hp_hgnc_gene_id FROM p)
SELECT d.interpro, count(*) AS n_genes,
       count(*) FILTER (WHERE d.hgnc_id NOT IN (SELECT hgnc_id FROM paired WHERE hgnc_id IS NOT NULL)) AS n_singletons,
       count(*) FILTER (WHERE d.hgnc_id NOT IN (SELECT hgnc_id FROM paired WHERE hgnc_id IS NOT NULL)) / count(*) AS singleton_share
FROM d GROUP BY d.interpro

-- Connected gene families over pairs with both identities of at least 40.
WITH RECURSIVE p AS (__coding_pairs__),
e AS (SELECT hgnc_gene_id AS a, hp_hgnc_gene_id AS b FROM p
      WHERE hp_perc_id >= 40 AND hp_perc_id_r1 >= 40 AND hgnc_gene_id <> hp_hgnc_gene_id
      UNION SELECT hp_hgnc_gene_id, hgnc_gene_id FROM p
      WHERE hp_perc_id >= 40 AND hp_perc_id_r1 >= 40 AND hgnc_gene_id <> hp_hgnc_gene_id),
reach(a, b) AS (SELECT hgnc_id, hgnc_id FROM registry UNION SELECT r.a, e.b FROM reach r JOIN e ON e.a = r.b),
fam AS (SELECT a AS hgnc_id, min(b) AS family_id FROM reach GROUP BY a)
SELECT hgnc_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size FROM fam

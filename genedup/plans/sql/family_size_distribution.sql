-- Families per size at identity 40.
SELECT family_size, count(*) AS n_families, family_size * count(*) AS n_genes
FROM (SELECT DISTINCT family_id, family_size FROM __paralog_families__ f) GROUP BY family_size

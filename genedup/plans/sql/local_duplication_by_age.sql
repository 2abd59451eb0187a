-- Share of pairs on one chromosome per age, against all pairs of the genes of that age.
WITH c AS (SELECT hsapiens_paralog_ensembl_gene AS id, min(hsapiens_paralog_chromosome) AS chromosome FROM homologs
           WHERE hsapiens_paralog_chromosome IN ('X', 'Y', 'MT')
              OR hsapiens_paralog_chromosome IN (SELECT CAST(i AS VARCHAR) FROM range(1, 23) t(i))
           GROUP BY id HAVING count(DISTINCT hsapiens_paralog_chromosome) = 1),
g AS (SELECT hgnc_id, chromosome FROM registry JOIN c ON c.id = ensembl_gene_id WHERE ensembl_gene_id <> ''),
p AS (SELECT DISTINCT hp_subtype_ordinal AS age, least(hgnc_gene_id, hp_hgnc_gene_id) AS a, greatest(hgnc_gene_id, hp_hgnc_gene_id) AS b
      FROM __coding_pairs__ q WHERE hgnc_gene_id <> hp_hgnc_gene_id),
k AS (SELECT p.*, x.chromosome AS ca, y.chromosome AS cb FROM p JOIN g x ON x.hgnc_id = a JOIN g y ON y.hgnc_id = b),
e AS (SELECT age, a AS gene, ca AS chromosome FROM k UNION SELECT age, b, cb FROM k),
w AS (SELECT x.age, count(*) FILTER (WHERE x.chromosome = y.chromosome) / count(*) AS expected
      FROM e x JOIN e y ON x.age IS NOT DISTINCT FROM y.age AND x.gene < y.gene GROUP BY x.age)
SELECT k.age AS hp_subtype_ordinal, count(*) AS n_pairs, count(*) FILTER (WHERE ca = cb) AS n_same,
       count(*) FILTER (WHERE ca = cb) / count(*) AS share, any_value(expected) AS expected
FROM k JOIN w ON k.age IS NOT DISTINCT FROM w.age GROUP BY k.age

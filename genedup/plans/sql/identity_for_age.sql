-- Identity of each pair against the median and the median absolute deviation of its age.
WITH r AS (SELECT hgnc_gene_id, hp_hgnc_gene_id, hp_subtype_ordinal, max(least(hp_perc_id, hp_perc_id_r1)) AS identity
           FROM __coding_pairs__ p
           WHERE hgnc_gene_id <> hp_hgnc_gene_id AND hp_perc_id IS NOT NULL AND hp_perc_id_r1 IS NOT NULL GROUP BY ALL),
m AS (SELECT *, median(identity) OVER (PARTITION BY hp_subtype_ordinal) AS age_median FROM r),
s AS (SELECT *, median(abs(identity - age_median)) OVER (PARTITION BY hp_subtype_ordinal) AS spread FROM m)
SELECT *, CASE WHEN spread <> 0 THEN (identity - age_median) / spread END AS deviation FROM s

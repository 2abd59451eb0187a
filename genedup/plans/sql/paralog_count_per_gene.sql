-- Distinct paralog genes and numeric age range per registry gene.
SELECT r.hgnc_id, coalesce(c.paralog_count, 0) AS paralog_count, c.oldest_age, c.youngest_age
FROM registry r LEFT JOIN (
    SELECT hgnc_gene_id, count(DISTINCT hp_hgnc_gene_id) AS paralog_count,
           min(TRY_CAST(hp_subtype_ordinal AS INTEGER)) AS oldest_age,
           max(TRY_CAST(hp_subtype_ordinal AS INTEGER)) AS youngest_age
    FROM __coding_pairs__ p GROUP BY hgnc_gene_id) c ON c.hgnc_gene_id = r.hgnc_id

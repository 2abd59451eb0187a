-- The ten genes with the most distinct paralog genes, with their share of all pair rows.
SELECT CAST(row_number() OVER (ORDER BY paralog_count DESC, hgnc_id) AS INTEGER) AS rank, hgnc_id, paralog_count,
       paralog_count / (SELECT count(*) FROM __coding_pairs__ q) AS share
FROM __paralog_count_per_gene__ c
ORDER BY paralog_count DESC, hgnc_id LIMIT 10

-- Homolog rows with blanks and NaN as null, impossible identities set aside, repeats removed.
WITH h AS (
    SELECT nullif(ensembl_gene_id, '') AS ensembl_gene_id, nullif(external_gene_name, '') AS external_gene_name,
           nullif(hsapiens_paralog_ensembl_gene, '') AS hp_ensembl_gene,
           nullif(hsapiens_paralog_associated_gene_name, '') AS hp_associated_gene_name,
           nullif(hsapiens_paralog_chromosome, '') AS hp_chromosome,
           nullif(hsapiens_paralog_subtype, '') AS hp_subtype,
           nullif(hsapiens_paralog_orthology_type, '') AS hp_orthology_type,
           CASE WHEN isnan(hsapiens_paralog_perc_id) THEN NULL ELSE hsapiens_paralog_perc_id END AS hp_perc_id,
           CASE WHEN isnan(hsapiens_paralog_perc_id_r1) THEN NULL ELSE hsapiens_paralog_perc_id_r1 END AS hp_perc_id_r1,
           hsapiens_paralog_paralogy_confidence AS hp_paralogy_confidence
    FROM homologs)
SELECT DISTINCT * FROM h
WHERE NOT coalesce(hp_perc_id < 0 OR hp_perc_id > 100, false)
  AND NOT coalesce(hp_perc_id_r1 < 0 OR hp_perc_id_r1 > 100, false)

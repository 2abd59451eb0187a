-- Every homolog row with both ends as registry ids; unmatched ends stay null (DuckDB dialect).
WITH reg AS (SELECT hgnc_id, ensembl_gene_id FROM registry WHERE ensembl_gene_id IS NOT NULL AND ensembl_gene_id <> '')
SELECT h.ensembl_gene_id, a.hgnc_id AS hgnc_gene_id, h.external_gene_name,
       h.hsapiens_paralog_ensembl_gene AS hp_ensembl_gene, b.hgnc_id AS hp_hgnc_gene_id,
       h.hsapiens_paralog_associated_gene_name AS hp_associated_gene_name,
       h.hsapiens_paralog_subtype AS hp_subtype, h.hsapiens_paralog_orthology_type AS hp_orthology_type,
       CASE WHEN isnan(h.hsapiens_paralog_perc_id) THEN NULL ELSE h.hsapiens_paralog_perc_id END AS hp_perc_id,
       CASE WHEN isnan(h.hsapiens_paralog_perc_id_r1) THEN NULL ELSE h.hsapiens_paralog_perc_id_r1 END AS hp_perc_id_r1,
       h.hsapiens_paralog_paralogy_confidence AS hp_paralogy_confidence
FROM homologs h
LEFT JOIN reg a ON a.ensembl_gene_id = h.ensembl_gene_id
LEFT JOIN reg b ON b.ensembl_gene_id = h.hsapiens_paralog_ensembl_gene

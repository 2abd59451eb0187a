-- Distinct coding homolog rows per paralog chromosome.
WITH reg AS (SELECT ensembl_gene_id FROM registry WHERE ensembl_gene_id IS NOT NULL AND ensembl_gene_id <> ''),
h AS (
    SELECT DISTINCT ensembl_gene_id, external_gene_name, hsapiens_paralog_ensembl_gene,
           hsapiens_paralog_associated_gene_name, hsapiens_paralog_chromosome, hsapiens_paralog_subtype,
           hsapiens_paralog_orthology_type,
           CASE WHEN isnan(hsapiens_paralog_perc_id) THEN NULL ELSE hsapiens_paralog_perc_id END,
           CASE WHEN isnan(hsapiens_paralog_perc_id_r1) THEN NULL ELSE hsapiens_paralog_perc_id_r1 END,
           hsapiens_paralog_paralogy_confidence
    FROM homologs
    WHERE ensembl_gene_id IN (SELECT ensembl_gene_id FROM reg)
      AND hsapiens_paralog_ensembl_gene IN (SELECT ensembl_gene_id FROM reg))
SELECT hsapiens_paralog_chromosome AS chromosome,
       coalesce(hsapiens_paralog_chromosome IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15',
                 '16','17','18','19','20','21','22','X','Y','MT'), false) AS main,
       count(*) AS n_rows
FROM h GROUP BY hsapiens_paralog_chromosome

-- Homolog rows that occur more than once.
SELECT ensembl_gene_id, hsapiens_paralog_ensembl_gene, count(*) AS copies
FROM homologs GROUP BY ensembl_gene_id, external_gene_name, hsapiens_paralog_ensembl_gene, hsapiens_paralog_associated_gene_name, hsapiens_paralog_chromosome, hsapiens_paralog_subtype, hsapiens_paralog_orthology_type, hsapiens_paralog_perc_id, hsapiens_paralog_perc_id_r1, hsapiens_paralog_paralogy_confidence HAVING count(*) > 1

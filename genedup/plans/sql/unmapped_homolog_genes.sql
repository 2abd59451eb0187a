-- Ensembl ids in the homologs that the registry does not hold, with row counts per end.
WITH ids AS (
    SELECT ensembl_gene_id AS id FROM homologs
    UNION SELECT hsapiens_paralog_ensembl_gene FROM homologs)
SELECT id AS ensembl_id,
       (SELECT count(*) FROM homologs h WHERE h.ensembl_gene_id = ids.id) AS n_as_source,
       (SELECT count(*) FROM homologs h WHERE h.hsapiens_paralog_ensembl_gene = ids.id) AS n_as_paralog
FROM ids
WHERE id IS NOT NULL AND id <> ''
  AND id NOT IN (SELECT ensembl_gene_id FROM registry WHERE ensembl_gene_id IS NOT NULL)

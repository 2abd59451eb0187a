-- Registry rows that would break id mapping, one row per (gene, issue).
WITH shared AS (SELECT ensembl_gene_id FROM registry WHERE ensembl_gene_id IS NOT NULL AND ensembl_gene_id <> ''
                GROUP BY ensembl_gene_id HAVING count(*) > 1)
SELECT hgnc_id, 'missing_ensembl' AS issue, NULL::VARCHAR AS detail FROM registry
  WHERE ensembl_gene_id IS NULL OR ensembl_gene_id = ''
UNION ALL SELECT hgnc_id, 'missing_entrez', NULL FROM registry WHERE entrez_id IS NULL
UNION ALL SELECT hgnc_id, 'shared_ensembl', ensembl_gene_id FROM registry WHERE ensembl_gene_id IN (SELECT * FROM shared)
UNION ALL SELECT hgnc_id, 'bad_id', NULL FROM registry WHERE NOT regexp_full_match(hgnc_id, 'HGNC:[0-9]+')

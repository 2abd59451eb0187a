-- Rows and distinct genes per UTC calendar month and branch.
SELECT date_trunc('month', annotated_at AT TIME ZONE 'UTC') AS month, ontology, count(*) AS n_rows,
       count(DISTINCT entrez_id) AS n_genes
FROM go_annotations WHERE annotated_at IS NOT NULL GROUP BY ALL

-- Rows and newly annotated genes per UTC year and branch.
WITH r AS (SELECT entrez_id, ontology, annotated_at AT TIME ZONE 'UTC' AS ts FROM go_annotations
           WHERE annotated_at IS NOT NULL),
f AS (SELECT entrez_id, ontology, min(ts) AS first_at FROM r WHERE entrez_id IS NOT NULL GROUP BY entrez_id, ontology),
c AS (SELECT CAST(year(ts) AS INTEGER) AS year, ontology, count(*) AS n_rows FROM r GROUP BY ALL),
nw AS (SELECT CAST(year(first_at) AS INTEGER) AS year, ontology, count(*) AS n FROM f GROUP BY ALL)
SELECT c.year, c.ontology, c.n_rows, coalesce(nw.n, 0) AS n_new_genes
FROM c LEFT JOIN nw ON nw.year = c.year AND nw.ontology IS NOT DISTINCT FROM c.ontology

-- Rows and genes per branch and evidence code with the share of the branch's rows.
SELECT ontology, evidence, count(*) AS n_rows, count(DISTINCT entrez_id) AS n_genes,
       count(*) / sum(count(*)) OVER (PARTITION BY ontology) AS share
FROM go_annotations GROUP BY ontology, evidence

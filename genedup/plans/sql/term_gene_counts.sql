-- Distinct genes annotated to each term or a descendant, all evidence and non-electronic only.
WITH c AS (__ancestor_closure__),
a AS (SELECT b.* FROM __load_branch_annotations__ b
      WHERE EXISTS (SELECT 1 FROM c WHERE c.distance = 0 AND c.ontology = b.ontology AND c.term = b.term))
SELECT c.ontology, c.ancestor AS term, count(DISTINCT a.entrez_id) AS n_genes,
       count(DISTINCT a.entrez_id) FILTER (WHERE a.evidence IS NULL OR a.evidence <> 'IEA') AS n_genes_non_iea
FROM a JOIN c ON c.ontology = a.ontology AND c.term = a.term
GROUP BY c.ontology, c.ancestor

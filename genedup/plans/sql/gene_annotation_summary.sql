-- Per gene and branch: distinct terms, non-electronic terms, first annotation time.
SELECT entrez_id, ontology, count(DISTINCT term) AS n_terms,
       count(DISTINCT term) FILTER (WHERE evidence IS NULL OR evidence <> 'IEA') AS n_terms_non_iea,
       min(annotated_at) AS first_at
FROM go_annotations WHERE ontology IN ('BP', 'MF', 'CC') AND entrez_id IS NOT NULL AND term IS NOT NULL
GROUP BY entrez_id, ontology

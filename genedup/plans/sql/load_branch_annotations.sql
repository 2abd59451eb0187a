-- Distinct gene-to-term annotations of the three branches with gene and term present.
SELECT DISTINCT entrez_id, term, evidence, ontology FROM go_annotations
WHERE ontology IN ('BP', 'MF', 'CC') AND entrez_id IS NOT NULL AND term IS NOT NULL

-- Annotation rows whose term is not in its branch's graph.
WITH t AS (SELECT ontology, term FROM __ancestor_closure__ c WHERE distance = 0),
o AS (SELECT ontology, term, count(*) AS n_rows, count(DISTINCT entrez_id) AS n_genes FROM go_annotations a
      WHERE term IS NOT NULL AND NOT EXISTS (SELECT 1 FROM t WHERE t.ontology = a.ontology AND t.term = a.term)
      GROUP BY ontology, term)
SELECT o.ontology, o.term, o.n_rows, o.n_genes, g.term IS NOT NULL AS known, g.is_obsolete AS obsolete
FROM o LEFT JOIN go_terms g ON g.term = o.term

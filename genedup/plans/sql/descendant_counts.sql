-- Distinct other terms below each term.
SELECT ontology, ancestor AS term, count(*) FILTER (WHERE term <> ancestor) AS n_descendants
FROM __ancestor_closure__ c GROUP BY ontology, ancestor

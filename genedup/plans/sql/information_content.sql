-- Information content per term from annotations on it and its descendants (IEA included).
WITH c AS (__ancestor_closure__),
a AS (SELECT b.* FROM __load_branch_annotations__ b
      WHERE EXISTS (SELECT 1 FROM c WHERE c.distance = 0 AND c.ontology = b.ontology AND c.term = b.term)),
n AS (SELECT c.ontology, c.ancestor AS term, count(*) AS n FROM a JOIN c ON c.ontology = a.ontology AND c.term = a.term
      GROUP BY c.ontology, c.ancestor),
tot AS (SELECT ontology, count(*) AS total FROM a GROUP BY ontology),
ic AS (SELECT n.ontology, n.term, n.n, ln(tot.total / n.n) AS ic FROM n JOIN tot ON tot.ontology = n.ontology)
SELECT ontology, term, n, ic,
       CASE WHEN max(ic) OVER (PARTITION BY ontology) > 0 THEN ic / max(ic) OVER (PARTITION BY ontology) END AS ic_norm
FROM ic

-- Edges and terms that break the graph's assumptions.
WITH e AS (SELECT DISTINCT ontology, term, parent FROM go_edges),
x AS (SELECT e.ontology, e.term, e.parent, t.ontology AS t_ont, p.ontology AS p_ont
      FROM e LEFT JOIN go_terms t ON t.term = e.term LEFT JOIN go_terms p ON p.term = e.parent),
c AS (__ancestor_closure__)
SELECT 'unknown_term' AS issue, ontology, term, parent FROM x WHERE t_ont IS NULL
UNION ALL SELECT 'unknown_parent', ontology, term, parent FROM x WHERE p_ont IS NULL
UNION ALL SELECT 'branch_mismatch', ontology, term, parent FROM x WHERE t_ont <> ontology OR p_ont <> ontology
UNION ALL SELECT 'self_loop', ontology, term, parent FROM x WHERE term = parent
UNION ALL SELECT DISTINCT 'repeated_edge', ontology, term, parent FROM (
    SELECT ontology, term, parent FROM go_edges GROUP BY ontology, term, parent, relation HAVING count(*) > 1)
UNION ALL SELECT DISTINCT 'on_cycle', e.ontology, e.term, NULL FROM e
    JOIN c ON c.ontology = e.ontology AND c.term = e.parent AND c.ancestor = e.term

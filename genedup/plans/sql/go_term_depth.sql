-- Shortest and longest path from each term to a root; longest is null for terms that reach a cycle.
WITH RECURSIVE e AS (SELECT DISTINCT ontology, term, parent FROM go_edges),
c AS (__ancestor_closure__),
nodes AS (SELECT ontology, term FROM c WHERE distance = 0),
roots AS (SELECT n.ontology, n.term FROM nodes n
          WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.ontology = n.ontology AND e.term = n.term)),
cyc AS (SELECT DISTINCT e.ontology, e.term FROM e
        JOIN c ON c.ontology = e.ontology AND c.term = e.parent AND c.ancestor = e.term),
tainted AS (SELECT DISTINCT c.ontology, c.term FROM c JOIN cyc ON cyc.ontology = c.ontology AND cyc.term = c.ancestor),
clean AS (SELECT e.* FROM e WHERE NOT EXISTS (
          SELECT 1 FROM tainted t WHERE t.ontology = e.ontology AND t.term = e.term)),
up(ontology, term, d) AS (
    SELECT ontology, term, 0 FROM roots
    UNION
    SELECT k.ontology, k.term, up.d + 1 FROM up JOIN clean k ON k.ontology = up.ontology AND k.parent = up.term),
mind AS (SELECT c.ontology, c.term, min(c.distance) AS md FROM c
         JOIN roots r ON r.ontology = c.ontology AND r.term = c.ancestor GROUP BY c.ontology, c.term),
maxd AS (SELECT ontology, term, max(d) AS xd FROM up GROUP BY ontology, term)
SELECT n.ontology, n.term, CAST(mind.md AS INTEGER) AS min_depth,
       CAST(CASE WHEN t.term IS NULL THEN maxd.xd END AS INTEGER) AS max_depth
FROM nodes n
LEFT JOIN mind ON mind.ontology = n.ontology AND mind.term = n.term
LEFT JOIN maxd ON maxd.ontology = n.ontology AND maxd.term = n.term
LEFT JOIN tainted t ON t.ontology = n.ontology AND t.term = n.term

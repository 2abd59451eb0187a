-- Every ancestor of every term with the shortest distance: all walks up to the node count, then the minimum.
WITH RECURSIVE e AS (SELECT DISTINCT ontology, term, parent FROM go_edges),
nodes AS (SELECT ontology, term FROM e UNION SELECT ontology, parent FROM e),
bound AS (SELECT count(*) AS n FROM nodes),
walk(ontology, term, ancestor, d) AS (
    SELECT ontology, term, term, 0 FROM nodes
    UNION
    SELECT w.ontology, w.term, e.parent, w.d + 1
    FROM walk w JOIN e ON e.ontology = w.ontology AND e.term = w.ancestor
    WHERE w.d < (SELECT n FROM bound))
SELECT ontology, term, ancestor, CAST(min(d) AS INTEGER) AS distance FROM walk GROUP BY ontology, term, ancestor

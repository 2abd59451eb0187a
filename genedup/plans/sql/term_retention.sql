-- How often both genes of a duplicate pair carry a term when one does.
WITH c AS (__ancestor_closure__),
h AS (SELECT DISTINCT c.ontology, s.entrez_id, c.ancestor AS term FROM __gene_term_sets__ s
      JOIN c ON c.ontology = s.ontology AND c.term = s.term),
u AS (SELECT DISTINCT least(entrez_gene, entrez_paralog) AS a, greatest(entrez_gene, entrez_paralog) AS b FROM __entrez_pairs__ e
      WHERE entrez_gene <> entrez_paralog),
g AS (SELECT DISTINCT ontology, entrez_id FROM h),
p AS (SELECT x.ontology, a, b FROM u JOIN g x ON x.entrez_id = a JOIN g y ON y.entrez_id = b AND y.ontology = x.ontology),
n AS (SELECT ontology, count(*) AS n_pairs FROM p GROUP BY ontology),
o AS (SELECT p.ontology, a, b, term FROM p JOIN h ON h.ontology = p.ontology AND h.entrez_id = a
      UNION ALL SELECT p.ontology, a, b, term FROM p JOIN h ON h.ontology = p.ontology AND h.entrez_id = b),
t AS (SELECT ontology, a, b, term, count(*) AS carriers FROM o GROUP BY ALL),
r AS (SELECT ontology, term, count(*) AS n_either, count(*) FILTER (WHERE carriers = 2) AS n_both FROM t GROUP BY ontology, term)
SELECT ontology, term, n_either, n_both, n_both / n_either AS retention,
       ((n_either + n_both) / (2 * n_pairs)) / (2 - (n_either + n_both) / (2 * n_pairs)) AS expected
FROM r JOIN n USING (ontology)

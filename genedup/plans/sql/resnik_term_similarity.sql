-- Resnik similarity of every term pair the scorable Entrez pairs need, by joining both closures.
WITH c AS (__ancestor_closure__),
ic AS (__information_content__),
gts AS (SELECT g.* FROM __gene_term_sets__ g
        WHERE EXISTS (SELECT 1 FROM c WHERE c.distance = 0 AND c.ontology = g.ontology AND c.term = g.term)),
ep AS (SELECT DISTINCT entrez_gene, entrez_paralog FROM __entrez_pairs__ p
       WHERE entrez_gene IS NOT NULL AND entrez_paralog IS NOT NULL AND entrez_gene <> entrez_paralog),
tp AS (SELECT DISTINCT a.ontology, a.term AS term_a, b.term AS term_b FROM ep
       JOIN gts a ON a.entrez_id = ep.entrez_gene
       JOIN gts b ON b.entrez_id = ep.entrez_paralog AND b.ontology = a.ontology),
best AS (SELECT tp.ontology, tp.term_a, tp.term_b, max(ic.ic_norm) AS s FROM tp
         JOIN c ca ON ca.ontology = tp.ontology AND ca.term = tp.term_a
         JOIN c cb ON cb.ontology = tp.ontology AND cb.term = tp.term_b AND cb.ancestor = ca.ancestor
         JOIN ic ON ic.ontology = tp.ontology AND ic.term = ca.ancestor
         GROUP BY tp.ontology, tp.term_a, tp.term_b),
defined AS (SELECT ontology FROM ic GROUP BY ontology HAVING max(ic) > 0)
SELECT tp.ontology, tp.term_a, tp.term_b,
       CASE WHEN tp.ontology IN (SELECT ontology FROM defined) THEN coalesce(best.s, 0) END AS sim
FROM tp LEFT JOIN best ON best.ontology = tp.ontology AND best.term_a = tp.term_a AND best.term_b = tp.term_b

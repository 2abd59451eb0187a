-- The common ancestor with the largest IC (ties to the smallest id) of each needed term pair.
WITH c AS (__ancestor_closure__),
ic AS (__information_content__),
tp AS (SELECT ontology, term_a, term_b FROM __resnik_term_similarity__ r WHERE sim > 0),
cand AS (SELECT tp.ontology, tp.term_a, tp.term_b, ca.ancestor, ic.ic, ic.ic_norm,
                row_number() OVER (PARTITION BY tp.ontology, tp.term_a, tp.term_b ORDER BY ic.ic DESC, ca.ancestor) AS k
         FROM tp
         JOIN c ca ON ca.ontology = tp.ontology AND ca.term = tp.term_a
         JOIN c cb ON cb.ontology = tp.ontology AND cb.term = tp.term_b AND cb.ancestor = ca.ancestor
         JOIN ic ON ic.ontology = tp.ontology AND ic.term = ca.ancestor)
SELECT ontology, term_a, term_b, ancestor AS mica, ic_norm FROM cand WHERE k = 1

-- Best-match average per Entrez pair and branch over the full term-by-term product.
WITH c AS (__ancestor_closure__),
rs AS (__resnik_term_similarity__),
gts AS (SELECT g.* FROM __gene_term_sets__ g
        WHERE EXISTS (SELECT 1 FROM c WHERE c.distance = 0 AND c.ontology = g.ontology AND c.term = g.term)),
ep AS (SELECT DISTINCT entrez_gene, entrez_paralog FROM __entrez_pairs__ p
       WHERE entrez_gene IS NOT NULL AND entrez_paralog IS NOT NULL AND entrez_gene <> entrez_paralog),
prod AS (SELECT ep.entrez_gene, ep.entrez_paralog, a.ontology, a.term AS s, b.term AS t, rs.sim FROM ep
         JOIN gts a ON a.entrez_id = ep.entrez_gene
         JOIN gts b ON b.entrez_id = ep.entrez_paralog AND b.ontology = a.ontology
         JOIN rs ON rs.ontology = a.ontology AND rs.term_a = a.term AND rs.term_b = b.term
         WHERE rs.sim IS NOT NULL),
ha AS (SELECT entrez_gene, entrez_paralog, ontology, s, max(sim) AS m FROM prod GROUP BY ALL),
hb AS (SELECT entrez_gene, entrez_paralog, ontology, t, max(sim) AS m FROM prod GROUP BY ALL),
sa AS (SELECT entrez_gene, entrez_paralog, ontology, sum(m) AS total, count(*) AS n FROM ha GROUP BY ALL),
sb AS (SELECT entrez_gene, entrez_paralog, ontology, sum(m) AS total, count(*) AS n FROM hb GROUP BY ALL)
SELECT sa.entrez_gene, sa.entrez_paralog, sa.ontology, (sa.total + sb.total) / (sa.n + sb.n) AS score
FROM sa JOIN sb ON sb.entrez_gene = sa.entrez_gene AND sb.entrez_paralog = sa.entrez_paralog
               AND sb.ontology = sa.ontology

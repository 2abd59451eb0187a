-- Terms carried more often than by chance by genes with a close duplicate.
WITH c AS (__ancestor_closure__),
close AS (SELECT DISTINCT hgnc_gene_id FROM __coding_pairs__ p
          WHERE hgnc_gene_id <> hp_hgnc_gene_id AND hp_perc_id >= 50 AND hp_perc_id_r1 >= 50),
g AS (SELECT r.entrez_id, bool_or(close.hgnc_gene_id IS NOT NULL) AS close
      FROM registry r LEFT JOIN close ON close.hgnc_gene_id = r.hgnc_id GROUP BY r.entrez_id),
a AS (SELECT DISTINCT c.ontology, c.ancestor AS term, g.entrez_id, g.close
      FROM __load_branch_annotations__ b JOIN g ON g.entrez_id = b.entrez_id
      JOIN c ON c.ontology = b.ontology AND c.term = b.term),
n AS (SELECT ontology, count(DISTINCT entrez_id) AS total, count(DISTINCT entrez_id) FILTER (WHERE close) AS marked FROM a GROUP BY ontology),
t AS (SELECT ontology, term, count(*) AS n_genes, count(*) FILTER (WHERE close) AS n_close FROM a GROUP BY ontology, term),
p AS (SELECT t.*, n_genes * marked / total AS expected,
             list_sum([exp(lgamma(marked + 1) - lgamma(i + 1) - lgamma(marked - i + 1)
                           + lgamma(total - marked + 1) - lgamma(n_genes - i + 1) - lgamma(total - marked - n_genes + i + 1)
                           - lgamma(total + 1) + lgamma(n_genes + 1) + lgamma(total - n_genes + 1))
                       for i in range(greatest(n_close, n_genes - total + marked), least(n_genes, marked) + 1)]) AS p_value
      FROM t JOIN n USING (ontology)),
r AS (SELECT *, p_value * count(*) OVER (PARTITION BY ontology) / count(*) OVER (PARTITION BY ontology ORDER BY round(p_value, 12)) AS q FROM p)
SELECT ontology, term, n_genes, n_close, expected, p_value,
       min(q) OVER (PARTITION BY ontology ORDER BY round(p_value, 12) DESC) AS q_value
FROM r

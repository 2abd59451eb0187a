-- Mean score of coding pair rows (repeats kept) per age and branch.
WITH bma AS (__best_match_average__),
rows_ AS (SELECT p.hp_subtype_ordinal, a.entrez_id AS entrez_gene, b.entrez_id AS entrez_paralog
          FROM __coding_pairs__ p
          JOIN registry a ON a.hgnc_id = p.hgnc_gene_id
          JOIN registry b ON b.hgnc_id = p.hp_hgnc_gene_id)
SELECT r.hp_subtype_ordinal, s.ontology, count(*) AS n_pairs, avg(s.score) AS mean_score
FROM rows_ r JOIN bma s ON s.entrez_gene = r.entrez_gene AND s.entrez_paralog = r.entrez_paralog
GROUP BY r.hp_subtype_ordinal, s.ontology

-- Mean score of coding pair rows (repeats kept) per ten-point forward-identity bin and branch.
WITH bma AS (__best_match_average__),
rows_ AS (SELECT CAST(CASE WHEN p.hp_perc_id = 100 THEN 90 ELSE floor(p.hp_perc_id / 10) * 10 END AS INTEGER) AS bin,
                 a.entrez_id AS entrez_gene, b.entrez_id AS entrez_paralog
          FROM __coding_pairs__ p
          JOIN registry a ON a.hgnc_id = p.hgnc_gene_id
          JOIN registry b ON b.hgnc_id = p.hp_hgnc_gene_id
          WHERE p.hp_perc_id IS NOT NULL)
SELECT r.bin, s.ontology, count(*) AS n_pairs, avg(s.score) AS mean_score
FROM rows_ r JOIN bma s ON s.entrez_gene = r.entrez_gene AND s.entrez_paralog = r.entrez_paralog
GROUP BY r.bin, s.ontology

-- Per gene and branch: scored paralog genes, mean and largest score.
SELECT entrez_gene, ontology, count(DISTINCT entrez_paralog) AS paralog_count, avg(score) AS mean_score,
       max(score) AS max_score
FROM __best_match_average__ b GROUP BY entrez_gene, ontology

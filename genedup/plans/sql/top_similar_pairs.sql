-- The 100 pairs with the highest process-branch similarity. Scores are compared at 10 decimals so that a
-- pair and its reverse, equal up to float summation order, tie and fall back to the id order.
SELECT CAST(row_number() OVER (ORDER BY round(sim_bp, 10) DESC, entrez_gene, entrez_paralog) AS INTEGER) AS rank,
       entrez_gene, entrez_paralog, sim_bp
FROM __pair_go_similarity__ s WHERE sim_bp IS NOT NULL
ORDER BY round(sim_bp, 10) DESC, entrez_gene, entrez_paralog LIMIT 100

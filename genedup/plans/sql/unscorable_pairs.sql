-- Pairs with no score in any branch, with the first reason that applies.
SELECT entrez_gene, entrez_paralog,
       CASE WHEN entrez_gene IS NULL OR entrez_paralog IS NULL THEN 'null_end'
            WHEN entrez_gene = entrez_paralog THEN 'same_gene' ELSE 'no_terms' END AS reason
FROM __pair_go_similarity__ s WHERE sim_bp IS NULL AND sim_mf IS NULL AND sim_cc IS NULL

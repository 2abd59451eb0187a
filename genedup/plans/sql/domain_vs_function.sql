-- Per age, Pearson correlation of Pfam Jaccard overlap with process-branch similarity over coding
-- pair rows (repeats kept) that have both.
WITH bma AS (SELECT * FROM __best_match_average__ b WHERE ontology = 'BP'),
jac AS (SELECT * FROM __pair_pfam_jaccard__ j WHERE jaccard IS NOT NULL),
rows_ AS (SELECT p.hp_subtype_ordinal, j.jaccard, s.score
          FROM __coding_pairs__ p
          JOIN registry a ON a.hgnc_id = p.hgnc_gene_id
          JOIN registry b ON b.hgnc_id = p.hp_hgnc_gene_id
          JOIN jac j ON j.hgnc_gene_id = p.hgnc_gene_id AND j.hp_hgnc_gene_id = p.hp_hgnc_gene_id
          JOIN bma s ON s.entrez_gene = a.entrez_id AND s.entrez_paralog = b.entrez_id)
SELECT hp_subtype_ordinal, count(*) AS n_pairs, avg(jaccard) AS mean_jaccard, avg(score) AS mean_score,
       CASE WHEN stddev_pop(jaccard) > 0 AND stddev_pop(score) > 0
            THEN covar_pop(jaccard, score) / (stddev_pop(jaccard) * stddev_pop(score)) END AS correlation
FROM rows_ GROUP BY hp_subtype_ordinal

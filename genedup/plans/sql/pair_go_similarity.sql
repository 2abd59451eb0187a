-- Every Entrez pair with its score in each branch, null where the branch cannot score it.
WITH bma AS (__best_match_average__)
SELECT p.entrez_gene, p.entrez_paralog,
       max(CASE WHEN b.ontology = 'BP' THEN b.score END) AS sim_bp,
       max(CASE WHEN b.ontology = 'MF' THEN b.score END) AS sim_mf,
       max(CASE WHEN b.ontology = 'CC' THEN b.score END) AS sim_cc
FROM __entrez_pairs__ p
LEFT JOIN bma b ON b.entrez_gene = p.entrez_gene AND b.entrez_paralog = p.entrez_paralog
GROUP BY p.entrez_gene, p.entrez_paralog

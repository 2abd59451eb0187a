-- Distinct directed coding pairs in Entrez ids; null ends kept.
SELECT DISTINCT a.entrez_id AS entrez_gene, b.entrez_id AS entrez_paralog
FROM __coding_pairs__ p
JOIN registry a ON a.hgnc_id = p.hgnc_gene_id
JOIN registry b ON b.hgnc_id = p.hp_hgnc_gene_id

-- The 20 InterPro domains carried by most registry genes.
SELECT CAST(row_number() OVER (ORDER BY n_genes DESC, interpro) AS INTEGER) AS rank, interpro, n_genes
FROM __domain_gene_counts__ c ORDER BY n_genes DESC, interpro LIMIT 20

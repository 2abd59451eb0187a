-- Per distinct coding pair, domains carried by both genes.
WITH gp AS (SELECT DISTINCT hgnc_gene_id, hp_hgnc_gene_id FROM __coding_pairs__ p),
i AS (SELECT * FROM __interpro_domains__ x), f AS (SELECT * FROM __pfam_domains__ y)
SELECT gp.hgnc_gene_id, gp.hp_hgnc_gene_id,
       (SELECT count(*) FROM i a JOIN i b ON a.interpro = b.interpro
        WHERE a.hgnc_id = gp.hgnc_gene_id AND b.hgnc_id = gp.hp_hgnc_gene_id) AS shared_interpro,
       (SELECT count(*) FROM f a JOIN f b ON a.pfam = b.pfam
        WHERE a.hgnc_id = gp.hgnc_gene_id AND b.hgnc_id = gp.hp_hgnc_gene_id) AS shared_pfam
FROM gp

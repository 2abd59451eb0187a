-- Jaccard overlap of the Pfam sets of the two genes of each distinct coding pair.
WITH gp AS (SELECT DISTINCT hgnc_gene_id, hp_hgnc_gene_id FROM __coding_pairs__ p),
f AS (SELECT * FROM __pfam_domains__ y),
s AS (SELECT gp.hgnc_gene_id, gp.hp_hgnc_gene_id,
             (SELECT count(*) FROM f a JOIN f b ON a.pfam = b.pfam
              WHERE a.hgnc_id = gp.hgnc_gene_id AND b.hgnc_id = gp.hp_hgnc_gene_id) AS inter,
             (SELECT count(*) FROM (SELECT pfam FROM f WHERE hgnc_id = gp.hgnc_gene_id
                                    UNION SELECT pfam FROM f WHERE hgnc_id = gp.hp_hgnc_gene_id)) AS uni
      FROM gp)
SELECT hgnc_gene_id, hp_hgnc_gene_id, CASE WHEN uni > 0 THEN inter / uni END AS jaccard FROM s

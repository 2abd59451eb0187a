-- Pairs per (gene, age) with both identities of at least 30.
SELECT hgnc_gene_id, hp_subtype_ordinal, count(*) AS n
FROM __coding_pairs__ p WHERE hp_perc_id >= 30 AND hp_perc_id_r1 >= 30
GROUP BY hgnc_gene_id, hp_subtype_ordinal

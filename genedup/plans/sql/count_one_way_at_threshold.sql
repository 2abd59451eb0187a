-- Pairs per (gene, age) with forward identity of at least 30.
SELECT hgnc_gene_id, hp_subtype_ordinal, count(*) AS n
FROM __coding_pairs__ p WHERE hp_perc_id >= 30
GROUP BY hgnc_gene_id, hp_subtype_ordinal

-- Per registry gene and age, pairs reaching each identity threshold in forward identity.
-- Written as one count and one join per threshold (DuckDB dialect); __coding_pairs__ is the pair query.
WITH p AS (__coding_pairs__),
c0 AS (SELECT hgnc_gene_id, hp_subtype_ordinal, count(*) AS n FROM p
          WHERE hp_perc_id >= 0 GROUP BY hgnc_gene_id, hp_subtype_ordinal),
c10 AS (SELECT hgnc_gene_id, hp_subtype_ordinal, count(*) AS n FROM p
          WHERE hp_perc_id >= 10 GROUP BY hgnc_gene_id, hp_subtype_ordinal),
c20 AS (SELECT hgnc_gene_id, hp_subtype_ordinal, count(*) AS n FROM p
          WHERE hp_perc_id >= 20 GROUP BY hgnc_gene_id, hp_subtype_ordinal),
c30 AS (SELECT hgnc_gene_id, hp_subtype_ordinal, count(*) AS n FROM p
          WHERE hp_perc_id >= 30 GROUP BY hgnc_gene_id, hp_subtype_ordinal),
c40 AS (SELECT hgnc_gene_id, hp_subtype_ordinal, count(*) AS n FROM p
          WHERE hp_perc_id >= 40 GROUP BY hgnc_gene_id, hp_subtype_ordinal),
c50 AS (SELECT hgnc_gene_id, hp_subtype_ordinal, count(*) AS n FROM p
          WHERE hp_perc_id >= 50 GROUP BY hgnc_gene_id, hp_subtype_ordinal)
SELECT r.hgnc_id, coalesce(r.symbol, '0') AS symbol, coalesce(r.ensembl_gene_id, '0') AS ensembl_gene_id,
       coalesce(c0.hp_subtype_ordinal, '0') AS hp_subtype_ordinal,
       coalesce(c0.n, 0) AS n_ge_0,
       coalesce(c10.n, 0) AS n_ge_10,
       coalesce(c20.n, 0) AS n_ge_20,
       coalesce(c30.n, 0) AS n_ge_30,
       coalesce(c40.n, 0) AS n_ge_40,
       coalesce(c50.n, 0) AS n_ge_50
FROM registry r LEFT JOIN c0 ON c0.hgnc_gene_id = r.hgnc_id
LEFT JOIN c10 ON c10.hgnc_gene_id = c0.hgnc_gene_id AND c10.hp_subtype_ordinal IS NOT DISTINCT FROM c0.hp_subtype_ordinal
LEFT JOIN c20 ON c20.hgnc_gene_id = c0.hgnc_gene_id AND c20.hp_subtype_ordinal IS NOT DISTINCT FROM c0.hp_subtype_ordinal
LEFT JOIN c30 ON c30.hgnc_gene_id = c0.hgnc_gene_id AND c30.hp_subtype_ordinal IS NOT DISTINCT FROM c0.hp_subtype_ordinal
LEFT JOIN c40 ON c40.hgnc_gene_id = c0.hgnc_gene_id AND c40.hp_subtype_ordinal IS NOT DISTINCT FROM c0.hp_subtype_ordinal
LEFT JOIN c50 ON c50.hgnc_gene_id = c0.hgnc_gene_id AND c50.hp_subtype_ordinal IS NOT DISTINCT FROM c0.hp_subtype_ordinal

-- Pairs per duplication age, overall and at each two-way threshold.
SELECT hp_subtype_ordinal, count(*) AS n_pairs,
       count(*) FILTER (WHERE hp_perc_id >= 0 AND hp_perc_id_r1 >= 0) AS n_ge_0,
       count(*) FILTER (WHERE hp_perc_id >= 10 AND hp_perc_id_r1 >= 10) AS n_ge_10,
       count(*) FILTER (WHERE hp_perc_id >= 20 AND hp_perc_id_r1 >= 20) AS n_ge_20,
       count(*) FILTER (WHERE hp_perc_id >= 30 AND hp_perc_id_r1 >= 30) AS n_ge_30,
       count(*) FILTER (WHERE hp_perc_id >= 40 AND hp_perc_id_r1 >= 40) AS n_ge_40,
       count(*) FILTER (WHERE hp_perc_id >= 50 AND hp_perc_id_r1 >= 50) AS n_ge_50
FROM __coding_pairs__ p GROUP BY hp_subtype_ordinal

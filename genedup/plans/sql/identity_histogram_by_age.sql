-- Forward identity in ten-point bins per age; 100 falls in bin 90.
SELECT hp_subtype_ordinal,
       CAST(CASE WHEN hp_perc_id = 100 THEN 90 ELSE floor(hp_perc_id / 10) * 10 END AS INTEGER) AS bin,
       count(*) AS n_pairs
FROM __coding_pairs__ p WHERE hp_perc_id IS NOT NULL
GROUP BY ALL

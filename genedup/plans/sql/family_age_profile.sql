-- Per family at identity 40: coding pair rows between its own genes, numeric age range, mean of the smaller identity.
WITH f AS (__paralog_families__), p AS (__coding_pairs__)
SELECT fa.family_id, fa.family_size, count(*) AS n_pairs,
       CAST(min(TRY_CAST(p.hp_subtype_ordinal AS INTEGER)) AS INTEGER) AS oldest_age,
       CAST(max(TRY_CAST(p.hp_subtype_ordinal AS INTEGER)) AS INTEGER) AS youngest_age,
       avg(CASE WHEN p.hp_perc_id IS NOT NULL AND p.hp_perc_id_r1 IS NOT NULL
                THEN least(p.hp_perc_id, p.hp_perc_id_r1) END) AS mean_two_way_identity
FROM p JOIN f fa ON fa.hgnc_id = p.hgnc_gene_id JOIN f fb ON fb.hgnc_id = p.hp_hgnc_gene_id
WHERE fa.family_id = fb.family_id
GROUP BY fa.family_id, fa.family_size

-- Both domain sets as (source, gene, domain).
SELECT 'interpro' AS source, hgnc_id, interpro AS domain FROM __interpro_domains__ i
UNION ALL
SELECT 'pfam', hgnc_id, pfam FROM __pfam_domains__ p

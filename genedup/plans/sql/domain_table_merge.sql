-- The stored gene-domain table after a merge equals the current domain sets.
SELECT 'interpro' AS source, hgnc_id, interpro AS domain FROM __interpro_domains__ i
UNION ALL
SELECT 'pfam', hgnc_id, pfam FROM __pfam_domains__ p

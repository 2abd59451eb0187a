-- Registry genes with neither an InterPro nor a Pfam domain.
SELECT hgnc_id, symbol FROM registry
WHERE hgnc_id NOT IN (SELECT hgnc_id FROM __interpro_domains__ i)
  AND hgnc_id NOT IN (SELECT hgnc_id FROM __pfam_domains__ p)

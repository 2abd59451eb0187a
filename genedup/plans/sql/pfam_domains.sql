-- Distinct Pfam domains of registry genes, values as stored.
SELECT DISTINCT hgnc_id, pfam FROM domains
WHERE hgnc_id IN (SELECT hgnc_id FROM registry) AND pfam IS NOT NULL AND pfam <> ''

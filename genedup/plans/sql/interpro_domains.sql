-- Distinct InterPro domains of registry genes, values as stored.
SELECT DISTINCT hgnc_id, interpro FROM domains
WHERE hgnc_id IN (SELECT hgnc_id FROM registry) AND interpro IS NOT NULL AND interpro <> ''

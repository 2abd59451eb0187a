-- Domain rows per (issue, column) whose ids would be lost or split by exact matching.
WITH d AS (SELECT hgnc_id, interpro, pfam, hgnc_id IN (SELECT hgnc_id FROM registry) AS known FROM domains),
tests AS (
    SELECT 'null' AS issue, 'hgnc_id' AS "column", count(*) FILTER (WHERE hgnc_id IS NULL) AS n_rows FROM d
    UNION ALL SELECT 'blank', 'hgnc_id', count(*) FILTER (WHERE hgnc_id = '') FROM d
    UNION ALL SELECT 'padded', 'hgnc_id', count(*) FILTER (WHERE hgnc_id <> '' AND regexp_matches(hgnc_id, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) FROM d
    UNION ALL SELECT 'lower_case', 'hgnc_id', count(*) FILTER (WHERE hgnc_id <> '' AND regexp_matches(substr(hgnc_id, 6), '[a-z]')) FROM d
    UNION ALL SELECT 'unknown_gene', 'hgnc_id', count(*) FILTER (WHERE hgnc_id <> '' AND NOT known) FROM d
    UNION ALL SELECT 'null', 'interpro', count(*) FILTER (WHERE interpro IS NULL) FROM d
    UNION ALL SELECT 'blank', 'interpro', count(*) FILTER (WHERE interpro = '') FROM d
    UNION ALL SELECT 'padded', 'interpro', count(*) FILTER (WHERE interpro <> '' AND regexp_matches(interpro, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) FROM d
    UNION ALL SELECT 'lower_case', 'interpro', count(*) FILTER (WHERE interpro <> '' AND regexp_matches(interpro, '[a-z]')) FROM d
    UNION ALL SELECT 'null', 'pfam', count(*) FILTER (WHERE pfam IS NULL) FROM d
    UNION ALL SELECT 'blank', 'pfam', count(*) FILTER (WHERE pfam = '') FROM d
    UNION ALL SELECT 'padded', 'pfam', count(*) FILTER (WHERE pfam <> '' AND regexp_matches(pfam, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) FROM d
    UNION ALL SELECT 'lower_case', 'pfam', count(*) FILTER (WHERE pfam <> '' AND regexp_matches(pfam, '[a-z]')) FROM d)
SELECT issue, "column", n_rows FROM tests WHERE n_rows > 0

-- Pairs whose reverse edge is absent or disagrees in identities or clade.
WITH h AS (
    SELECT DISTINCT ensembl_gene_id AS a, hsapiens_paralog_ensembl_gene AS b,
           CASE WHEN isnan(hsapiens_paralog_perc_id) THEN NULL ELSE hsapiens_paralog_perc_id END AS p,
           CASE WHEN isnan(hsapiens_paralog_perc_id_r1) THEN NULL ELSE hsapiens_paralog_perc_id_r1 END AS r,
           hsapiens_paralog_subtype AS s
    FROM homologs WHERE hsapiens_paralog_ensembl_gene IS NOT NULL AND hsapiens_paralog_ensembl_gene <> '')
SELECT DISTINCT x.a AS ensembl_gene_id, x.b AS hsapiens_paralog_ensembl_gene,
       CASE WHEN NOT EXISTS (SELECT 1 FROM h y WHERE y.a = x.b AND y.b = x.a) THEN 'no_reverse' ELSE 'mismatch' END AS issue
FROM h x
WHERE NOT EXISTS (SELECT 1 FROM h z WHERE z.a = x.b AND z.b = x.a
                  AND z.p IS NOT DISTINCT FROM x.r AND z.r IS NOT DISTINCT FROM x.p AND z.s IS NOT DISTINCT FROM x.s)

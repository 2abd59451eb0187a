SELECT DISTINCT d.source, d.hgnc_id, d.domain
FROM (UNPIVOT (SELECT hgnc_id, pirsf, prints, scanprosite, pfscan, smart, superfamily, tigrfam FROM domains_other)
      ON pirsf, prints, scanprosite, pfscan, smart, superfamily, tigrfam INTO NAME source VALUE domain) AS d
WHERE d.domain <> '' AND d.hgnc_id IN (SELECT hgnc_id FROM registry)

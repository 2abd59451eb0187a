-- Registry genes per InterPro domain with the smallest non-blank description.
SELECT c.interpro, c.n_genes, d.description
FROM (SELECT interpro, count(*) AS n_genes FROM __interpro_domains__ i GROUP BY interpro) c
LEFT JOIN (SELECT interpro, min(interpro_description) AS description FROM domains
           WHERE interpro IS NOT NULL AND interpro <> '' AND interpro_description IS NOT NULL
             AND interpro_description <> ''
           GROUP BY interpro) d ON d.interpro = c.interpro

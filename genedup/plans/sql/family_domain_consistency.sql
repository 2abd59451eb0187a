-- Per family of at least two genes at identity 40: genes with any Pfam domain, the domain carried by most
-- of its genes (ties to the smallest id), their number and share of the family.
WITH f AS (SELECT * FROM __paralog_families__ x WHERE family_size >= 2),
d AS (SELECT * FROM __pfam_domains__ y),
c AS (SELECT f.family_id, d.pfam, count(*) AS n FROM f JOIN d ON d.hgnc_id = f.hgnc_id GROUP BY f.family_id, d.pfam),
r AS (SELECT family_id, pfam, n, row_number() OVER (PARTITION BY family_id ORDER BY n DESC, pfam) AS k FROM c),
w AS (SELECT f.family_id, count(DISTINCT f.hgnc_id) AS n_with_domain FROM f JOIN d ON d.hgnc_id = f.hgnc_id
      GROUP BY f.family_id),
s AS (SELECT DISTINCT family_id, family_size FROM f)
SELECT s.family_id, s.family_size, coalesce(w.n_with_domain, 0) AS n_with_domain, r.pfam AS top_pfam,
       coalesce(r.n, 0) AS top_pfam_genes, coalesce(r.n, 0) / s.family_size AS top_pfam_share
FROM s LEFT JOIN w ON w.family_id = s.family_id LEFT JOIN r ON r.family_id = s.family_id AND r.k = 1

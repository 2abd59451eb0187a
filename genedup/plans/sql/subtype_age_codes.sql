-- Each clade text of paralog rows with its age code, whether it is listed, and its row count.
WITH levels(clade, code) AS (
    VALUES ('Opisthokonta', '1'), ('Bilateria', '2'), ('Chordata', '3'), ('Vertebrata', '4'),
           ('Euteleostomi', '5'), ('Sarcopterygii', '6'), ('Tetrapoda', '7'), ('Amniota', '8'),
           ('Mammalia', '9'), ('Theria', '10'), ('Eutheria', '11'), ('Boreoeutheria', '12'),
           ('Euarchontoglires', '13'), ('Primates', '14'), ('Haplorrhini', '15'), ('Simiiformes', '16'),
           ('Catarrhini', '17'), ('Hominoidea', '18'), ('Hominidae', '19'), ('Homininae', '20'),
           ('Homo.sapiens', '21')),
c AS (SELECT hsapiens_paralog_subtype AS hp_subtype, count(*) AS n_rows FROM homologs
      WHERE hsapiens_paralog_ensembl_gene IS NOT NULL AND hsapiens_paralog_ensembl_gene <> ''
      GROUP BY hsapiens_paralog_subtype)
SELECT c.hp_subtype, coalesce(l.code, c.hp_subtype) AS hp_subtype_ordinal, l.code IS NOT NULL AS listed, c.n_rows
FROM c LEFT JOIN levels l
  ON l.clade = CASE WHEN c.hp_subtype = 'Homo sapiens' THEN 'Homo.sapiens' ELSE c.hp_subtype END

-- Directed protein-coding paralog pairs with the duplication age code (DuckDB dialect).
WITH reg AS (
    SELECT hgnc_id, ensembl_gene_id FROM registry
    WHERE ensembl_gene_id IS NOT NULL AND ensembl_gene_id <> ''
),
levels(clade, code) AS (
    VALUES ('Opisthokonta', '1'), ('Bilateria', '2'), ('Chordata', '3'), ('Vertebrata', '4'),
           ('Euteleostomi', '5'), ('Sarcopterygii', '6'), ('Tetrapoda', '7'), ('Amniota', '8'),
           ('Mammalia', '9'), ('Theria', '10'), ('Eutheria', '11'), ('Boreoeutheria', '12'),
           ('Euarchontoglires', '13'), ('Primates', '14'), ('Haplorrhini', '15'), ('Simiiformes', '16'),
           ('Catarrhini', '17'), ('Hominoidea', '18'), ('Hominidae', '19'), ('Homininae', '20'),
           ('Homo.sapiens', '21')
),
h AS (
    SELECT DISTINCT ensembl_gene_id, external_gene_name, hsapiens_paralog_ensembl_gene,
           hsapiens_paralog_associated_gene_name, hsapiens_paralog_chromosome,
           hsapiens_paralog_subtype, hsapiens_paralog_orthology_type,
           CASE WHEN isnan(hsapiens_paralog_perc_id) THEN NULL ELSE hsapiens_paralog_perc_id END AS perc_id,
           CASE WHEN isnan(hsapiens_paralog_perc_id_r1) THEN NULL ELSE hsapiens_paralog_perc_id_r1 END AS perc_id_r1,
           hsapiens_paralog_paralogy_confidence AS confidence
    FROM homologs
    WHERE ensembl_gene_id IN (SELECT ensembl_gene_id FROM reg)
),
m AS (
    SELECT a.hgnc_id AS hgnc_gene_id, b.hgnc_id AS hp_hgnc_gene_id,
           CASE WHEN h.hsapiens_paralog_subtype = 'Homo sapiens' THEN 'Homo.sapiens'
                ELSE h.hsapiens_paralog_subtype END AS hp_subtype,
           h.hsapiens_paralog_orthology_type AS hp_orthology_type,
           h.perc_id AS hp_perc_id, h.perc_id_r1 AS hp_perc_id_r1, h.confidence AS hp_paralogy_confidence
    FROM h
    JOIN reg a ON a.ensembl_gene_id = h.ensembl_gene_id
    JOIN reg b ON b.ensembl_gene_id = h.hsapiens_paralog_ensembl_gene
)
SELECT m.hgnc_gene_id, m.hp_hgnc_gene_id, m.hp_subtype,
       coalesce(levels.code, m.hp_subtype) AS hp_subtype_ordinal,
       m.hp_orthology_type, m.hp_perc_id, m.hp_perc_id_r1, m.hp_paralogy_confidence
FROM m LEFT JOIN levels ON levels.clade = m.hp_subtype

"""Paralog pairs: homolog edges mapped from Ensembl to registry ids, ranked by duplication age.

Joins against the registry are plain equi-joins. The registry is a lookup that adaptive execution
broadcasts when it is measured small; otherwise both sides shuffle on the Ensembl id, and the hub
gene's partition (a tenth of all edges) is split by the skew-join rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genedup.functions.clades import CLADE_LEVELS, age_ordinal, recode_subtype
from genedup.functions.cleaning import nan_to_null, present

HP = "hsapiens_paralog_"

# Homolog columns in export order.
HOMOLOG_COLUMNS = (
    "ensembl_gene_id", "external_gene_name", f"{HP}ensembl_gene", f"{HP}associated_gene_name",
    f"{HP}chromosome", f"{HP}subtype", f"{HP}orthology_type", f"{HP}perc_id", f"{HP}perc_id_r1",
    f"{HP}paralogy_confidence",
)

PAIR_COLUMNS = (
    "hgnc_gene_id", "hp_hgnc_gene_id", "hp_subtype", "hp_subtype_ordinal", "hp_orthology_type",
    "hp_perc_id", "hp_perc_id_r1", "hp_paralogy_confidence",
)


def short_name(name: str) -> str:
    """``hsapiens_paralog_x`` -> ``hp_x``."""
    return "hp_" + name[len(HP):] if name.startswith(HP) else name


def long_name(name: str) -> str:
    """``hp_x`` -> ``hsapiens_paralog_x``."""
    return HP + name[len("hp_"):] if name.startswith("hp_") else name


def with_clean_identities(homologs: DataFrame) -> DataFrame:
    """NaN identities become null; other columns untouched."""
    return homologs.withColumns({
        f"{HP}perc_id": nan_to_null(F.col(f"{HP}perc_id")),
        f"{HP}perc_id_r1": nan_to_null(F.col(f"{HP}perc_id_r1")),
    })


def ensembl_lookup(registry: DataFrame, id_name: str) -> DataFrame:
    """(ensembl id, registry id) for registry rows with a usable Ensembl id; blanks never match."""
    return (registry.where(present(F.col("ensembl_gene_id")))
            .select(F.col("ensembl_gene_id").alias(f"_{id_name}_key"), F.col("hgnc_id").alias(id_name)))


def extract_by_keys(snapshot: DataFrame, keys: DataFrame, key: str, attributes: list[str] | None = None) -> DataFrame:
    """Rows of an annotation snapshot whose ``key`` is among ``keys[key]``, projected and made distinct.

    The key list stays a DataFrame (right side of a semi join); it is never collected. Rows are made distinct before
    they meet it: repeats compress so well that a partition holding them is taken for smaller than it is in memory.
    """
    wanted = keys.select(key).where(F.col(key).isNotNull())
    if attributes and key not in attributes:
        return extract_by_keys(snapshot.select(key, *attributes), keys, key).select(*attributes).distinct()
    rows = (snapshot.select(*attributes) if attributes else snapshot).distinct()
    return rows.join(wanted, key, "left_semi").select(*rows.columns)


def map_homolog_endpoints(registry: DataFrame, homologs: DataFrame) -> DataFrame:
    """Every homolog row with both ends also as registry ids; unmatched ends stay, as null.

    An end held by k registry rows gives k rows. The chromosome is left out.
    """
    h = with_clean_identities(homologs)
    src = ensembl_lookup(registry, "hgnc_gene_id")
    par = ensembl_lookup(registry, "hp_hgnc_gene_id")
    mapped = (h.join(src, h["ensembl_gene_id"] == src["_hgnc_gene_id_key"], "left")
              .join(par, h[f"{HP}ensembl_gene"] == par["_hp_hgnc_gene_id_key"], "left"))
    return mapped.select(
        "ensembl_gene_id", "hgnc_gene_id", "external_gene_name",
        F.col(f"{HP}ensembl_gene").alias("hp_ensembl_gene"), "hp_hgnc_gene_id",
        F.col(f"{HP}associated_gene_name").alias("hp_associated_gene_name"),
        F.col(f"{HP}subtype").alias("hp_subtype"), F.col(f"{HP}orthology_type").alias("hp_orthology_type"),
        F.col(f"{HP}perc_id").alias("hp_perc_id"), F.col(f"{HP}perc_id_r1").alias("hp_perc_id_r1"),
        F.col(f"{HP}paralogy_confidence").alias("hp_paralogy_confidence"),
    )


def coding_homolog_rows(registry: DataFrame, homologs: DataFrame, drop_repeats: bool = True) -> DataFrame:
    """Distinct homolog rows (NaN read as null) whose both ends map, with the registry ids of the ends.

    One row per (distinct homolog row, source holder, paralog holder). The inner joins do the key
    filtering of the export (only registry genes as sources) and drop edges whose paralog is not a
    registry gene. Making rows distinct after the joins gives the same rows as before them, because
    the joins are deterministic per homolog row; the holders are part of the distinct key.
    """
    h = (with_clean_identities(homologs)
         .where(present(F.col(f"{HP}ensembl_gene")))
         .select(*HOMOLOG_COLUMNS))
    mapped = _map_both_ends(registry, h)
    return mapped.distinct() if drop_repeats else mapped


def _map_both_ends(registry: DataFrame, h: DataFrame) -> DataFrame:
    src = ensembl_lookup(registry, "hgnc_gene_id")
    par = ensembl_lookup(registry, "hp_hgnc_gene_id")
    return (h.join(src, h["ensembl_gene_id"] == src["_hgnc_gene_id_key"], "inner")
            .join(par, h[f"{HP}ensembl_gene"] == par["_hp_hgnc_gene_id_key"], "inner")
            .drop("_hgnc_gene_id_key", "_hp_hgnc_gene_id_key"))


def coding_pair_keys(registry: DataFrame, homologs: DataFrame) -> DataFrame:
    """Distinct (hgnc_gene_id, hp_hgnc_gene_id) of the coding pairs.

    The same set as the two id columns of ``coding_pairs`` made distinct, for jobs that need only the
    gene pairs: removing repeated homolog rows cannot change a set of keys, so the scan reads the two
    Ensembl ids alone and the only shuffle carries two registry ids, already reduced map-side, instead
    of every column of every homolog row.
    """
    h = (homologs.where(present(F.col(f"{HP}ensembl_gene")))
         .select("ensembl_gene_id", f"{HP}ensembl_gene"))
    return _map_both_ends(registry, h).select("hgnc_gene_id", "hp_hgnc_gene_id").distinct()


def coding_pairs(registry: DataFrame, homologs: DataFrame, levels: tuple[str, ...] = CLADE_LEVELS,
                 drop_repeats: bool = True) -> DataFrame:
    """Directed protein-coding paralog pairs in registry ids, with the duplication age as a text code.

    Repeated homolog rows are removed, which shuffles every column of every row. Jobs whose result
    cannot change with repeats (sets of pairs, distinct counts, minima and maxima) pass
    ``drop_repeats=False`` and skip that shuffle.
    """
    rows = coding_homolog_rows(registry, homologs, drop_repeats)
    subtype = recode_subtype(F.col(f"{HP}subtype"))
    return rows.select(
        "hgnc_gene_id", "hp_hgnc_gene_id",
        subtype.alias("hp_subtype"),
        age_ordinal(subtype, levels).alias("hp_subtype_ordinal"),
        F.col(f"{HP}orthology_type").alias("hp_orthology_type"),
        F.col(f"{HP}perc_id").alias("hp_perc_id"),
        F.col(f"{HP}perc_id_r1").alias("hp_perc_id_r1"),
        F.col(f"{HP}paralogy_confidence").alias("hp_paralogy_confidence"),
    )


def entrez_lookup(registry: DataFrame, hgnc_name: str, entrez_name: str) -> DataFrame:
    return registry.select(F.col("hgnc_id").alias(hgnc_name), F.col("entrez_id").alias(entrez_name))


def with_entrez_ends(registry: DataFrame, pairs: DataFrame) -> DataFrame:
    """Adds ``entrez_gene`` and ``entrez_paralog`` to each pair row.

    Inner joins on the registry id keep pairs whose Entrez id is missing (it is then null).
    """
    a = entrez_lookup(registry, "hgnc_gene_id", "entrez_gene")
    b = entrez_lookup(registry, "hp_hgnc_gene_id", "entrez_paralog")
    return pairs.join(a, "hgnc_gene_id", "inner").join(b, "hp_hgnc_gene_id", "inner")


def entrez_pairs(registry: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct directed pairs in Entrez ids; null ends and self pairs are kept."""
    return with_entrez_ends(registry, pairs.select("hgnc_gene_id", "hp_hgnc_gene_id")) \
        .select("entrez_gene", "entrez_paralog").distinct()


def homolog_entrez_pairs(registry: DataFrame, homologs: DataFrame) -> DataFrame:
    """``entrez_pairs`` of all coding pairs, straight from the homolog rows.

    The registry is first reduced to a lookup from Ensembl to Entrez ids, so the homologs meet it once per end
    and only two of their columns are read.
    """
    holders = ensembl_lookup(registry, "hgnc_id")
    ids = holders.join(registry.select("hgnc_id", "entrez_id"), "hgnc_id").select("_hgnc_id_key", "entrez_id").distinct()
    gene, paralog = (ids.select(F.col("_hgnc_id_key").alias(key), F.col("entrez_id").alias(name))
                     for key, name in (("ensembl_gene_id", "entrez_gene"), (f"{HP}ensembl_gene", "entrez_paralog")))
    rows = homologs.where(present(F.col(f"{HP}ensembl_gene"))).select("ensembl_gene_id", f"{HP}ensembl_gene")
    return (rows.join(gene, "ensembl_gene_id").join(paralog, f"{HP}ensembl_gene")
            .select("entrez_gene", "entrez_paralog").distinct())

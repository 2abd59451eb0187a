"""Input checks: registry problems, repeated and one-sided homolog edges, unmapped genes, clade codes.

Each check is a single aggregation or join over the input; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genedup.functions.clades import CLADE_LEVELS, age_ordinal, numeric_age, recode_subtype
from genedup.functions.cleaning import blank_to_null, present
from genedup.operators.pairs import HOMOLOG_COLUMNS, HP, short_name, with_clean_identities

# Registry ids: the prefix and one or more ASCII digits, nothing after (``\\z``, unlike ``$``, allows no final newline).
REGISTRY_ID_PATTERN = "^HGNC:[0-9]+\\z"


def registry_validate(registry: DataFrame) -> DataFrame:
    """(hgnc_id, issue, detail) for registry rows that would break id mapping."""
    ens = F.col("ensembl_gene_id")
    shared = (registry.where(present(ens)).groupBy("ensembl_gene_id")
              .agg(F.count(F.lit(1)).alias("_holders")).where(F.col("_holders") > 1)
              .select("ensembl_gene_id", F.lit(True).alias("_shared")))
    r = registry.select("hgnc_id", "ensembl_gene_id", "entrez_id").join(shared, "ensembl_gene_id", "left")
    issue = F.explode(F.array(
        F.when(~present(ens), F.struct(F.lit("missing_ensembl").alias("issue"), F.lit(None).cast("string").alias("detail"))),
        F.when(F.col("entrez_id").isNull(), F.struct(F.lit("missing_entrez").alias("issue"), F.lit(None).cast("string").alias("detail"))),
        F.when(F.col("_shared"), F.struct(F.lit("shared_ensembl").alias("issue"), ens.alias("detail"))),
        F.when(~F.coalesce(F.col("hgnc_id").rlike(REGISTRY_ID_PATTERN), F.lit(False)),
               F.struct(F.lit("bad_id").alias("issue"), F.lit(None).cast("string").alias("detail"))),
    )).alias("i")
    return (r.select("hgnc_id", issue).where(F.col("i").isNotNull())
            .select("hgnc_id", "i.issue", "i.detail"))


def duplicate_homolog_rows(homologs: DataFrame) -> DataFrame:
    """Homolog rows occurring more than once (nulls equal nulls, NaN equals NaN), with their copies."""
    return (homologs.groupBy(*HOMOLOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("ensembl_gene_id", f"{HP}ensembl_gene", "copies"))


def missing_reverse_edges(homologs: DataFrame) -> DataFrame:
    """Pairs (a, b) with a row whose reverse row is absent (``no_reverse``) or disagrees (``mismatch``).

    A matching reverse row has perc_id equal to this row's perc_id_r1, perc_id_r1 equal to its
    perc_id (null equal to null) and the same subtype. A pair with several distinct rows is listed
    when any of them has no match. One join on the swapped pair key.
    """
    h = (with_clean_identities(homologs).where(present(F.col(f"{HP}ensembl_gene"))).distinct()
         .select(F.col("ensembl_gene_id").alias("a"), F.col(f"{HP}ensembl_gene").alias("b"),
                 F.col(f"{HP}perc_id").alias("p"), F.col(f"{HP}perc_id_r1").alias("r"),
                 F.col(f"{HP}subtype").alias("s")))
    rev = h.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("p").alias("rp"), F.col("r").alias("rr"),
                   F.col("s").alias("rs"), F.lit(True).alias("_has"))
    j = h.join(rev, ["a", "b"], "left")
    match = (F.col("rp").eqNullSafe(F.col("r")) & F.col("rr").eqNullSafe(F.col("p")) & F.col("rs").eqNullSafe(F.col("s")))
    # A row is matched when some reverse row mirrors it; a pair is listed when any of its rows is not.
    # Both aggregations are keyed by (a, b) or a superset, so they reuse the join's partitioning.
    per_row = j.groupBy("a", "b", "p", "r", "s").agg(F.max(F.col("_has").isNotNull().cast("int")).alias("has"),
                                                     F.max(F.coalesce(match, F.lit(False)).cast("int")).alias("ok"))
    per_pair = per_row.groupBy("a", "b").agg(F.max("has").alias("has"), F.min("ok").alias("ok"))
    return (per_pair.where(F.col("ok") == 0)
            .select(F.col("a").alias("ensembl_gene_id"), F.col("b").alias(f"{HP}ensembl_gene"),
                    F.when(F.col("has") == 0, F.lit("no_reverse")).otherwise(F.lit("mismatch")).alias("issue")))


def unmapped_homolog_genes(registry: DataFrame, homologs: DataFrame) -> DataFrame:
    """Ensembl ids in the homologs that no registry row holds, with row counts at each end."""
    ends = homologs.select(
        F.explode(F.array(
            F.struct(F.col("ensembl_gene_id").alias("id"), F.lit(1).alias("src"), F.lit(0).alias("par")),
            F.struct(F.col(f"{HP}ensembl_gene").alias("id"), F.lit(0).alias("src"), F.lit(1).alias("par")),
        )).alias("e")).select("e.*").where(present(F.col("id")))
    known = registry.where(F.col("ensembl_gene_id").isNotNull()).select(F.col("ensembl_gene_id").alias("id"))
    return (ends.groupBy("id").agg(F.sum("src").cast("bigint").alias("n_as_source"),
                                   F.sum("par").cast("bigint").alias("n_as_paralog"))
            .join(known, "id", "left_anti")
            .select(F.col("id").alias("ensembl_id"), "n_as_source", "n_as_paralog"))


def subtype_age_codes(homologs: DataFrame, levels=CLADE_LEVELS) -> DataFrame:
    """Each clade text of paralog rows with its age code, whether it is on the scale, and its rows."""
    counts = (homologs.where(present(F.col(f"{HP}ensembl_gene")))
              .groupBy(F.col(f"{HP}subtype").alias("hp_subtype")).agg(F.count(F.lit(1)).alias("n_rows")))
    code = age_ordinal(recode_subtype(F.col("hp_subtype")), levels)
    return counts.select("hp_subtype", code.alias("hp_subtype_ordinal"),
                         numeric_age(code).isNotNull().alias("listed"), "n_rows")


def homologs_clean(homologs: DataFrame, low: float = 0.0, high: float = 100.0) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows) of a homolog export bound to its fixed schema.

    Empty text becomes null, NaN identities null. A row with an identity outside [low, high] is
    quarantined; the rest are made distinct over all ten columns and renamed to ``hp_`` names.
    """
    cols = []
    for name in HOMOLOG_COLUMNS:
        c = F.col(name)
        if name in (f"{HP}perc_id", f"{HP}perc_id_r1", f"{HP}paralogy_confidence"):
            cols.append(c.alias(short_name(name)))
        else:
            cols.append(blank_to_null(c).alias(short_name(name)))
    h = with_clean_identities(homologs).select(*cols)
    bad = F.lit(False)
    for c in ("hp_perc_id", "hp_perc_id_r1"):
        bad = bad | F.coalesce((F.col(c) < low) | (F.col(c) > high), F.lit(False))
    return h.where(~bad).distinct(), h.where(bad)

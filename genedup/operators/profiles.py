"""Identity count profiles: per gene and duplication age, pairs reaching each identity threshold.

The thresholds are nested, so every group that is non-empty at a higher threshold is non-empty at the
lowest. One filter at the lowest threshold and one aggregation with a ``count_if`` per threshold give
all counts in a single pass over the pairs (partial aggregation before the shuffle), instead of one
aggregation and one join per threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genedup.functions.identity import THRESHOLDS, passes

GENE = "hgnc_gene_id"
AGE = "hp_subtype_ordinal"

# Count-column headers of the saved profile files, per mode.
EXPORT_PREFIX = {False: "unidir.%identical.aa>", True: "bidir.%identical.aa>"}


def count_column(threshold: int) -> str:
    return f"n_ge_{threshold}"


def count_at_threshold(pairs: DataFrame, threshold: float, two_way: bool) -> DataFrame:
    """Pairs per (gene, age) passing one threshold; groups with no passing pair are absent."""
    return (pairs.where(passes(threshold, two_way))
            .groupBy(GENE, AGE).agg(F.count(F.lit(1)).alias("n")))


def threshold_counts(pairs: DataFrame, thresholds=THRESHOLDS, two_way: bool = True) -> DataFrame:
    """(gene, age) groups with a pair passing the lowest threshold, with one count per threshold."""
    lowest = min(thresholds)
    return (pairs.where(passes(lowest, two_way))
            .groupBy(GENE, AGE)
            .agg(*[F.count_if(passes(t, two_way)).alias(count_column(t)) for t in thresholds]))


def identity_profile(registry: DataFrame, pairs: DataFrame, thresholds=THRESHOLDS, two_way: bool = True) -> DataFrame:
    """Every registry gene with its per-age counts; a gene with none gets one all-zero row.

    Missing values are written as zero throughout, as the profile export expects: a null age or a
    missing symbol or Ensembl id reads ``'0'``.
    """
    return profile_from_counts(registry, threshold_counts(pairs, thresholds, two_way), thresholds)


def profile_from_counts(registry: DataFrame, counts: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Attach (gene, age) threshold counts to every registry gene, writing missing values as zero."""
    genes = registry.select("hgnc_id", "symbol", "ensembl_gene_id")
    joined = genes.join(counts, genes["hgnc_id"] == counts[GENE], "left")
    zero = F.lit("0")
    return joined.select(
        "hgnc_id",
        F.coalesce(F.col("symbol"), zero).alias("symbol"),
        F.coalesce(F.col("ensembl_gene_id"), zero).alias("ensembl_gene_id"),
        F.coalesce(F.col(AGE), zero).alias(AGE),
        *[F.coalesce(F.col(count_column(t)), F.lit(0).cast("bigint")).alias(count_column(t)) for t in thresholds],
    )


def export_headers(profile: DataFrame, two_way: bool, thresholds=THRESHOLDS) -> DataFrame:
    """Renames ``n_ge_T`` to the export headers of the profile files."""
    prefix = EXPORT_PREFIX[two_way]
    return profile.withColumnsRenamed({count_column(t): f"{prefix}{t}" for t in thresholds})


def import_headers(two_way: bool, thresholds=THRESHOLDS) -> dict[str, str]:
    prefix = EXPORT_PREFIX[two_way]
    return {f"{prefix}{t}": count_column(t) for t in thresholds}

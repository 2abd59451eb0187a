"""Summaries over the coding pair table: age distribution, identity histograms, hubs, chromosomes.

Group keys here have few values (about two dozen ages, a few dozen chromosomes), so each summary is
one partially aggregated shuffle. Per-gene counts use Spark's distinct-aggregate plan, which shuffles
on (gene, paralog) first and so spreads the hub gene over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genedup.functions.clades import numeric_age
from genedup.functions.identity import THRESHOLDS, passes_two_way
from genedup.operators.profiles import AGE, GENE, count_column

# Main chromosomes of the human assembly; any other value names a patch or alternate region.
MAIN_CHROMOSOMES = tuple(str(i) for i in range(1, 23)) + ("X", "Y", "MT")


def age_distribution(pairs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Pairs per age, overall and passing each two-way threshold; a null age is its own row."""
    return pairs.groupBy(AGE).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        *[F.count_if(passes_two_way(t)).alias(count_column(t)) for t in thresholds],
    )


def identity_histogram_by_age(pairs: DataFrame, width: int = 10, top: int = 100) -> DataFrame:
    """Forward identity in ``width``-point bins per age; the value ``top`` joins the last bin."""
    x = F.col("hp_perc_id")
    bin_ = F.when(x == F.lit(float(top)), F.lit(top - width)).otherwise(F.floor(x / width) * width).cast("int")
    return (pairs.where(x.isNotNull())
            .groupBy(AGE, bin_.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n_pairs")))


def identity_quantiles_by_age(pairs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of forward identity per age.

    ``percentile_approx`` keeps a bounded summary per group (relative rank error 1/accuracy), so a
    large age group never has to be sorted in one task.
    """
    q = F.percentile_approx("hp_perc_id", [0.25, 0.5, 0.75], accuracy)
    return (pairs.where(F.col("hp_perc_id").isNotNull())
            .groupBy(AGE)
            .agg(F.count(F.lit(1)).alias("n_pairs"), q.alias("_q"))
            .select(AGE, "n_pairs", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def approx_distinct_genes_by_age(pairs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact pair count and estimated distinct genes at either end, per age.

    Each end feeds its own HyperLogLog sketch; the two sketches are unioned per group, so neither the
    genes nor an exploded copy of the pairs is shuffled. With ``lg_config_k = 14`` the relative
    standard error is below one percent.
    """
    return (pairs.groupBy(AGE)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.hll_sketch_agg(GENE, lg_config_k).alias("_a"),
                 F.hll_sketch_agg("hp_hgnc_gene_id", lg_config_k).alias("_b"))
            .select(AGE, "n_rows",
                    F.hll_sketch_estimate(F.hll_union("_a", "_b", True)).alias("n_genes")))


def paralog_count_per_gene(registry: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per registry gene: distinct paralog genes, and the oldest and youngest numeric age."""
    age = numeric_age(F.col(AGE))
    per_gene = pairs.groupBy(GENE).agg(
        F.count_distinct("hp_hgnc_gene_id").alias("paralog_count"),
        F.min(age).alias("oldest_age"),
        F.max(age).alias("youngest_age"),
    )
    genes = registry.select("hgnc_id")
    joined = genes.join(per_gene, genes["hgnc_id"] == per_gene[GENE], "left")
    return joined.select("hgnc_id", F.coalesce("paralog_count", F.lit(0).cast("bigint")).alias("paralog_count"),
                         "oldest_age", "youngest_age")


def hub_genes(registry: DataFrame, pairs: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` genes by distinct paralog genes (ties by id), with their share of all pair rows.

    ``orderBy(...).limit`` plans as a per-partition top-k merged once, not a global sort; the total
    row count is a scalar subquery.
    """
    counts = paralog_count_per_gene(registry, pairs)
    total = pairs.select(F.count(F.lit(1))).scalar()
    best = counts.orderBy(F.col("paralog_count").desc(), F.col("hgnc_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("paralog_count").desc(), F.col("hgnc_id").asc()))
    return best.select(rank.cast("int").alias("rank"), "hgnc_id", "paralog_count",
                       F.try_divide(F.col("paralog_count"), total).alias("share"))


def paralog_chromosome_counts(coding_rows: DataFrame) -> DataFrame:
    """Distinct coding homolog rows per paralog chromosome, flagged main or other region.

    ``coding_rows`` carries the registry holders of both ends; a row mapped through a shared
    Ensembl id is counted once, and so is a repeated row.
    """
    from genedup.operators.pairs import HOMOLOG_COLUMNS
    chrom = F.col("hsapiens_paralog_chromosome")
    return (coding_rows.select(*HOMOLOG_COLUMNS).distinct()
            .groupBy(chrom.alias("chromosome"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("chromosome", F.coalesce(F.col("chromosome").isin(*MAIN_CHROMOSOMES), F.lit(False)).alias("main"), "n_rows"))

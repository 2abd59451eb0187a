"""Paralog jobs over a data folder: pairs, identity profiles, and the summaries built on them.

Each function takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genedup.functions.identity import THRESHOLDS
from genedup.operators import pairs as pair_ops
from genedup.operators import profiles as profile_ops
from genedup.operators import paralog_stats
from genedup.sources.tables import read_input
from genedup.session import apply_job_conf


def _pairs(spark: SparkSession, data_dir: str, drop_repeats: bool = True) -> tuple[DataFrame, DataFrame]:
    apply_job_conf(spark)
    registry = read_input(spark, data_dir, "registry")
    homologs = read_input(spark, data_dir, "homologs")
    return registry, pair_ops.coding_pairs(registry, homologs, drop_repeats=drop_repeats)


def coding_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed paralog pairs between registry genes, with the duplication age code."""
    return _pairs(spark, data_dir)[1]


def map_homolog_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every homolog row with both ends as registry ids, keeping ends that do not map."""
    apply_job_conf(spark)
    return pair_ops.map_homolog_endpoints(read_input(spark, data_dir, "registry"),
                                          read_input(spark, data_dir, "homologs"))


def identity_profile_two_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene and age, pairs reaching 0-50 percent identity in both directions."""
    registry, pairs = _pairs(spark, data_dir)
    return profile_ops.identity_profile(registry, pairs, THRESHOLDS, two_way=True)


def identity_profile_one_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene and age, pairs reaching 0-50 percent forward identity."""
    registry, pairs = _pairs(spark, data_dir)
    return profile_ops.identity_profile(registry, pairs, THRESHOLDS, two_way=False)


def count_one_way_at_threshold(spark: SparkSession, data_dir: str, threshold: float = 30) -> DataFrame:
    """Non-empty (gene, age) groups of pairs whose forward identity reaches the threshold."""
    return profile_ops.count_at_threshold(_pairs(spark, data_dir)[1], threshold, two_way=False)


def count_two_way_at_threshold(spark: SparkSession, data_dir: str, threshold: float = 30) -> DataFrame:
    """Non-empty (gene, age) groups of pairs whose two identities both reach the threshold."""
    return profile_ops.count_at_threshold(_pairs(spark, data_dir)[1], threshold, two_way=True)


def entrez_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed paralog pairs in Entrez ids."""
    apply_job_conf(spark)
    return pair_ops.homolog_entrez_pairs(read_input(spark, data_dir, "registry"), read_input(spark, data_dir, "homologs"))


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per duplication age, overall and at each two-way identity threshold."""
    return paralog_stats.age_distribution(_pairs(spark, data_dir)[1])


def identity_histogram_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-point histogram of forward identity per duplication age."""
    return paralog_stats.identity_histogram_by_age(_pairs(spark, data_dir)[1])


def identity_quantiles_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate forward-identity quartiles per duplication age."""
    return paralog_stats.identity_quantiles_by_age(_pairs(spark, data_dir)[1])


def approx_distinct_genes_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct genes in pairs of each duplication age."""
    return paralog_stats.approx_distinct_genes_by_age(_pairs(spark, data_dir)[1])


def paralog_count_per_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct paralog genes and age range per registry gene (repeated rows cannot change either)."""
    registry, pairs = _pairs(spark, data_dir, drop_repeats=False)
    return paralog_stats.paralog_count_per_gene(registry, pairs)


def hub_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten registry genes with the most distinct paralog genes."""
    registry, pairs = _pairs(spark, data_dir)
    return paralog_stats.hub_genes(registry, pairs)


def paralog_chromosome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coding edges per paralog chromosome or other sequence region."""
    apply_job_conf(spark)
    registry = read_input(spark, data_dir, "registry")
    homologs = read_input(spark, data_dir, "homologs")
    return paralog_stats.paralog_chromosome_counts(pair_ops.coding_homolog_rows(registry, homologs, drop_repeats=False))


def paralog_families(spark: SparkSession, data_dir: str, threshold: float = 40) -> DataFrame:
    """Connected gene families over pairs at or above the two-way identity threshold."""
    from genedup.operators.families import paralog_families as families
    registry, pairs = _pairs(spark, data_dir, drop_repeats=False)
    return families(registry, pairs, threshold)


def family_size_distribution(spark: SparkSession, data_dir: str, threshold: float = 40) -> DataFrame:
    """How many families there are of each size."""
    from genedup.operators.families import family_size_distribution as sizes
    return sizes(paralog_families(spark, data_dir, threshold))


def family_age_profile(spark: SparkSession, data_dir: str, threshold: float = 40) -> DataFrame:
    """Per gene family: size, pair rows inside it, oldest and youngest duplication, mean two-way identity."""
    from genedup.operators.families import family_age_profile as profile
    from genedup.operators.families import paralog_families as families
    registry, pairs = _pairs(spark, data_dir)
    linked = pair_ops.coding_pairs(registry, read_input(spark, data_dir, "homologs"), drop_repeats=False)
    return profile(families(registry, linked, threshold), pairs)


def family_domain_consistency(spark: SparkSession, data_dir: str, threshold: float = 40) -> DataFrame:
    """Per gene family of two or more genes, the Pfam domain most of its genes carry and its share.

    A family built from sequence identity whose genes share one domain is consistent; a low share
    points at families joined through partial or chimeric alignments.
    """
    from genedup.operators.domains import gene_domains
    from genedup.operators.families import family_domain_consistency as consistency
    registry = read_input(spark, data_dir, "registry")
    links = gene_domains(registry, read_input(spark, data_dir, "domains"), "pfam")
    return consistency(paralog_families(spark, data_dir, threshold), links, "pfam")


def duplication_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How gene families grew: each union of groups of genes by duplications of one age, and the older union it went into."""
    from genedup.operators.families import duplication_history as history
    return history(_pairs(spark, data_dir, drop_repeats=False)[1])

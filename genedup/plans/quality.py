"""Input-check jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genedup.operators import quality as qc
from genedup.session import apply_job_conf
from genedup.sources.tables import read_input


def registry_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry entries that would break id mapping."""
    apply_job_conf(spark)
    return qc.registry_validate(read_input(spark, data_dir, "registry"))


def duplicate_homolog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homolog rows occurring more than once."""
    apply_job_conf(spark)
    return qc.duplicate_homolog_rows(read_input(spark, data_dir, "homologs"))


def missing_reverse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homolog edges without a matching reverse edge."""
    apply_job_conf(spark)
    return qc.missing_reverse_edges(read_input(spark, data_dir, "homologs"))


def unmapped_homolog_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensembl genes in the homologs that the registry does not hold."""
    apply_job_conf(spark)
    return qc.unmapped_homolog_genes(read_input(spark, data_dir, "registry"), read_input(spark, data_dir, "homologs"))


def subtype_age_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clade text with its age code and row count."""
    apply_job_conf(spark)
    return qc.subtype_age_codes(read_input(spark, data_dir, "homologs"))

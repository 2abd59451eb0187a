"""Ontology jobs over a data folder: branch annotations, closure, information content, graph checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genedup.operators import ontology as onto
from genedup.session import apply_job_conf
from genedup.sources.tables import read_input


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_job_conf(spark)
    return read_input(spark, data_dir, name)


def load_branch_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct gene-to-term annotations of the three branches."""
    return onto.load_branch_annotations(_read(spark, data_dir, "go_annotations"))


def gene_term_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gene's distinct non-electronic terms per branch."""
    return onto.gene_term_sets(load_branch_annotations(spark, data_dir)).select("entrez_id", "ontology", "term")


def ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ancestor of every term, with the shortest distance."""
    return onto.ancestor_closure(_read(spark, data_dir, "go_edges"))


def information_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information content of each term from its own and its descendants' annotations."""
    closure = ancestor_closure(spark, data_dir)
    return onto.information_content(closure, load_branch_annotations(spark, data_dir))


def go_term_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest and longest path from each term to a root."""
    edges = _read(spark, data_dir, "go_edges")
    return onto.go_term_depth(edges, onto.ancestor_closure(edges))


def descendant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct terms below each term."""
    return onto.descendant_counts(ancestor_closure(spark, data_dir))


def term_gene_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct genes annotated to each term or a descendant."""
    closure = ancestor_closure(spark, data_dir)
    return onto.term_gene_counts(closure, onto.branch_annotation_rows(_read(spark, data_dir, "go_annotations")))


def annotations_outside_dag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotations to terms missing from their branch's graph."""
    closure = ancestor_closure(spark, data_dir)
    return onto.annotations_outside_dag(_read(spark, data_dir, "go_terms"), closure,
                                        _read(spark, data_dir, "go_annotations"))


def evidence_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotation rows and genes per branch and evidence code."""
    return onto.evidence_mix(_read(spark, data_dir, "go_annotations"))


def gene_annotation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene and branch: terms, non-electronic terms, first annotation time."""
    return onto.gene_annotation_summary(_read(spark, data_dir, "go_annotations"))


def ontology_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges and terms that break the graph's assumptions."""
    edges = _read(spark, data_dir, "go_edges")
    return onto.ontology_integrity_check(_read(spark, data_dir, "go_terms"), edges, onto.ancestor_closure(edges))


def annotations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotation rows and newly annotated genes per year and branch."""
    return onto.annotations_by_year(_read(spark, data_dir, "go_annotations"))

"""Ontology terms that a marked group of genes carries more often than chance would have it."""

from __future__ import annotations

from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from genedup.operators.ontology import annotations_in_graph, gene_counts_by_term


def _log_choose(n: int, k: int) -> float:
    return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)


def chance_of_at_least(found: int, drawn: int, marked: int, total: int) -> float:
    """Chance of ``found`` or more marked ones among ``drawn`` of ``total`` taken without replacement."""
    if found <= max(0, drawn - (total - marked)):
        return 1.0
    i = np.arange(found, min(drawn, marked), dtype=float)
    steps = np.log((marked - i) * (drawn - i) / ((i + 1) * (total - marked - drawn + i + 1)))
    first = _log_choose(marked, found) + _log_choose(total - marked, drawn - found) - _log_choose(total, drawn)
    return min(1.0, float(np.exp(first + np.concatenate([[0.0], steps.cumsum()])).sum()))


@F.pandas_udf(DoubleType())
def _p_value(found: pd.Series, drawn: pd.Series, marked: pd.Series, total: pd.Series) -> pd.Series:
    return pd.Series(list(map(chance_of_at_least, found, drawn, marked, total)), dtype=float)


def term_enrichment(genes: DataFrame, closure: DataFrame, annotations: DataFrame) -> DataFrame:
    """Per branch and term: its genes, the close ones among them, the number expected, p-value and q-value.

    ``genes`` has one row per gene (entrez_id, close); those annotated in a branch are its background. The q-value
    holds the false discovery rate by the step-up rule. Genes are counted before any statistic, so the tests and
    their ranking see one row per term of the vocabulary.
    """
    known = annotations_in_graph(annotations, closure).join(genes, "entrez_id")
    background = known.groupBy("ontology").agg(
        F.count_distinct("entrez_id").alias("total"), F.count_distinct(F.when(F.col("close"), F.col("entrez_id"))).alias("marked"))
    terms = gene_counts_by_term(closure, known, F.col("close")).withColumnRenamed("n_flagged", "n_close")
    tested = terms.join(background, "ontology").withColumn("p_value", _p_value("n_close", "n_genes", "marked", "total"))
    branch = Window.partitionBy("ontology")
    # Equal p-values are peers: both ranks below include all of them.
    ranked = tested.withColumn("_q", F.col("p_value") * F.count(F.lit(1)).over(branch) / F.count(F.lit(1)).over(branch.orderBy("p_value")))
    return ranked.select("ontology", "term", "n_genes", "n_close", (F.col("n_genes") * F.col("marked") / F.col("total")).alias("expected"),
                         "p_value", F.min("_q").over(branch.orderBy(F.desc("p_value"))).alias("q_value"))

"""Scan the input tables of a data folder, one Parquet file or folder per table.

A table that has no Parquet file may be given as a tab-separated download with a header line instead.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from genedup.schemas import INPUTS, REQUIRED, bind_schema
from genedup.sources.tsv import read_tsv

TEXT_ENDINGS = (".tsv.gz", ".tsv")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _open(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    try:
        return spark.read.parquet(table_path(data_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        for ending in TEXT_ENDINGS:
            try:
                return read_tsv(spark, f"{data_dir.rstrip('/')}/{name}{ending}", empty_as_null=True)
            except AnalysisException as missing:
                if missing.getCondition() != "PATH_NOT_FOUND":
                    raise
        raise


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, bound by name to its fixed schema.

    Only the columns a query later selects are read: the cast projection prunes through to the scan.
    """
    return _bound(_open(spark, data_dir, name), name)


def read_text_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """An input table from a tab-separated download with a header line; empty fields and ``NA`` are missing values."""
    return _bound(read_tsv(spark, path, empty_as_null=True), name)


def _bound(table: DataFrame, name: str) -> DataFrame:
    if missing := [c for c in REQUIRED.get(name, INPUTS[name].names) if c not in table.columns]:
        raise ValueError(f"table {name} lacks the columns {', '.join(missing)}")
    return bind_schema(table, INPUTS[name])


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, n) for n in names]

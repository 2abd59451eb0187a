"""Build small input folders for tests: each table written as Parquet under a fresh folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

from genedup.schemas import INPUTS


def write_tables(spark: SparkSession, tables: dict[str, list[dict]]) -> str:
    """Write each named table (rows as dicts; absent columns are null) and return the folder."""
    folder = tempfile.mkdtemp(prefix="genedup-tables-")
    for name, schema in INPUTS.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder

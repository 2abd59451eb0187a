"""Helpers to compare a Spark result with a DuckDB statement or with expected rows, as multisets."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("registry", "homologs", "homologs_previous", "domains", "domains_previous", "domains_other", "go_terms", "go_edges", "go_annotations")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in records)


def spark_rows(df: DataFrame, digits: int = 6) -> Counter:
    return rows_of([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql: str, digits: int = 6) -> Counter:
    return rows_of(con.execute(sql).fetchall(), digits)


def assert_same(actual: Counter, expected: Counter, label: str = "") -> None:
    if actual != expected:
        missing = list((expected - actual).items())[:5]
        extra = list((actual - expected).items())[:5]
        raise AssertionError(f"{label}: {sum(actual.values())} rows vs {sum(expected.values())} expected; "
                             f"missing {missing}; unexpected {extra}")

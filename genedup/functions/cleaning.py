"""Value cleaning: blanks and NaN made null, whitespace and case tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes null, so that comparisons such as ``x >= 50`` fail instead of passing."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_blank(c: Column) -> Column:
    """True for null or the empty string; no trimming."""
    return c.isNull() | (c == F.lit(""))


def blank_to_null(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def present(c: Column) -> Column:
    """Neither null nor empty."""
    return c.isNotNull() & (c != F.lit(""))

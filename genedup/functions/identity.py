"""Identity thresholds: predicates on the forward and reverse percent identity of a pair.

A missing identity never passes. The predicates are wrapped in ``coalesce(..., false)`` so they are
plain booleans usable in ``count_if`` and ``filter``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Percent-identity thresholds of the count profiles.
THRESHOLDS = (0, 10, 20, 30, 40, 50)

FORWARD = "hp_perc_id"
REVERSE = "hp_perc_id_r1"


def passes_one_way(threshold: float, forward: str = FORWARD) -> Column:
    """Forward identity reaches the threshold (``>=``)."""
    return F.coalesce(F.col(forward) >= F.lit(threshold), F.lit(False))


def passes_two_way(threshold: float, forward: str = FORWARD, reverse: str = REVERSE) -> Column:
    """Forward and reverse identity of the same row both reach the threshold."""
    return F.coalesce((F.col(forward) >= F.lit(threshold)) & (F.col(reverse) >= F.lit(threshold)), F.lit(False))


def passes(threshold: float, two_way: bool) -> Column:
    return passes_two_way(threshold) if two_way else passes_one_way(threshold)

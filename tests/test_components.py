"""Connected components on chains, stars and an empty graph."""

from __future__ import annotations

import random

from genedup.operators import components


def test_long_chain_takes_few_steps(spark, monkeypatch):
    """2,000 nodes in a row, the smallest at the far end, and a second component."""
    steps = []
    write = components.materialize_path
    monkeypatch.setattr(components, "materialize_path", lambda df, label: steps.append(label) or write(df, label))
    names = [f"g{i:05d}" for i in range(2000)]
    rows = list(zip(names, names[1:])) + [("x2", "x1"), ("x2", "x3")]
    random.Random(3).shuffle(rows)
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(rows, "src string, dst string")).collect()))
    assert {got[n] for n in names} == {"g00000"} and {got[n] for n in ("x1", "x2", "x3")} == {"x1"}
    assert len(got) == 2003 and steps.count("pointers") <= 20


def test_no_edges(spark):
    assert components.connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0

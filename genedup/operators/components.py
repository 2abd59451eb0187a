"""Connected components of a graph of any size, by contraction.

In each round every node points at its smallest neighbour, or at itself if it is smaller. Pointers are followed until
they stop changing, in a logarithmic number of steps. Then every edge end is replaced by the node it points at, and
edges within one node and repeated edges go. The next round works on this smaller graph. Long chains shrink as fast
as dense groups. Each table is written to the shared checkpoint folder, which cuts the lineage, and removed once
nothing reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genedup.session import materialize_path, remove_scratch

MOST_ROUNDS = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (src, dst); label is the smallest node of its component."""
    spark = edges.sparkSession
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both, edges_path = materialize_path(both.distinct(), "edges")
    labels, labels_path = None, None
    for _ in range(MOST_ROUNDS):
        pointers, pointers_path = _follow(both.groupBy(F.col("src").alias("node"))
                                          .agg(F.least(F.min("dst"), F.first("src")).alias("label")))
        if labels is None:
            labels, labels_path = pointers, pointers_path
        else:
            up = pointers.select(F.col("node").alias("label"), F.col("label").alias("up"))
            joined = labels.join(up, "label", "left").select("node", F.coalesce("up", "label").alias("label"))
            new, new_path = materialize_path(joined, "labels")
            remove_scratch(spark, labels_path)
            labels, labels_path = new, new_path
        ends = {end: pointers.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label")) for end in ("src", "dst")}
        smaller = (both.join(ends["src"], "src").join(ends["dst"], "dst")
                   .select(F.col("src_label").alias("src"), F.col("dst_label").alias("dst")).where("src <> dst").distinct())
        smaller, smaller_path = materialize_path(smaller, "edges")
        remove_scratch(spark, edges_path)
        if pointers_path != labels_path:
            remove_scratch(spark, pointers_path)
        both, edges_path = smaller, smaller_path
        if both.isEmpty():
            remove_scratch(spark, edges_path)
            return labels
    raise RuntimeError(f"components still changing after {MOST_ROUNDS} rounds")


def _follow(pointers: DataFrame) -> tuple[DataFrame, str]:
    """Replace each node's label by its label's label until none changes."""
    pointers, path = materialize_path(pointers, "pointers")
    while True:
        up = pointers.select(F.col("node").alias("label"), F.col("label").alias("up"))
        jumped = pointers.join(up, "label").select("node", F.col("up").alias("label"), (F.col("up") != F.col("label")).alias("moved"))
        jumped, jumped_path = materialize_path(jumped, "pointers")
        remove_scratch(pointers.sparkSession, path)
        pointers, path = jumped.select("node", "label"), jumped_path
        if jumped.where("moved").isEmpty():
            return pointers, path

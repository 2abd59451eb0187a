"""A Merkle manifest of a table: digests of all rows, of each group of rows and of the whole, with proofs.

The rows of a group are ordered by key and hashed together in runs of FAN_OUT, the results again, until one digest is left
for the group; the digests of all groups give the root in the same way. The proof of a row lists, level by level, the
digests that its own is hashed with, so anyone who holds the root can check one row without the others.

Rows get their places from a distributed sort. Then a window over BLOCK neighbouring rows climbs several levels at once: on
each level the first row of every node carries its digest, lag and lead columns at a fixed offset fetch its siblings, as
far as its slot and the length of its run allow, and the first of a run hashes the parent. The tops of the blocks
are the rows of the next climb. Blocks are equally large whatever the size of a group, so no task holds a whole one.

Null keys come first, in groups and rows alike. Rows with equal keys are ordered by digest, so repeated rows are leaves of
their own. Texts of any length count whole. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genedup.session import materialize

FAN_OUT, LEVELS = 2, 8
BLOCK = FAN_OUT ** LEVELS
STEP = "struct<before:string,after:string>"


def digest(*parts: Column) -> Column:
    """SHA-256 of texts joined without separator, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf(*values: Column) -> Column:
    """Digest of the values of a row: each with its length in UTF-8 bytes before it, a dash if null."""
    texts = (v.cast("string") for v in values)
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def placed(nodes: DataFrame) -> DataFrame:
    """Replaces ``key`` by ``place``, a node's rank in its group from 0, and ``members``, the size of the group.

    The sort deals the rows to tasks by range. Per task and group only a count and a first row number are gathered.
    """
    nodes = materialize(nodes.withColumn("at", F.monotonically_increasing_id()), "leaves")
    keys = [F.col(c).asc_nulls_first() for c in ("group", "key", "digest", "at")]
    nodes = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("key")
    nodes = materialize(nodes.withColumn("task", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()), "sorted-leaves")
    counts = nodes.groupBy(F.col("group").alias("of"), F.col("task").alias("part")).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    whole = Window.partitionBy("of")
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    counts = counts.select("of", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("members"))
    return nodes.join(counts, (F.col("task") == F.col("part")) & F.col("group").eqNullSafe(F.col("of"))).select(
        "group", "digest", "row", (F.col("at") + F.col("shift")).alias("place"), "members")


def climb(nodes: DataFrame) -> DataFrame:
    """Adds ``steps``, the siblings of each node up to its block's top, and on the first row of a block ``top``."""
    block = Window.partitionBy("group", "block").orderBy("place")
    nodes = nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).withColumn("node0", F.col("digest"))
    for level in range(LEVELS):
        width, own = FAN_OUT ** level, F.col(f"node{level}")
        slot = F.pmod(F.floor(F.col("place") / width), F.lit(FAN_OUT))
        run = slot + F.ceil((F.col("members") - F.col("place")) / width)  # slots taken in this run, or more
        before = (F.when(slot >= k, F.lag(own, k * width).over(block)).otherwise("") for k in range(FAN_OUT - 1, 0, -1))
        after = (F.when((slot + k < FAN_OUT) & (slot + k < run), F.lead(own, k * width).over(block)).otherwise("") for k in range(1, FAN_OUT))
        is_node, unfinished = F.pmod("place", F.lit(width)) == 0, F.col("members") > width
        step = F.struct(F.concat(*before).alias("before"), F.concat(*after).alias("after"))
        nodes = nodes.withColumn(f"step{level}", F.when(is_node & unfinished, step))
        parent = F.when(unfinished, digest(own, F.col(f"step{level}.after"))).otherwise(own)
        nodes = nodes.withColumn(f"node{level + 1}", F.when(F.pmod("place", F.lit(width * FAN_OUT)) == 0, parent))
    # A node's siblings stand on its first row, which is the last to hold any up to each of its rows.
    steps = (F.last(f"step{level}", ignorenulls=True).over(block) for level in range(LEVELS))
    return nodes.select("group", "digest", "row", "place", "members", "block", F.array(*steps).alias("steps"), F.col(f"node{LEVELS}").alias("top"))


def proofs(nodes: DataFrame) -> DataFrame:
    """(group, row, top, proof): the digest of each node's group, and the siblings on the way there."""
    if nodes.where("members > 1").isEmpty():
        return nodes.select("group", "row", F.col("digest").alias("top"), F.array().cast(f"array<{STEP}>").alias("proof"))
    climbed = climb(nodes)
    tops = climbed.where(F.pmod("place", F.lit(BLOCK)) == 0).select(
        "group", F.col("top").alias("digest"), F.struct("block").alias("row"), F.col("block").alias("place"), F.ceil(F.col("members") / BLOCK).alias("members"))
    above = proofs(materialize(tops, "block-tops"))
    above = above.select(F.col("group").alias("of"), F.col("row.block").alias("part"), F.col("top").alias("last"), F.col("proof").alias("rest"))
    steps = F.filter("steps", lambda s: s.isNotNull())
    return climbed.join(above, (F.col("block") == F.col("part")) & F.col("group").eqNullSafe(F.col("of"))).select(
        "group", "row", F.col("last").alias("top"), F.concat(steps, "rest").alias("proof"))


def manifest(rows: DataFrame, digest_: Column, group: str, key: str) -> DataFrame:
    """(row, subroot, root, proof) for each row of ``rows``, whose columns are in ``row``.

    ``digest_`` is the row's leaf, ``group`` its group and ``key`` what orders the rows of a group.
    """
    leaves = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), digest_.alias("digest"), F.struct(*rows.columns).alias("row"))
    found = proofs(placed(leaves))
    groups = found.groupBy("group").agg(F.first("top").alias("digest"))
    groups = groups.select(F.lit(0).alias("group"), F.col("group").alias("key"), "digest", F.struct("group").alias("row"))
    roots = proofs(placed(groups)).select(F.col("row.group").alias("of"), F.col("top").alias("root"), F.col("proof").alias("rest"))
    return found.join(roots, F.col("group").eqNullSafe(F.col("of"))).select(
        "row", F.col("top").alias("subroot"), "root", F.concat("proof", "rest").alias("proof"))


def fold(start: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, start, lambda own, step: digest(step["before"], own, step["after"]))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's leaf and proof, checked against the root after some rows were changed.

    The change adds 1 to n_chars where 7 divides the CRC-32 of the id, so exactly those rows must fail.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    values = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    changed = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 0
    now = values | {"n_chars": F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    leaves = docs.select("doc_id", "lang", leaf(*values.values()).alias("leaf"), leaf(*now.values()).alias("now"))
    siblings = F.transform("proof", lambda s: F.concat(s["before"], s["after"]))
    found = manifest(leaves, F.col("leaf"), "lang", "doc_id").select(
        "row.doc_id", "row.leaf", "subroot", "root", digest(F.array_join(siblings, "")).alias("proof_sha256"),
        fold(F.col("row.now"), F.col("proof")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))

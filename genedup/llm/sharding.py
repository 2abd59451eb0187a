"""Sharding of documents into parts of nearly equal bytes by a k-d tree over their metadata.

A cell of the tree is split at the weighted median of its widest dimension until each leaf holds the target
bytes. Medians are found by histograms that Spark counts over all rows, each finer than the last, so only a fixed
number of counts reaches the driver. Equal texts have one place in the tree and stay together. Texts whose
copies weigh more than a hundredth of a leaf are few; they are dealt first, the heaviest to the emptiest leaf, and
the medians make room for them. Copies that outweigh a leaf are dealt in several portions.

Null texts weigh one byte, like empty ones. Null metadata counts as a value of its own. An empty table gives no rows.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genedup.session import materialize

DIMENSIONS = ["length", "lang", "source", "doc_id"]
#: Positions have this many bits for the value and as many below them to tell equal values apart.
VALUE_BITS, TIE_BITS = 20, 32
BUCKETS, REFINEMENTS = 8192, 3
HEAVY_SHARE = 0.01
SLOTS_PER_TASK = 100_000


def by_cell(values: dict[int, int]) -> Column:
    """The number that belongs to a row's cell; null for other cells."""
    table = [values.get(cell) for cell in range(max(values) + 1)]
    return F.get(F.array(*(F.lit(v).cast("long") for v in table)), F.col("cell"))


def deal(weights: list[int], leaves: int) -> tuple[list[int], list[int]]:
    """The leaf of each weight, dealt heaviest first to the emptiest leaf, and what each leaf then holds."""
    heap = [(0, leaf) for leaf in range(leaves)]
    out = [0] * len(weights)
    for i in sorted(range(len(weights)), key=lambda i: -weights[i]):
        held, out[i] = heapq.heappop(heap)
        heapq.heappush(heap, (held + weights[i], out[i]))
    return out, [held for held, _ in sorted(heap, key=lambda x: x[1])]


def weighted_cuts(points: DataFrame, spans: dict[int, tuple[int, int]], wanted: dict[int, float]) -> dict[int, int]:
    """Per cell the position below which about the wanted weight lies.

    ``spans`` has the first and the last position of each cell. Each pass counts the weight in the buckets of a
    span and goes on with the bucket that the cut falls into.
    """
    spans, wanted = {c: (first, last + 1) for c, (first, last) in spans.items()}, dict(wanted)
    inside = dict.fromkeys(spans, 0)
    for _ in range(REFINEMENTS):
        low, step = {c: s[0] for c, s in spans.items()}, {c: -(-(s[1] - s[0]) // BUCKETS) for c, s in spans.items()}
        past = F.col("at") - by_cell(low)
        bucket = F.round((past - past % by_cell(step)) / by_cell(step)).cast("long").alias("bucket")
        counted = (points.where((past >= 0) & (F.col("at") < by_cell({c: s[1] for c, s in spans.items()})))
                   .groupBy("cell", bucket).agg(F.sum("weight").cast("double").alias("weight")).collect())
        for cell, (first, end) in spans.items():
            for place, weight in sorted((r["bucket"], r["weight"]) for r in counted if r["cell"] == cell):
                start = first + place * step[cell]
                spans[cell], inside[cell] = (start, min(end, start + step[cell])), weight
                if wanted[cell] <= weight:
                    break
                wanted[cell] -= weight
    return {c: spans[c][1] if 2 * wanted[c] > inside[c] else spans[c][0] for c in spans}


def split_at_medians(points: DataFrame, room: list[float]) -> DataFrame:
    """Adds the column cell: the leaf, of as many as ``room`` lists, that each row of ``points`` falls into.

    ``points`` has a weight and one position for each of DIMENSIONS; leaves are filled in proportion to their room.
    """
    points = points.withColumn("cell", F.lit(0))
    leaves = {0: len(room)}  # of the cells still to be split, each named after its first leaf
    while leaves := {c: n for c, n in leaves.items() if n > 1}:
        ends = points.where(F.col("cell").isin(*leaves)).groupBy("cell").agg(
            F.sum("weight").cast("double").alias("weight"),
            *(F.array(F.min(d), F.max(d)).alias(d) for d in DIMENSIONS)).collect()
        if not ends:
            break
        widest = {r["cell"]: max(DIMENSIONS, key=lambda d: r[d][1] - r[d][0]) for r in ends}
        dimension = by_cell({c: DIMENSIONS.index(d) for c, d in widest.items()}).cast("int")
        points = materialize(points.withColumn("at", F.get(F.array(*DIMENSIONS), dimension)), "cells")
        share = {c: sum(room[c:c + n // 2]) / max(1.0, sum(room[c:c + n])) for c, n in leaves.items()}
        cuts = weighted_cuts(points, {r["cell"]: tuple(r[widest[r["cell"]]]) for r in ends},
                             {r["cell"]: share[r["cell"]] * r["weight"] for r in ends})
        right = {c: c + leaves[c] // 2 for c in cuts}
        points = points.withColumn("cell", F.when(F.col("at") >= by_cell(cuts), by_cell(right).cast("int")).otherwise(F.col("cell")))
        leaves = {c: n // 2 for c, n in leaves.items()} | {c + n // 2: n - n // 2 for c, n in leaves.items()}
    return points


def number_rows(rows: DataFrame, count: int) -> DataFrame:
    """Adds slot, gapless from 0 within each shard, in tasks of bounded size."""
    parts = max(1, count // SLOTS_PER_TASK)
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "_part").count()
              .select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("doc_id"))
    return (rows.withColumn("_place", place).join(starts, ["shard", "_part"])
            .withColumn("slot", F.col("_start") + F.col("_place") - 1).drop("_part", "_start", "_place"))


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs`` (doc_id, text, lang, source).

    A leaf's target is the total size divided by ``shards``.
    """
    docs = materialize(docs.select(
        "doc_id", "lang", "source", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("length"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")), "documents-to-shard")
    size = F.col("length") + 1
    rows, total, longest, least, most = docs.agg(
        F.count("*"), F.coalesce(F.sum(size), F.lit(0)), F.max("length"), F.min("doc_id"), F.max("doc_id")).first()
    target = total / shards

    texts = docs.groupBy("text_key").agg(F.sum(size).alias("weight"), F.min("length").alias("length"),
                                         F.min("lang").alias("lang"), F.min("source").alias("source"),
                                         F.min("doc_id").alias("doc_id"))
    scale, tie = (1 << VALUE_BITS) - 1, F.pmod("text_key", F.lit(1 << TIE_BITS))
    value = {"length": F.log1p("length") / F.log1p(F.lit(max(1, longest or 0))) * scale,
             "doc_id": (F.coalesce("doc_id", F.lit(least)) - F.lit(least)) / max(1, (most or 0) - (least or 0)) * scale,
             **{d: F.pmod(F.xxhash64(d), F.lit(scale)) for d in ("lang", "source")}}
    position = {d: F.coalesce(v, F.lit(0)).cast("long") * (1 << TIE_BITS) + tie for d, v in value.items()}
    texts = materialize(texts.select("text_key", "weight", *(position[d].alias(d) for d in DIMENSIONS)), "texts-to-shard")

    # At most shards / HEAVY_SHARE texts are this heavy.
    is_heavy = F.col("weight") > HEAVY_SHARE * target
    portions = F.ceil(F.col("weight") / max(1.0, target)).alias("portions")
    heavy = F.broadcast(texts.where(is_heavy).select("text_key", portions))
    docs = docs.join(heavy, "text_key", "left").withColumn(
        "portion", F.when(F.col("portions").isNotNull(), F.pmod(F.xxhash64("doc_id"), "portions")))
    dealt = docs.where("portion is not null").groupBy("text_key", "portion").agg(F.sum(size).alias("weight"))
    dealt = sorted(dealt.collect())
    leaf, held = deal([r["weight"] for r in dealt], shards)
    light = split_at_medians(texts.where(~is_heavy), [max(0.0, target - h) for h in held])

    where = docs.sparkSession.createDataFrame([(r["text_key"], r["portion"], s) for r, s in zip(dealt, leaf)],
                                              "text_key long, portion long, shard int")
    out = ["doc_id", size.alias("size"), "text_crc32", F.col("shard").cast("int")]
    placed = (docs.where("portion is not null").join(F.broadcast(where), ["text_key", "portion"]).select(*out)
              .unionByName(docs.where("portion is null").join(light.select("text_key", F.col("cell").alias("shard")),
                                                              "text_key").select(*out)))
    return number_rows(materialize(placed, "sharded"), rows)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    docs = shard_by_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"), 16)
    return docs.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))

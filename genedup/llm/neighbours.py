"""Approximate search for the vectors with the largest inner product, by collision counting.

Vectors get one more component that gives them all the same length, so that the largest inner product with a
query is the smallest distance to it. Vectors are dealt into blocks of bounded size. A block projects its vectors
on many random directions and keeps each projection as a sorted array. A query opens a window around its own
projection in every array and widens all windows step by step, as if the vectors were hashed anew with wider
buckets. Vectors found in enough windows are verified with the exact inner product, until a set share of
the block is. Queries and blocks meet in a grid, so no task holds more than one block of each.

Vectors that are null, zero, or hold a null, infinite or NaN component take no part. Vectors only meet those of
the same dimension. Equal scores are ranked by id. Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_ROWS = 4096
PROJECTIONS = 128
#: A vector is verified once it lies in this share of the windows.
COLLISIONS = 0.85
#: Windows stop widening when this share of a block is verified.
VERIFIED = 0.12
FIRST_WINDOW, WIDENING = 1.3, 1.1
#: Windows are rounded outwards to this many places of a projection.
PLACES = 8
#: Queries whose collisions are counted at once.
TOGETHER = 64
FOUND = "query_id long, vec_id long, score double"


class Block:
    """One block of vectors with its sorted projections, and which vectors lie below every so many places of each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, radius: float) -> None:
        self.ids, self.vectors, self.radius = ids, vectors, radius
        rest = np.sqrt(np.maximum(radius ** 2 - (vectors ** 2).sum(axis=1), 0))
        self.directions = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
        projected = (np.column_stack([vectors, rest]) / radius @ self.directions).T
        self.sorted = np.sort(projected, axis=1)
        # One bit per vector: set in the first cut above its place, then in all later ones.
        order, place = projected.argsort(axis=1, kind="stable"), np.arange(len(ids))
        self.below = np.zeros((PROJECTIONS, -(-len(ids) // PLACES) + 1, -(-len(ids) // 64)), np.uint64)
        for bits, vector in zip(self.below, order.astype(np.uint64)):
            np.bitwise_or.at(bits.reshape(-1), (place // PLACES + 1) * bits.shape[1] + (vector >> np.uint64(6)).astype(np.int64),
                             np.uint64(1) << (vector & np.uint64(63)))
            np.bitwise_or.accumulate(bits, axis=0, out=bits)

    def colliding(self, at: np.ndarray, width: float) -> np.ndarray:
        """Which vectors lie in enough of the windows of each query, given its projections; a window ends at a whole cut."""
        low, high = (np.stack([row.searchsorted(x + side * width, "left" if side < 0 else "right") for row, x in zip(self.sorted, at.T)])
                     for side in (-1, 1))
        each = np.arange(PROJECTIONS)[:, None]
        counts = [self.below[each, -(-high // PLACES)] ^ self.below[each, low // PLACES]]
        while len(counts[0]) > 1:  # counts are binary numbers, one array per digit: 64 vectors are counted at once
            counts = _added([digit[::2] for digit in counts], [digit[1::2] for digit in counts])
        more, equal = np.zeros_like(counts[0][0]), ~np.zeros_like(counts[0][0])
        for i, (digit,) in reversed(list(enumerate(counts))):
            if int(np.ceil(COLLISIONS * PROJECTIONS)) >> i & 1:
                equal &= digit
            else:
                more |= equal & digit
                equal &= ~digit
        return np.unpackbits((more | equal).view(np.uint8), axis=1, count=len(self.ids), bitorder="little").view(bool)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its id, and the ids and scores of the best ``k`` verified vectors other than itself."""
        at = queries / np.sqrt((queries ** 2).sum(axis=1, keepdims=True)) @ self.directions[:-1]
        enough = min(len(self.ids), k + 1 + int(VERIFIED * len(self.ids)))
        first = FIRST_WINDOW
        for start in range(0, len(queries), TOGETHER):
            width, waiting = first, np.arange(start, min(start + TOGETHER, len(queries)))
            while len(waiting):
                found = self.colliding(at[waiting], width)
                done = found.sum(axis=1) >= enough
                if start == 0 and not done.any():
                    first = width * WIDENING  # too narrow for all of the first queries: the others begin wider
                for q, inside in zip(waiting[done], found[done]):
                    hits = np.flatnonzero(inside)
                    hits = hits[self.ids[hits] != query_ids[q]]
                    if len(hits) > k:  # a quick product, give or take its rounding, leaves few to score one by one
                        quick = self.vectors[hits] @ queries[q]
                        hits = hits[quick >= np.partition(quick, -k)[-k] - 1e-12 * self.radius * np.linalg.norm(queries[q])]
                    score = (self.vectors[hits] * queries[q]).sum(axis=1)
                    best = np.lexsort((self.ids[hits], -score))[:k]
                    yield query_ids[q], self.ids[hits[best]], score[best]
                width, waiting = width * WIDENING, waiting[~done]


def _added(a: list[np.ndarray], b: list[np.ndarray]) -> list[np.ndarray]:
    """Sums of binary numbers given by their digits, lowest first."""
    digits, carry = [], np.uint64(0)
    for x, y in zip(a, b):
        either = x ^ y
        digits.append(either ^ carry)
        carry = x & y | either & carry
    return [*digits, carry]


def usable(vector: Column) -> Column:
    """Whether a vector can take part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best matches of each query row of ``vectors`` (vec_id, embedding)."""
    rows = (vectors.where(usable(F.col("embedding")))
            .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("asks")))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    many, asking, radius = rows.agg(F.count("*"), F.count_if("asks"), F.max(norm)).first()
    blocks, lists = (max(1, -(-n // BLOCK_ROWS)) for n in (many, asking))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(lists)).alias("part")

    def every(n: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name)

    size = F.size("embedding").alias("size")
    base = rows.select("vec_id", "embedding", size, block, every(lists, "part"))
    queries = rows.where("asks").select("vec_id", "embedding", size, part, every(blocks, "block"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        # In order of id, as the widths that later queries begin with follow from the first ones.
        asked, held = asked.sort_values("vec_id"), held.sort_values("vec_id")
        index = Block(held["vec_id"].to_numpy(), np.stack(held["embedding"].to_numpy()), radius)
        queries, ids, scores = zip(*index.search(asked["vec_id"].to_numpy(), np.stack(asked["embedding"].to_numpy()), k))
        return pd.DataFrame({"query_id": np.repeat(queries, [len(i) for i in ids]), "vec_id": np.concatenate(ids), "score": np.concatenate(scores)})

    keys = ("size", "block", "part")
    found = queries.groupBy(*keys).cogroup(base.groupBy(*keys)).applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches, among all embeddings, of every vector whose id is divisible by 20."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)

"""Join of documents whose sets of word n-grams overlap, by bands of MinHash values and exact verification.

Every document gets one MinHash signature per tree. Two documents meet where they share a prefix of it. All prefixes have
one length, the longest at which documents of the least similarity asked for meet in some tree with the target recall.
As the join asks for all pairs above a similarity, not for a number of partners, no document needs a shorter prefix.
The Jaccard similarity of documents that meet is computed exactly from their n-gram sets.

Documents with equal sets are joined as one, so copies cost nothing. Documents that meet, directly or through others, form
a group. A small group is compared as a whole. Shared passages can chain a large one, so there only documents with a common
prefix are compared, each pair in the first tree where it has one: a chain costs about its number of links. Prefixes
that very many documents share are cut into blocks, and each task compares two; pairs are counted there and never leave it.

Words are separated by white space; case is ignored. A text of fewer words than an n-gram has one n-gram of all its
words. Null texts and texts without words are linked to nothing. Rows with the same doc_id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genedup.llm.language import in_groups
from genedup.operators.components import connected_components
from genedup.session import materialize

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.999
TREES, DEPTH = 24, 10
BLOCK_DOCUMENTS = 512
GROUPS_PER_TASK = 400

_random = np.random.default_rng(5)
FACTORS = _random.integers(1, 1 << 63, TREES * DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = _random.integers(1, 1 << 63, 1024, np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.array([chr(c).isspace() for c in range(1 << 16)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ngrams(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct hashes of the word n-grams of each text."""
    joined = "\n".join(t.lower() for t in texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t.lower()) + 1 for t in texts])
    space = SPACE[np.minimum(codes, 0xFFFF)]
    start = np.flatnonzero(~space & np.append(True, space[:-1]))
    if not len(start):
        return [np.zeros(0, np.uint64)] * len(texts)
    word = np.cumsum(~space & np.append(True, space[:-1])) - 1
    place = np.arange(len(codes)) - start[np.maximum(word, 0)]
    letters = np.where(space, np.uint64(0), (codes.astype(np.uint64) + np.uint64(1)) * PLACES[place % len(PLACES)])
    words = mix(np.add.reduceat(letters, start))
    bounds = np.append(0, np.searchsorted(start, ends))
    out = []
    for a, b in zip(bounds, bounds[1:]):
        own = np.append(words[a:b], np.zeros(max(0, WORDS - (b - a)), np.uint64)) if b > a else words[a:b]
        rolled = sum((own[k:len(own) - WORDS + 1 + k] * PLACES[k] for k in range(WORDS)), np.uint64(0)) if b > a else own
        out.append(np.unique(mix(rolled)))
    return out


def signature(grams: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a document's n-grams."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 512):
        np.minimum(least, (grams[None, at:at + 512] * FACTORS[:, None]).min(axis=1), out=least)
    return least


def prefix_length(similarity: float, recall: float) -> int:
    """The longest prefix at which documents this similar meet in some tree with the wanted probability."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity ** length) ** TREES < recall:
        length -= 1
    return length


def sketch(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, grams, meets): a key of each document's n-gram set, and its prefix in each tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, meets = [], []
            for texts in in_groups(t.as_py() for t in batch.column("text")):
                for grams in ngrams(texts):
                    keys.append(xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63) if len(grams) else None)
                    prefix = signature(grams).reshape(TREES, DEPTH)[:, :length] * PLACES[:length]
                    meets.append(mix(prefix.sum(axis=1) + np.arange(TREES, dtype=np.uint64)).view(np.int64) if len(grams) else None)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(keys, pa.int64()), pa.array(
                meets, pa.list_(pa.int64()))], ["doc_id", "grams", "meets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, grams long, meets array<long>")


def gram_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, rest of the columns, set): the n-gram hashes of each row of ``docs``, packed, instead of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [g.tobytes() for texts in in_groups(t.as_py() for t in batch.column("text")) for g in ngrams(texts)]
            others = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(packed, pa.binary())], [*others, "set"])

    kept = ", ".join(f"{n} {t}" for n, t in docs.dtypes if n != "text")
    return docs.mapInArrow(run, f"{kept}, set binary")


def similarities(sets: list[np.ndarray]) -> np.ndarray:
    """The Jaccard similarity of each pair of n-gram sets."""
    size = np.array(list(map(len, sets)), np.float32)
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), size.astype(int)), count > 1
    code, row = (np.cumsum(shared) - 1)[code[shared[code]]], row[shared[code]]
    order = np.argsort(code, kind="stable")
    code, row, common = code[order], row[order], np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(code, (at, at + 4096))
        held = np.zeros((len(sets), min(4096, int(shared.sum()) - at)), np.float32)
        held[row[a:b], code[a:b] - at] = 1
        common += held @ held.T
    return common / (size[:, None] + size[None, :] - common)


def link(members: pd.DataFrame) -> pd.DataFrame:
    """Links of each of some documents to the others, and the smallest id it is connected to.

    Of documents that met in a tree (``tree`` is not -1), only pairs count that met in none before it. With two blocks,
    only links between them count, or within the first if both are the same.
    """
    ids, copies, block, tree = (members[c].to_numpy() for c in ("doc_id", "copies", "block", "tree"))
    linked = similarities([np.frombuffer(s, np.uint64) for s in members["set"]]) >= SIMILARITY - 1e-6
    np.fill_diagonal(linked, False)
    if tree[0] > 0:
        before = np.stack(members["meets"].to_numpy())[:, :tree[0]]
        for one in before.T:
            linked &= one[:, None] != one[None, :]
    if block.min() != block.max():
        linked &= block[:, None] != block[None, :]
    label = ids.copy()
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == label).all():
            return pd.DataFrame({"doc_id": ids, "n_links": linked @ copies, "label": label, "large": tree >= 0})
        label = lower


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links) for every document of ``docs`` (doc_id, text).

    ``n_links`` counts the other documents that are at least SIMILARITY similar. Documents connected by links have
    the same ``class_id``, the smallest doc_id among them.
    """
    sketches = materialize(sketch(docs, prefix_length(SIMILARITY, RECALL)), "sketches")
    # Documents with equal sets have equal prefixes.
    unique = materialize(sketches.where("grams is not null").groupBy("grams").agg(
        F.min("doc_id").alias("doc_id"), F.count_distinct("doc_id").alias("copies"), F.min("meets").alias("meets")), "unique-sets")
    met = unique.select("doc_id", F.explode("meets").alias("prefix"))
    first = met.groupBy("prefix").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    edges = met.join(first, "prefix").where("doc_id <> first").select(F.col("first").alias("src"), F.col("doc_id").alias("dst"))
    groups = connected_components(edges).withColumnRenamed("node", "doc_id").withColumnRenamed("label", "group")
    sizes = groups.groupBy("group").agg(F.count("*").alias("size"))
    members = materialize(groups.join(sizes, "group").join(unique, "doc_id").drop("grams"), "candidates")
    sets = gram_sets(docs.select(F.col("doc_id").cast("long"), "text").join(members, "doc_id"))
    zero = F.lit(0).cast("long")
    # A small group is compared as a whole. In a large one, which may be a long chain, only documents that met are.
    small, large = F.col("size") <= BLOCK_DOCUMENTS, members.where(F.col("size") > BLOCK_DOCUMENTS)
    whole = sets.where(small).select("doc_id", "copies", "set", F.array().cast("array<long>").alias("meets"), F.lit(-1).alias("tree"), "group",
                                     zero.alias("block"), zero.alias("low"), zero.alias("high"), F.lit(False).alias("split"))
    trees = large.select("doc_id", F.posexplode("meets").alias("tree", "group")).join(first.select(F.col("prefix").alias("group"), "n"), "group")
    trees = trees.withColumn("blocks", F.ceil(F.col("n") / BLOCK_DOCUMENTS)).withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    trees = trees.select("*", F.explode(F.sequence(zero, F.col("blocks") - 1)).alias("other"))
    parted = sets.where(~small).drop("group").join(trees, "doc_id").select(
        "doc_id", "copies", "set", "meets", "tree", "group", "block", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"), (F.col("blocks") > 1).alias("split"))
    tasks = max(1, (members.count() + (TREES - 1) * large.count()) // GROUPS_PER_TASK)
    task = F.when(F.col("split"), F.col("group")).otherwise(F.pmod(F.xxhash64("group"), F.lit(tasks)))

    def verify(task: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([link(group.drop_duplicates("doc_id")) for _, group in task.groupby(["tree", "group"])])

    links = materialize(whole.unionByName(parted).withColumn("task", task).groupBy("split", "task", "low", "high").applyInPandas(
        verify, "doc_id long, n_links long, label long, large boolean"), "links")
    counted = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"), F.min("label").alias("label"))
    spread = connected_components(links.where("large").select(F.col("label").alias("src"), F.col("doc_id").alias("dst")))
    counted = counted.join(spread.select(F.col("node").alias("doc_id"), F.col("label").alias("joined")), "doc_id", "left")
    classes = unique.select("doc_id", "grams", "copies").join(counted, "doc_id", "left").select(
        "grams", F.coalesce("joined", "label", "doc_id").alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketches.select("doc_id", "grams").join(classes, "grams", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, and its number of near copies."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))

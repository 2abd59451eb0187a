"""Byte-pair encoding and decoding by a table of ranked byte strings, with a segment tree for every word.

The leaves of a word's tree are its byte positions. Each holds the rank of the pair of tokens that begins there, and every
inner node the lowest rank below it, the leftmost of equal ones. The root names the next merge. A merge changes
three leaves: that of the new token, of the one it swallowed and of its left neighbour, and the nodes above them. So a word
of n bytes takes at most n merges of log n steps, however long it is. The words of several texts merge side by side.

A word that is itself in the table is one token, even where merging would not lead to it. Ids are packed as
little-endian unsigned 32-bit integers. Null texts encode like empty ones, to no ids. Texts of any length are encoded
whole, repeated rows each for itself; an empty table gives no rows.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genedup.llm.bpe import PieceEncoder, copy_of, ship

#: Above all ranks.
NEVER = 1 << 30


def default_ranks() -> str:
    """Path of the multilingual rank table in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class Ranks:
    """The rank of each byte string, which is its id, and of each pair of ids that forms one."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:  # a line holds a string in base 64 and its rank
            self.of = {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        pairs = {(self.of[token[:k]] << 32 | self.of[token[k:]]): rank for token, rank in self.of.items()
                 for k in range(1, len(token)) if token[:k] in self.of and token[k:] in self.of}
        self.bytes = np.array([self.of[bytes([b])] for b in range(256)], np.int64)
        self.pairs, self.ranks = np.array(sorted(pairs.items()), np.int64).T.copy()

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NEVER)


def merge_together(words: list[bytes], leaves: int, ranks: Ranks) -> tuple[np.ndarray, np.ndarray]:
    """The ids of words of at most ``leaves`` bytes, one after another, and how many each has.

    Every word has its own tree, and in each step every word with a merge left makes its next one.
    """
    many, length = len(words), np.fromiter(map(len, words), np.int64, len(words))
    place = np.arange(leaves)
    ids = ranks.bytes[np.array(words, f"S{leaves}").view(np.uint8).reshape(many, leaves)]
    live = place < length[:, None]
    after, before = np.tile(np.append(place + 1, 0), (many, 1)), np.tile(np.append(place - 1, 0), (many, 1))
    tree = np.full((many, 2 * leaves), NEVER << 6)
    tree[:, leaves:-1] = np.where(live[:, 1:], ranks.pair(ids[:, :-1], ids[:, 1:]) << 6 | place[:-1], NEVER << 6)
    level = leaves
    while level > 1:
        tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
        level //= 2
    row = np.arange(many)
    while len(row):
        first = tree[row, 1]
        row, first = row[first < NEVER << 6], first[first < NEVER << 6]
        at = first & 63
        gone = after[row, at]
        stop = after[row, gone]
        ids[row, at], live[row, gone] = first >> 6, False
        after[row, at], before[row, stop] = stop, at
        left = before[row, at]
        inner = np.maximum(left, 0)
        ends = np.where(stop < length[row], ranks.pair(ids[row, at], ids[row, np.minimum(stop, leaves - 1)]), NEVER)
        tree[row, gone + leaves] = NEVER << 6
        tree[row, at + leaves] = ends << 6 | at
        tree[row[left >= 0], (left + leaves)[left >= 0]] = (ranks.pair(ids[row, inner], ids[row, at]) << 6 | inner)[left >= 0]
        changed, node = np.tile(row, 3), np.concatenate([gone, at, inner]) + leaves
        while len(node) and node[0] > 1:
            node = node >> 1
            tree[changed, node] = np.minimum(tree[changed, 2 * node], tree[changed, 2 * node + 1])
    return ids[live], live.sum(axis=1)


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for one word of any length."""
    n = len(word)
    leaves = 1 << (n - 1).bit_length()
    end, before = [*range(1, n + 1)], [*range(-1, n)]  # where the token at a position ends, and where the one before it begins

    def pair(at: int, stop: int) -> int:
        return ranks.get(word[at:stop], NEVER) << 32 | at

    tree = [0] * leaves + [pair(i, i + 2) for i in range(n - 1)] + [NEVER << 32] * (leaves - n + 1)
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(at: int, value: int) -> None:
        node = at + leaves
        tree[node] = value
        while node > 1:
            value, node = min(value, tree[node ^ 1]), node >> 1
            tree[node] = value

    while (first := tree[1]) < NEVER << 32:
        at = first & 0xFFFFFFFF
        gone = end[at]
        end[at] = stop = end[gone]
        before[stop] = at
        update(gone, NEVER << 32)
        update(at, pair(at, end[stop]) if stop < n else NEVER << 32)
        if at:
            update(before[at], pair(before[at], stop))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at:end[at]]])
        at = end[at]
    return ids


class TreeWords:
    """Ids of words, one after another, and how many each has."""

    def __init__(self, ranks: Ranks) -> None:
        self.ranks = ranks

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        index = dict.fromkeys(words)
        place = np.fromiter(map(dict(zip(index, range(len(index)))).__getitem__, words), np.int64, len(words))
        raw = [w.encode() for w in index]
        whole = np.fromiter((self.ranks.of.get(w, -1) for w in raw), np.int64, len(raw))
        length = np.where(whole < 0, np.fromiter(map(len, raw), np.int64, len(raw)), 1)
        ids, count, start, total = [whole], np.ones(len(raw), np.int64), np.arange(len(raw)), len(raw)
        for low, leaves in ((1, 8), (8, 16), (16, 32), (32, 64)):
            of = np.flatnonzero((length > low) & (length <= leaves))
            found, many = merge_together([raw[i] for i in of], leaves, self.ranks)
            ids.append(found)
            count[of], start[of] = many, total + np.cumsum(many) - many
            total += len(found)
        for i in np.flatnonzero(length > 64):
            ids.append(merge_long(raw[i], self.ranks.of))
            count[i], start[i] = len(ids[-1]), total
            total += len(ids[-1])
        count, start = count[place], start[place]
        at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.concatenate(ids).astype("<u4")[at], count


@lru_cache(1)
def _encoder(name: str) -> PieceEncoder:
    return PieceEncoder({}, TreeWords(Ranks(SparkFiles.get(name))))


@lru_cache(1)
def _tokens(name: str) -> dict[int, bytes]:
    return {rank: token for token, rank in Ranks(SparkFiles.get(name)).of.items()}


def encoder(spark: SparkSession, ranks: str | None = None) -> Callable[[Column], Column]:
    """A column function from texts to packed ids, for one rank table (default: :func:`default_ranks`)."""
    name = ship(spark, "ranks.tiktoken", copy_of(ranks or default_ranks()))

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(_encoder(name).encode_all(t.as_py() for t in texts), pa.binary(), size=len(texts))

    # Declared so that a query which uses the ids several times still encodes each text once.
    return encode.asNondeterministic()


def decoder(spark: SparkSession, ranks: str | None = None) -> Callable[[Column], Column]:
    """A column function from packed ids back to the bytes of the text."""
    name = ship(spark, "ranks.tiktoken", copy_of(ranks or default_ranks()))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        token = _tokens(name).__getitem__
        texts = (b"".join(map(token, np.frombuffer(x.as_py() or b"", "<u4").tolist())) for x in ids)
        return pa.array(texts, pa.binary(), size=len(ids))

    return decode


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its token count and the SHA-256 of its ids and of the bytes they decode to."""
    encode, decode = encoder(spark), decoder(spark)
    ids = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", encode("text").alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decode("ids"), 256).alias("decoded_sha256"))

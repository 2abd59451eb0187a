"""Packing of tokenised documents into sequences of a fixed length with little padding.

A document's ids, closed by an end id, are cut into full sequences and one remainder. Pieces are dealt at random
into groups of bounded size, and each group packs its remainders first-fit decreasing: the longest piece first,
each into the first sequence with room. A tournament tree over the sequences' free places finds that sequence
in a logarithmic number of steps.

Null and empty texts hold the end id alone. Repeated rows are packed once each. A text's length is not bounded:
its pieces go to different groups, whose number follows from that of all pieces. An empty table gives no rows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genedup.llm.bpe import Vocabulary, copy_of, default_tokenizer, ship
from genedup.session import materialize

PIECES_PER_GROUP = 20_000
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


#: The published split pattern of this kind of vocabulary.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(1)
def _encoding(name: str) -> tiktoken.Encoding:
    """The tokenizer library's encoding for a vocabulary file numbered in merge order."""
    vocabulary = Vocabulary(SparkFiles.get(name))
    if (np.diff(vocabulary.merged[np.argsort(vocabulary.ranks)]) <= 0).any():
        raise ValueError("the vocabulary is not numbered in merge order")
    ranks = {t: i for i, t in enumerate(vocabulary.tokens) if t.decode("utf-8", "replace") not in vocabulary.special}
    return tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=vocabulary.special)


def cut_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """Pieces of at most ``capacity`` ids of each row of ``docs`` (doc_id, text), with a checksum of their ids."""
    name = ship(docs.sparkSession, "vocabulary.json", copy_of(tokenizer or default_tokenizer()))
    end = np.uint32(end_id).tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = _encoding(name).encode_to_numpy(text.as_py() or "", allowed_special="all").astype("<u4").tobytes() + end
                for at in range(0, len(ids), 4 * capacity):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECE)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there."""
    leaves = 1 << max(0, math.ceil(math.log2(max(1, len(lengths)))))
    room = [capacity] * (2 * leaves)  # room[1] is the winner; the bins are the last half
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, rows: int, capacity: int = 1024) -> DataFrame:
    """Adds sequence_id and offset to ``pieces``, of which there are about ``rows``.

    Groups are independent, so the number of sequences left partly empty grows with the number of groups:
    about one in ten thousand.
    """
    groups = max(1, math.ceil(rows / PIECES_PER_GROUP))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start"], ignore_index=True)
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        placed = group.drop(columns="_group")
        return placed.assign(sequence_id=(int(group["_group"].iat[0]) << 32) + bins, offset=offsets)

    return (pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
            .groupBy("_group").applyInPandas(place, PIECE + ", sequence_id long, offset long"))


def pack_documents(docs: DataFrame, capacity: int = 1024) -> DataFrame:
    """Every piece of every document of ``docs`` (doc_id, text) with its place in a sequence."""
    pieces = materialize(cut_documents(docs, capacity), "pieces")
    return pack(pieces, pieces.count(), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table packed into sequences of at most 1024 ids, closed by id 0."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))

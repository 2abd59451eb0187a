"""Phrases whose words stand together more often than chance, found by merging stripes.

The stripe of a phrase counts the words that follow it. Every task counts stripes over a few million characters at a time,
and Spark adds them up word by word. A merged stripe tells how often the phrases that are one word longer occur, which is
also the total of the stripes that these have in turn, and the largest of its counts tells whether one longer phrase makes up
all occurrences. The first stripe, of the empty phrase, counts all words.

A phrase can only be frequent if the phrases one word shorter that it begins and ends with are, so each scan skips the others,
and after the second one only the runs of words are read in which every two neighbours are frequent. Frequent phrases are
told by a bitmap of fixed size: where it errs, a rare phrase is counted and dropped afterwards, so results stay exact
however full it gets. The stripes of the commonest words are cut by the following word into parts, so that none piles up in one task.

Letters A to Z are lower-cased. The marks ``.,;:!?`` and line breaks end a piece of text, and blanks and tabs separate
words. Null and empty texts have no words. Rows count as often as they occur. Documents without a language are
counted as UNKNOWN. A table without frequent phrases gives no rows. Other columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genedup.session import materialize

UNKNOWN = "und"
#: Bytes of text that a task counts at once.
GROUP_BYTES = 8_000_000
#: A word with this share of a language's words has a stripe in parts, one for so many occurrences.
COMMON_SHARE, PART_WORDS = 1e-4, 4_000_000
FILTER_BITS = 26
#: Words of a row of frequent runs, about.
RUN_WORDS = 50_000
#: Stripes travel in buckets, at least so many and one for so many words of the corpus.
LEAST_BUCKETS, BUCKET_WORDS = 256, 500_000
STRIPES = "lang string, bucket long, stripes array<struct<prefix:string,following:string,counts:array<long>>>"

END = b"\xff"  # no byte of any UTF-8 text
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + END * 10)
PLACES = np.random.default_rng(3).integers(1, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang)
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))


def slots(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each phrase of ``length`` words, by the hashes of a run of words, its place in the bitmap."""
    mixed = sum((hashes[k:len(hashes) - length + 1 + k] * PLACES[k] for k in range(length)), np.uint64(0))
    return ((mixed ^ (mixed >> np.uint64(29))) * PLACES[-1]) >> np.uint64(64 - FILTER_BITS)


def numbered_words(texts: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """The words of all texts as numbers, one after another, and the word of each number; 0 ends a piece."""
    joined = END.join([b"", *texts, b""]).translate(PLAIN).replace(END, b" " + END + b" ")
    ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32) + 1
    offsets = pa.py_buffer(np.append(0, ends).astype(np.int32))
    # Every token here ends in its blank; doubled blanks give tokens that hold nothing else.
    tokens = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(joined)]).dictionary_encode()
    words = [w[:-1] for w in tokens.dictionary.to_pylist()]
    order = sorted(range(len(words)), key=lambda i: (words[i] != END, words[i] == b""))
    number = np.empty(len(words), np.int64)
    number[order] = np.arange(len(words))
    ids, words = number[tokens.indices.to_numpy()], [words[i] for i in order]
    return (ids[ids < len(words) - 1], words[:-1]) if words[-1] == b"" else (ids, words)


def begins(ids: np.ndarray, hashes: np.ndarray, length: int, frequent: np.ndarray | None) -> np.ndarray:
    """Where a phrase of ``length`` words begins that may be frequent."""
    found = np.logical_and.reduce([np.append(ids[k:], np.zeros(k, np.int64)) > 0 for k in range(length)])
    if frequent is not None:
        slot = slots(np.append(hashes[ids], np.zeros(length - 1, np.uint64)), length)
        found &= (frequent[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return found


def count_words(lang: str, texts: list[bytes]) -> pa.RecordBatch:
    """How often each word occurs: the stripe of the empty phrase, one row for each word."""
    ids, words = numbered_words(texts)
    count = np.bincount(ids, minlength=len(words))[1:]
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(count), pa.string()), pa.array(words[1:], pa.binary()).cast(pa.string()),
                                       pa.array(count, pa.int64())], ["lang", "phrase", "n"])


def count_stripes(lang: str, texts: list[bytes], frequent: np.ndarray, length: int, common: dict[tuple[str, bytes], int],
                  buckets: int) -> pa.RecordBatch:
    """The stripes of all prefixes of ``length`` words in ``texts``, by bucket; those of ``common`` words are in so many parts."""
    ids, words = numbered_words(texts)
    hashes = word_hashes(lang, words)
    starts = begins(ids, hashes, length, frequent)
    at = np.flatnonzero(starts & np.append(starts[1:], False))
    prefix, known = ids[at], len(words)
    for k in range(1, length):
        values, prefix = np.unique(prefix * len(words) + ids[at + k], return_inverse=True)
        known = len(values)
    place = np.zeros(known, np.int64)
    place[prefix] = at
    following = ids[at + length]
    cut = np.fromiter((common.get((lang, w), 1) for w in words), np.uint64, len(words))
    part = (hashes[following] % np.minimum.reduce([cut[ids[at + k]] for k in range(length)])).astype(np.int64)
    parts = int(cut.max(initial=1))
    entry, count = np.unique((prefix * parts + part) * len(words) + following, return_counts=True)
    row, following = entry // len(words), entry % len(words)
    begin = np.flatnonzero(np.diff(row, prepend=-1))
    lists = pa.array(np.append(begin, len(row)), pa.int32())
    text = pa.array([b"", *words[1:]], pa.binary()).cast(pa.string())
    of = place[row[begin] // parts]
    prefixes = pc.binary_join_element_wise(*(text.take(pa.array(ids[of + k])) for k in range(length)), " ")
    stripes = pa.StructArray.from_arrays([
        prefixes, pc.binary_join(pa.ListArray.from_arrays(lists, text.take(pa.array(following))), " "),
        pa.ListArray.from_arrays(lists, pa.array(count, pa.int64()))], ["prefix", "following", "counts"])
    mixed = sum((hashes[ids[of + k]] * PLACES[k] for k in range(length)), (row[begin] % parts).astype(np.uint64))
    bucket = (((mixed ^ (mixed >> np.uint64(29))) * PLACES[-2]) >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    first = np.flatnonzero(np.diff(bucket[order].astype(np.int64), prepend=-1))
    lists = pa.array(np.append(first, len(order)), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(first), pa.string()), pa.array(bucket[order][first].astype(np.int64)),
                                       pa.ListArray.from_arrays(lists, stripes.take(pa.array(order)))], ["lang", "bucket", "stripes"])


def frequent_runs(lang: str, texts: list[bytes], frequent: np.ndarray) -> pa.RecordBatch:
    """The runs of three words and more in which every two neighbours may be frequent, as lines of new texts."""
    ids, words = numbered_words(texts)
    pair = np.append(begins(ids, word_hashes(lang, words), 2, frequent), [False, False])
    three = pair[:-1] & pair[1:]
    kept = np.flatnonzero(np.logical_or.reduce([three[:len(ids)], *(np.append(np.zeros(k, bool), three)[:len(ids)] for k in (1, 2))]))
    ends = np.flatnonzero(~pair[kept]) + 1
    ids, ends = np.insert(ids[kept], ends, 0), ends + np.arange(1, len(ends) + 1)
    lists = np.unique(np.append(0, ends[np.searchsorted(ends, np.arange(RUN_WORDS, len(ids), RUN_WORDS))])) if len(ids) else [0]
    text = pa.array([b"\n", *words[1:]], pa.binary()).cast(pa.string())
    lists = pa.array(np.unique(np.append(lists, len(ids))), pa.int32())
    lines = pc.binary_join(pa.ListArray.from_arrays(lists, text.take(pa.array(ids, pa.int64()))), " ")
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(lines), pa.string()), lines], ["lang", "text"])


def by_language(docs: DataFrame, work: Callable[..., pa.RecordBatch], schema: str, frequent: Broadcast | None) -> DataFrame:
    """``work`` on the texts of each language, some millions of bytes at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0
        bits = [] if frequent is None else [np.frombuffer(frequent.value, np.uint8)]
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                held[lang.as_py()].append(text.as_py())
                size += len(text.as_py())
                if size > GROUP_BYTES:
                    yield from (work(key, texts, *bits) for key, texts in held.items())
                    held, size = defaultdict(list), 0
        yield from (work(key, texts, *bits) for key, texts in held.items())

    return docs.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def stripes(docs: DataFrame, length: int, frequent: Broadcast, common: dict[tuple[str, bytes], int], buckets: int) -> DataFrame:
    """(lang, prefix, phrase, n): the phrases that the merged stripes of all prefixes of ``length`` words count."""
    found = by_language(docs, partial(count_stripes, length=length, common=common, buckets=buckets), STRIPES, frequent)
    entries = F.flatten(F.transform("stripes", lambda s: F.zip_with(F.split(s["following"], " "), s["counts"], lambda word, n: F.struct(
        s["prefix"].alias("prefix"), word.alias("following"), n.alias("n")))))
    # The sums per following word reuse the partitions by bucket, which hold every part of a stripe whole.
    merged = (found.repartition("lang", "bucket").select("lang", "bucket", F.inline(entries))
              .groupBy("lang", "bucket", "prefix", "following").agg(F.sum("n").alias("n")))
    return merged.select("lang", "prefix", F.concat_ws(" ", "prefix", "following").alias("phrase"), "n")


def bitmap(phrases: DataFrame, length: int) -> bytes:
    """A bitmap of FILTER_BITS in which every phrase of ``length`` words has its place set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist())
            found = [int(slots(word_hashes(lang, phrase.encode().split(b" ")), length)[0]) for lang, phrase in rows]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["slot"])

    bits = phrases.mapInArrow(run, "slot long").groupBy(F.shiftright("slot", 3).alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(slot & 7 as int))")).alias("bits")).toArrow()
    out = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    out[bits.column("byte").to_numpy()] = bits.column("bits").to_numpy()
    return out.tobytes()


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, held: int = 100) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (lang, text): (lang, rank, phrase, a, l, r, n, score).

    A phrase of 2 to ``longest`` words counts if it occurs ``least`` times (a). For a cut into two parts that occur l
    and r times among n words, it is 1000 * a * n / (l * r) thousandths as frequent as by chance; its score is that of
    the worst cut. Phrases go if one longer phrase around them makes up ``held`` per cent of their occurrences.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").where("text is not null")
    every = materialize(by_language(docs, count_words, "lang string, phrase string, n long", None).groupBy("lang", "phrase").agg(
        F.sum("n").alias("n")), "words")
    words = every.groupBy("lang").agg(F.sum("n").alias("words"))
    common = every.join(words, "lang").where((F.col("n") > PART_WORDS) & (F.col("n") > COMMON_SHARE * F.col("words"))).collect()
    common = {(r["lang"], r["phrase"].encode()): 1 + r["n"] // PART_WORDS for r in common}
    buckets = max(LEAST_BUCKETS, (words.agg(F.sum("words")).first()[0] or 0) // BUCKET_WORDS)
    counts = longer = every.where(F.col("n") >= least)
    grown = None
    for length in range(1, longest):
        frequent = docs.sparkSession.sparkContext.broadcast(bitmap(longer, length))
        if length == 2:
            docs = materialize(by_language(docs, frequent_runs, "lang string, text string", frequent), "frequent-runs")
        longer = materialize(stripes(docs, length, frequent, common, buckets).where(F.col("n") >= least), "stripes")
        frequent.unpersist()
        grown = longer if grown is None else grown.unionByName(longer)
    counts = counts.unionByName(grown.drop("prefix"))

    # One that is a word longer holds a phrase best: the largest entry of its own stripe, or of those of phrases that end in it.
    rest = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    around = grown.select("lang", F.col("prefix").alias("phrase"), "n").unionByName(grown.select("lang", rest.alias("phrase"), "n"))
    around = around.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = (grown.select("lang", "phrase", F.col("n").alias("a")).join(around, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < held * F.col("a"))))
    part = F.split("phrase", " ")
    cuts = kept.select("lang", "phrase", "a", part.alias("part"), F.explode(F.sequence(F.lit(1), F.size(part) - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("part", F.lit(1), F.col("k")), " ").alias("first"),
                       F.array_join(F.slice("part", F.col("k") + 1, F.size("part")), " ").alias("rest"))
    cuts = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
            .join(words, "lang"))
    score = F.expr("cast(1000 * cast(a as decimal(18)) * cast(words as decimal(16)) as decimal(38)) "
                   "div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    worst = cuts.groupBy("lang", "phrase", "a", F.col("words").alias("n")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (worst.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents table."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Language identification: multinomial naive Bayes over hashed character trigrams.

Training counts trigrams per language inside Spark tasks; only the count matrix, of fixed size per language,
reaches the driver. Its log probabilities are broadcast, and texts are scored in numpy, many at a time.

A text that is null or has no letter gets ``und`` and score 0; so does every text if no row names a language.
Whole texts are scored, whatever their length. Ties go to the language first in alphabetical order.

The score only says which learned language is nearest. On request, texts that are not typical of it get ``und`` too:
those in a language that was not learned, and letters without sense.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
#: Labelled documents that the model is fitted on, about; they are chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
UNKNOWN = "und"
GROUP_CHARS = 1_000_000
#: So many standard deviations of a trigram's log probability may the mean of a text lie below that of its language, and
#: so many standard errors of that mean besides, which matter for short texts only.
TYPICAL_DEVIATIONS, TYPICAL_ERRORS = 1.75, 3.0


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all trigrams of the lower-cased texts, and where each text's begin."""
    padded = [f" {t.lower()}  " for t in texts]
    start = np.cumsum([0, *map(len, padded)])[:-1]
    c = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed = c * np.uint32(0x9E3779B1)
    mixed[:-1] += c[1:] * np.uint32(0x85EBCA77)
    mixed[:-2] += c[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16), start


def in_groups(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in lists of bounded total length; null counts as empty."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size > GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def count_trigrams(labelled: DataFrame) -> pd.DataFrame:
    """(lang, bucket, n) over all rows of ``labelled`` (text, lang)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                for group in in_groups([text.as_py()]):
                    totals[lang] += np.bincount(trigrams(group)[0], minlength=BUCKETS)
        for lang, total in totals.items():
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(some),
                                              pa.array(total[some])], ["lang", "bucket", "n"])

    return (labelled.select("text", "lang").mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log probability of each trigram bucket in each, with one added to every count."""
    counts = count_trigrams(labelled)
    langs = sorted(counts["lang"].unique())
    table = np.ones((BUCKETS, len(langs)))
    table[counts["bucket"].to_numpy(), np.searchsorted(langs, counts["lang"])] += counts["n"].to_numpy()
    return langs, np.log(table / table.sum(axis=0)).astype(np.float32)


def own_level(log_probability: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation, for each language, of the log probability of the trigrams it was learned from.

    Each trigram is judged by the others only, or small training sets would look more probable than fresh texts.
    """
    share = np.exp(log_probability.astype(np.float64))
    least = share.min(axis=0, initial=1.0)
    seen = np.maximum(share / least - 1, 1e-9)  # the least share is that of a trigram counted once, by the one added
    level, weight = np.log(seen * least), seen / seen.sum(axis=0)
    mean = (weight * level).sum(axis=0)
    return mean, np.sqrt((weight * (level - mean) ** 2).sum(axis=0))


def typical(text: str, log_probability: np.ndarray, mean: float, deviation: float) -> bool:
    """Whether the trigrams of a text are about as probable as those of its language.

    Numbers, addresses and keys belong to no language, so words that hold such characters do not count.
    """
    words = " ".join(w for w in text.split() if not re.search(r"[\d@_=/\\]", w))
    found = log_probability[trigrams([words])[0]]
    least = mean - deviation * (TYPICAL_DEVIATIONS + TYPICAL_ERRORS / np.sqrt(len(found)))
    return bool(words) and float(found.mean(dtype=np.float64)) >= least


def classifier(spark: SparkSession, langs: list[str], log_probability: np.ndarray, only_typical: bool = False) -> Callable[[Column], Column]:
    """A column function from a text to ``lang:score``; the score is the language's posterior probability.

    With ``only_typical``, texts unlike those of every learned language get ``und`` and score 0.
    """
    shared = spark.sparkContext.broadcast(log_probability)
    mean, deviation = own_level(log_probability)

    def classify(texts: list[str]) -> list[str]:
        found, start = trigrams(texts)
        if not langs:
            return [f"{UNKNOWN}:0"] * len(texts)
        total = np.stack([np.add.reduceat(column[found], start, dtype=np.float64) for column in shared.value.T], axis=1)
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        known = [s > 0 and any(map(str.isalpha, t)) for t, s in zip(texts, score.tolist())]
        if only_typical:
            # Most texts are typical as they stand; only the others are looked at without numbers and keys.
            average = total.max(axis=1) / np.diff(start, append=len(found))
            for k in np.flatnonzero(average < (mean - TYPICAL_DEVIATIONS * deviation)[best]):
                known[k] = known[k] and typical(texts[k], shared.value[:, best[k]], mean[best[k]], deviation[best[k]])
        return [f"{langs[b]}:{s!r}" if k else f"{UNKNOWN}:0" for k, b, s in zip(known, best.tolist(), score.tolist())]

    @F.arrow_udf("string")
    def language(texts: pa.Array) -> pa.Array:
        groups = in_groups(t.as_py() for t in texts)
        return pa.array((x for group in groups for x in classify(group)), pa.string(), size=len(texts))

    # Declared so that a query which filters by the answer and returns it still classifies each text once.
    return language.asNondeterministic()


def fit_on_documents(spark: SparkSession, data_dir: str, only_typical: bool = False) -> Callable[[Column], Column]:
    """The classifier learned from the documents table, without the quarter held out for measuring accuracy."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    labelled = docs.where(F.col("lang").isNotNull() & ~held_out("doc_id"))
    share = min(1.0, TRAINING_DOCUMENTS / max(1, labelled.select("doc_id").count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))
    return classifier(spark, *fit(labelled.where(chosen)), only_typical)


def held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def predicted(language: Column) -> tuple[Column, Column]:
    """The language and the score of a classifier's answer."""
    return F.regexp_extract(language, "(?s)^(.*):", 1), F.substring_index(language, ":", -1).cast("double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; rows marked held_out took no part in the training."""
    classify = fit_on_documents(spark, data_dir)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    answers = docs.select("doc_id", classify("text").alias("_language"))
    lang, score = predicted(F.col("_language"))
    return answers.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"),
                          lang.alias("lang_pred"), score.alias("score"))

"""Quality scores from a generalised additive model with pairwise interactions.

Every text gives a dozen measures, each cut into bins. Cyclic boosting fits one small tree at a time, always to
the next measure, and adds its leaves to that measure's table of bins; afterwards the most useful pairs of
measures get tables of their own. A score is the sum of one entry per table, so the model can be read as charts.

Null and empty texts have all measures zero and are scored like any other text. Whole texts are measured.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

#: Labelled documents that the model is fitted on, about; they are chosen by a hash of their id.
TRAINING_DOCUMENTS = 12_000
BINS, PAIR_BINS, PAIRS, ROUNDS, RATE = 32, 8, 6, 120, 0.2

MEASURES = ["words", "word_length", "distinct_words", "repeated_neighbours", "lines", "distinct_lines", "upper",
            "digits", "sentence_marks", "other_marks", "spaces", "one_letter_words"]


def _character_kinds() -> np.ndarray:
    """Kind of each character of the basic plane: 0 lower, 1 upper, 2 digit, 3 space, 4 sentence mark, 5 other mark."""
    kind = np.full(1 << 16, 5, np.uint8)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalpha():
            kind[code] = 1 if char.isupper() else 0
        elif char.isdigit():
            kind[code] = 2
        elif char.isspace():
            kind[code] = 3
        elif char in ".,;:?'\"()-":
            kind[code] = 4
    return kind


KINDS = _character_kinds()


def measure(text: str | None) -> list[float]:
    """The values of MEASURES for one text."""
    if not text:
        return [0.0] * len(MEASURES)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.bincount(KINDS[np.minimum(codes, 0xFFFF)], minlength=6) / len(text)
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    return [np.log1p(len(words)), (1 - kinds[3]) * len(text) / n, len(set(words)) / n ** 0.8,
            sum(map(str.__eq__, words, words[1:])) / n, len(lines) / n, len(set(lines)) / len(lines),
            kinds[1], kinds[2], kinds[4], kinds[5], kinds[3], sum(len(w) == 1 for w in words) / n]


@dataclass
class AdditiveModel:
    """Bin edges per measure, and a table of score parts per measure and per pair of measures."""

    edges: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures."""
        at = self.bins(x)
        total = self.base + sum(table[b] for table, b in zip(self.tables, at))
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total = total + table[at[i] * PAIR_BINS // BINS, at[j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins in two."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gain = g ** 2 / (w + 1) + (gradient.sum() - g) ** 2 / (weight.sum() - w + 1)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf value of each bin under a tree of at most ``depth`` cuts on the way to a leaf."""
    if depth and len(gradient) > 1:
        gain, at = _best_cut(gradient, weight)
        if gain > gradient.sum() ** 2 / (weight.sum() + 1) + 1e-9:
            return np.append(_tree(gradient[:at], weight[:at], depth - 1), _tree(gradient[at:], weight[at:], depth - 1))
    return np.full(len(gradient), gradient.sum() / (weight.sum() + 1))


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over two measures: one cut of the first, then one of the second on either side."""
    _, at = _best_cut(gradient.sum(axis=1), weight.sum(axis=1))
    halves = [np.tile(_tree(gradient[s].sum(axis=0), weight[s].sum(axis=0), 1), (len(gradient[s]), 1))
              for s in (slice(None, at), slice(at, None))]
    return np.concatenate(halves)


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learn the tables from measures ``x`` and labels ``y`` of 0 and 1. Without rows every score is one half."""
    n, many = len(y), len(MEASURES)
    share = np.clip(y.mean(), 0.01, 0.99) if n else 0.5
    edges = [np.unique(np.quantile(x[:, k], np.arange(1, BINS) / BINS)) if n else np.zeros(0) for k in range(many)]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), np.zeros((many, BINS)), [],
                          np.zeros((PAIRS, PAIR_BINS, PAIR_BINS)))
    if not n:
        return model
    at, total = model.bins(x), np.full(n, model.base)

    def sums(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, y - p, size), np.bincount(cell, p * (1 - p), size)

    for _ in range(ROUNDS):
        for k in range(many):
            step = RATE * _tree(*sums(at[k], BINS))
            model.tables[k] += step
            total += step[at[k]]
    coarse = at * PAIR_BINS // BINS
    cells = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in combinations(range(many), 2)}
    gain = {}
    for pair, cell in cells.items():
        gradient, weight = sums(cell, PAIR_BINS ** 2)
        gain[pair] = (gradient ** 2 / (weight + 1)).sum()
    model.pairs = sorted(gain, key=gain.get, reverse=True)[:PAIRS]
    for _ in range(ROUNDS // 2):
        for k, pair in enumerate(model.pairs):
            step = RATE * _pair_tree(*(s.reshape(PAIR_BINS, PAIR_BINS) for s in sums(cells[pair], PAIR_BINS ** 2)))
            model.pair_tables[k] += step
            total += step.ravel()[cells[pair]]
    return model


@F.arrow_udf(ArrayType(DoubleType()))
def measures(texts: pa.Array) -> pa.Array:
    return pa.array((measure(t.as_py()) for t in texts), pa.list_(pa.float64()), size=len(texts))


def scorer(model: AdditiveModel) -> Callable[[Column], Column]:
    """A column function from a text to its probability of label 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        x = np.array([measure(t.as_py()) for t in texts]).reshape(len(texts), len(MEASURES))
        return pa.array(model.score(x), pa.float64())

    return score


def held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def fit_on_labels(spark: SparkSession, data_dir: str) -> Callable[[Column], Column]:
    """The scorer learned from the labels table, without the third held out for measuring accuracy."""
    labels = (spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
              .where(F.col("quality").isin(0, 1) & ~held_out("doc_id")))
    share = min(1.0, TRAINING_DOCUMENTS / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    # The chosen labels number about TRAINING_DOCUMENTS at any size of the corpus.
    rows = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", measures("text").alias("x"), "quality").toPandas()
    rows = rows.sort_values("doc_id")
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(MEASURES))
    return scorer(fit(x, rows["quality"].to_numpy(float)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; rows marked held_out took no part in the training."""
    score = fit_on_labels(spark, data_dir)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = docs.select("doc_id", score("text").alias("score"))
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Document fingerprints by I-Match: hashes of a document's terms of middling frequency.

The lexicon is the band of terms that neither nearly all documents nor hardly any hold. A document keeps its
distinct terms of that band, sorts them, and hashes them once for each of several randomised subsets of the
lexicon. Small subsets survive many edits and large ones few, so the share of equal hashes tells how near two texts are.

Every term is counted on its own, over all documents. Every task holds the lexicon, a scalar subquery: its size is bounded by the mean
number of distinct terms in a document over the least share of documents, whatever the size of the corpus. All steps
are Spark SQL functions.

Terms are runs of letters and digits in lower case. Null and empty texts, and texts without a term of the band,
have empty subsets only; their fingerprints are equal. Equal texts always have equal fingerprints. The same holds for an empty table, which has an empty lexicon. Texts of any length are read whole.
Repeated rows count as documents of their own. Only the given text column is read, whatever other columns are called.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genedup.session import materialize

#: A term is looked up in one of these parts of the lexicon. All are as long as the fullest.
LEXICON_PARTS = 1 << 14
TERM_BYTES = 8
#: Share of documents that hold a term of the lexicon, at least and at most; and the least number of documents.
LEAST_SHARE, MOST_SHARE, LEAST_DOCUMENTS = 5e-4, 0.3, 2
#: Random bits of a term's hash, as many as listed for each subset; a subset keeps the terms with none of them set.
_random = random.Random(11)
SUBSETS = [sum(1 << bit for bit in _random.sample(range(20, 62), n)) for n in [3, 4] + [5] * 4 + [6] * 6 + [7] * 6 + [8] * 6]
EMPTY = "-"


def terms(text: Column) -> Column:
    """Sorted hashes of the distinct terms of a text."""
    words = F.filter(F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")), lambda w: w != "")
    return F.array_sort(F.transform(words, lambda w: F.xxhash64(w)))


def part(term: Column) -> Column:
    return F.pmod(term, F.lit(LEXICON_PARTS)).cast("int")


def lexicon_terms(docs: DataFrame) -> DataFrame:
    """(term): the hashes of all terms within the band of document frequencies over ``docs`` (text)."""
    total = docs.count()
    held = docs.select(F.explode(terms(F.col("text"))).alias("term"))
    return held.groupBy("term").count().where(F.col("count").between(
        max(LEAST_DOCUMENTS, LEAST_SHARE * total), max(LEAST_DOCUMENTS, MOST_SHARE * total))).select("term")


def digits(term: Column) -> Column:
    return F.lpad(F.hex(term), 2 * TERM_BYTES, "0")


def lexicon(docs: DataFrame) -> tuple[DataFrame, int]:
    """The lexicon of ``docs`` (text) for :func:`with_fingerprint`: one row with the terms of all parts, and the length of a part in bytes."""
    held = lexicon_terms(docs).groupBy(part(F.col("term")).alias("part")).agg(F.array_sort(F.collect_list(digits(F.col("term")))).alias("terms"))
    every = docs.sparkSession.range(LEXICON_PARTS).select(F.col("id").cast("int").alias("part")).join(held, "part", "left")
    parts = every.select("part", F.coalesce(F.concat_ws("", "terms"), F.lit("")).alias("terms"))
    listed = F.array_sort(F.collect_list(F.struct("part", "terms")))
    found = parts.agg(F.greatest(F.max(F.length("terms")), F.lit(2 * TERM_BYTES)).alias("width"), listed.alias("parts"))
    padded = F.transform("parts", lambda p: F.rpad(p["terms"], F.col("width"), "0"))
    stored = materialize(found.select(F.unhex(F.array_join(padded, "")).alias("terms"), "width"), "lexicon")
    return stored.select("terms"), stored.select("width").first()[0] // 2


def with_fingerprint(rows: DataFrame, name: str, text: Column, inside: tuple[DataFrame, int]) -> DataFrame:
    """Adds the fingerprint of ``text`` as column ``name``."""
    lexicon_name = max([*rows.columns, name], key=len) + "_lexicon"  # no other column has it
    # The subquery needs a column of its own, as functions on arrays accept none.
    return rows.withColumn(lexicon_name, inside[0].scalar()).withColumn(name, _fingerprint(text, F.col(f"`{lexicon_name}`"), inside[1])).drop(lexicon_name)


def _fingerprint(text: Column, held: Column, width: int) -> Column:
    """The hashes of a text's terms within each lexicon subset, joined by blanks; an empty subset gives a dash."""

    def known(found: Column) -> Column:
        return F.filter(found, lambda t: F.contains(F.substring(held, part(t) * width + 1, F.lit(width)), F.unhex(digits(t))))

    def one(found: Column, subset: int) -> Column:
        kept = F.filter(found, lambda t: t.bitwiseAND(F.lit(subset)) == 0)
        return F.when(F.size(kept) == 0, EMPTY).otherwise(F.hex(F.xxhash64(kept)))

    # Arrays of one element hold what the steps after them use many times.
    found = F.transform(F.array(terms(text)), known)
    return F.get(F.transform(found, lambda f: F.concat_ws(" ", *(one(f, subset) for subset in SUBSETS))), F.lit(0))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes among the subsets that are not empty in both fingerprints; 1 for equal fingerprints."""
    pairs = F.filter(F.arrays_zip(F.split(one, " ").alias("a"), F.split(other, " ").alias("b")),
                     lambda p: (p["a"] != EMPTY) | (p["b"] != EMPTY))
    same = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return F.when(one == other, 1.0).otherwise(same / F.greatest(F.size(pairs), F.lit(1)))

"""Fingerprints against a plain version that counts every term and hashes every subset in Python."""

from __future__ import annotations

import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from genedup.llm import fingerprints

TEXTS = [None, "", "...", "one two three", "One, TWO; three", "two three four", "four five \u00e9t\u00e9 6", "rare words only here"] + [
    f"common w{i % 7} v{i % 5} u{i}" for i in range(40)] + ["common " * 3000 + "w1 end"]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def plain_terms(text: str | None) -> set[int]:
    words = re.split(r"[\W_]+", (text or "").lower())
    return {signed(xxhash.xxh64_intdigest(w.encode(), 42)) for w in words if w}


def plain_fingerprint(terms: list[int]) -> str:
    out = []
    for subset in fingerprints.SUBSETS:
        kept, digest = [t for t in terms if not t & subset], 42
        for term in kept:
            digest = xxhash.xxh64_intdigest(term.to_bytes(8, "little", signed=True), digest)
        out.append(f"{digest:X}" if kept else fingerprints.EMPTY)
    return " ".join(out)


def test_fingerprints_equal_a_plain_version(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, terms string")
    held = Counter(t for text in TEXTS for t in plain_terms(text))
    band = {t for t, n in held.items() if 2 <= n <= fingerprints.MOST_SHARE * len(TEXTS)}
    assert {r.term for r in fingerprints.lexicon_terms(docs).collect()} == band
    got = fingerprints.with_fingerprint(docs, "f", F.col("text"), fingerprints.lexicon(docs)).collect()
    assert {r.doc_id: r.f for r in got} == {i: plain_fingerprint(sorted(plain_terms(t) & band)) for i, t in enumerate(TEXTS)}


def test_an_empty_table_has_an_empty_lexicon(spark):
    inside = fingerprints.lexicon(spark.createDataFrame([], "text string"))
    (row,) = fingerprints.with_fingerprint(spark.createDataFrame([("some words",)], "text string"), "f", F.col("text"), inside).collect()
    assert set(row.f.split()) == {fingerprints.EMPTY}

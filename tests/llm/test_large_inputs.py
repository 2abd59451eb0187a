"""Secrets in texts with very many matches, chains of near copies, and packed ids, against plain versions."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from genedup.llm import near_duplicates, packing, secrets


def test_many_secrets_in_one_text_equal_a_plain_search(spark):
    """All credentials are made up for this test."""
    pick = random.Random(1)

    def one() -> str:
        key, number = "".join(pick.choices("0123456789abcdef", k=pick.choice([20, 32]))), pick.randrange(10 ** 6)
        return pick.choice([f"é password=hunter{number} ", f"AKIA{number:016d} ", f"{key} 😀 ", f'secret: "{key}" ', "ordinary words "])

    patterns = [r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "AKIA[A-Z0-9]+", "[0-9a-f]+"]
    least = [lambda m: len(m[2]) >= 6, lambda m: len(m[0]) >= 20, lambda m: len(m[0]) >= 24]
    texts = ["", None, *("x " + "".join(one() for _ in range(n)) for n in (1, 64, 65, 5000))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(rows.select(F.struct("*").alias("doc_id"), "text"))
    for row in found.select(F.col("doc_id.text").alias("text"), "spans", secrets.mask(F.col("doc_id.text"), F.col("spans")).alias("masked")).collect():
        text = row.text or ""
        got = [(s.start, s["rank"], s.end) for s in row.spans]
        assert [s for s in got if s[1] < 3] == sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if least[k](m))
        parts, at = [], 0
        for start, _, end in got:
            parts += [text[at:start], "[secret]"] if start >= at else []
            at = max(at, end)
        assert (row.masked or "") == "".join(parts) + text[at:]


def test_a_chain_of_near_copies_is_one_class(spark, monkeypatch):
    """Each text shares most of its words with the one before it, and little with those further back."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 20)
    words = [f"w{i}" for i in range(2000)]
    texts = [" ".join(words[10 * i:10 * i + 200]) for i in range(120)]
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    links = [sum(len(a & b) / len(a | b) >= 0.8 for b in sets) - 1 for a in sets]
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.class_id for r in got] == [0] * 120
    assert sum(r.n_links for r in got) >= 0.99 * sum(links) and all(r.n_links <= n for r, n in zip(got, links))


def test_packed_ids_are_those_of_the_library(spark):
    texts = [None, "", "a<|endoftext|>b", "don't  stop\n\n é½² 😀", "word " * 3000, "a" * 9000]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = set()
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want |= {(i, at, len(part), zlib.crc32(part.tobytes()), len(ids)) for at in range(0, len(ids), 1024) for part in [ids[at:at + 1024]]}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r)[:5] for r in packing.pack_documents(docs).collect()} == want
    assert packing.pack_documents(docs.limit(0)).count() == 0

"""Phrases, manifests and encoding by segment trees on small made-up rows, against plain versions of each."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from genedup.llm import byte_bpe, manifest, packing, phrases

DOCS = "doc_id long, text string, lang string, source string, n_chars long, digest string, part string"


@pytest.fixture(scope="module")
def rows():
    """Null, empty and very long texts, repeated rows, marks and blanks of all kinds, and columns named like inner ones."""
    random = np.random.default_rng(4)
    words = ["The", "the", "of", "river", "bank", "é", "x=1", "\xa0y"]
    texts = [None, "", " \t\n", "river bank", "a" * 5000] + [
        " ".join(random.choice(words, int(random.integers(1, 60)))).replace("of the", "of. the") + "!\v\tbank\r" for _ in range(300)]
    found = [(i, t, ("xx", "yy", None)[i % 3 if i > 20 else 0], None if i == 3 else "s", None if i == 7 else len(t or ""), "d", "p")
             for i, t in enumerate(texts)]
    return [*found, found[30]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


def plain_collocations(rows, least, longest, top, held):
    counts, total = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(zip(*(words[i:] for i in range(k))))
    out = []
    for lang, count in counts.items():
        kept = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, n in kept.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * n >= held * count[p[i:j]]}
        found = []
        for p in kept.keys() - inside:
            score, k = min((1000 * count[p] * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("options", [(5, 5, 2000, 100), (20, 3, 10, 60)])
def test_phrases_equal_a_plain_count(docs, rows, options, monkeypatch):
    monkeypatch.setattr(phrases, "PART_WORDS", 200)  # common words get stripes in parts
    monkeypatch.setattr(phrases, "GROUP_BYTES", 3000)
    want = plain_collocations(rows, *options)
    assert sorted(map(tuple, phrases.collocations(docs, *options).collect())) == want and len(want) > 10
    assert phrases.collocations(docs.limit(0), *options).count() == 0


def test_a_full_bitmap_changes_nothing(docs, rows, monkeypatch):
    monkeypatch.setattr(phrases, "bitmap", lambda *_: b"\xff" * (1 << phrases.FILTER_BITS - 3))
    assert sorted(map(tuple, phrases.collocations(docs, 5).collect())) == plain_collocations(rows, 5, 5, 2000, 100)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root of a list of digests, and per leaf the siblings level by level as (those before, those after)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            start = p - p % 2
            paths[i].append(("".join(nodes[start:p]), "".join(nodes[p + 1:start + 2])))
        at, nodes = [p // 2 for p in at], [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def test_manifest_equals_a_plain_tree(spark, rows, tmp_path):
    many = rows[:-1] + [(1000 + i, str(i), "long", "s", i, "d", "p") for i in range(600)]  # more than two blocks
    spark.createDataFrame(many, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in manifest.document_manifest(spark, str(tmp_path)).collect()}

    def leaf(row, more=0):
        doc, text, lang, source, n = row[:5]
        values = (doc, source, lang, n if n is None else n + more, text)
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups = {lang: [r for r in many if r[2] == lang] for lang in (None, "long", "xx", "yy")}
    trees = [plain_tree(list(map(leaf, g))) for g in groups.values()]
    root, tops = plain_tree([t[0] for t in trees])
    want = {}
    for group, (subroot, paths), top in zip(groups.values(), trees, tops):
        for row, path in zip(group, paths):
            own = leaf(row, zlib.crc32(str(row[0]).encode()) % 7 == 0)
            for before, after in path + top:
                own = digest(before, own, after)
            want[row[0]] = leaf(row), subroot, root, digest(*(x for step in path + top for x in step)), own, own == root
    assert got == want


def test_manifest_takes_repeated_rows_null_keys_and_empty_tables(docs):
    rows = docs.withColumn("doc_id", F.when(F.col("doc_id") % 4 > 0, F.col("doc_id")))
    found = manifest.manifest(rows, manifest.leaf(*map(F.col, rows.columns)), "lang", "doc_id")
    leaf = manifest.leaf(*(F.col(f"row.{c}") for c in rows.columns))
    assert found.where(manifest.fold(leaf, F.col("proof")) == F.col("root")).count() == docs.count()
    assert found.select("root").distinct().count() == 1
    assert manifest.manifest(docs.limit(0), F.lit("x"), "lang", "doc_id").count() == 0


def test_tree_ids_are_those_of_the_library_and_decode_to_the_text(spark, docs, rows):
    ranks = byte_bpe.Ranks(byte_bpe.default_ranks())
    library = tiktoken.Encoding("test", pat_str=packing.WORDS, mergeable_ranks=ranks.of, special_tokens={})
    odd = ["don't  stop\n\n <|endoftext|> é½² 😀 ​　x", "Ünïcödé" * 9, "ab" * 3000, "\0\0\0\0 \0", "1234567890" * 7 + " 中文字符 русский"]
    more = spark.createDataFrame([(5000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    ids = docs.select("doc_id", "text").unionByName(more).withColumn("ids", byte_bpe.encoder(spark)("text"))
    for row in ids.withColumn("back", byte_bpe.decoder(spark)("ids")).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert row.back.decode() == (row.text or "")
    assert ids.limit(0).count() == 0

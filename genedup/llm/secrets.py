"""Secrets in texts: known shapes, and other strings that pass a battery of randomness tests.

Passwords and tokens given by name, access keys and long hexadecimal strings are found by their shape. Every
other long run of key characters is a candidate. From its characters the encoding is inferred (hexadecimal,
base 32 or base 64), and three measures tell how far the run is from ordinary words in that encoding:

* chi-squared distance from equal use of the alphabet (words use few letters often),
* changes between small letters, capitals and digits (words have few),
* correlation of neighbouring characters (counts and repeated patterns have much; such runs are no secrets).

The first two are combined into the probability that an ordinary word of this length looks as random. Over all
candidates of the corpus the expected share of false ones among those reported is held at a set level; long runs, on
which the tests can tell more, get a larger part of that allowance. All steps are Spark SQL functions.

Positions are code points from 0, the end exclusive. Null and empty texts have no spans. Repeated rows are scanned each for
itself, and an empty table gives no rows. The work grows in line with the matches of a text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genedup.session import materialize

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEXADECIMAL = "[0-9a-f]{24,}"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "random"]
#: Per encoding: its characters, the size of its alphabet, and how unevenly words use it (excess chi-squared a character).
ENCODINGS = [("^([0-9a-f]+|[0-9A-F]+)$", 16, 1.0), ("^[A-Z2-7=]+$", 32, 1.1), ("", 64, 3.2)]
#: Share of neighbouring characters of different classes in ordinary words and identifiers.
WORD_CHANGES = 0.12
FALSE_SHARE = 0.01
TYPICAL_LENGTH = 32
SPAN = "array<struct<start:int,rank:int,end:int,value:string>>"
#: Running values are worked out over so many array elements at a time, and texts cut from blocks of so many characters.
CHUNK, BLOCK = 64, 1000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each value all values up to it combined, such as running sums.

    Growing an array copies it, so short stretches are worked out on their own and then shifted.
    """
    def within(xs: Column) -> Column:
        return F.aggregate(xs, F.array().cast("array<int>"), lambda done, x: F.concat(
            done, F.array(F.coalesce(combine(F.get(done, F.size(done) - 1), x), x))))

    def shifted(chunks: Column) -> Column:
        totals = within(F.transform(chunks, lambda c: F.get(c, F.size(c) - 1)))
        return let(totals, lambda before: F.flatten(F.transform(chunks, lambda chunk, i: F.transform(
            chunk, lambda x: F.coalesce(combine(F.get(before, i - 1), x), x)))))

    def all_of(xs: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(xs) - 1) / CHUNK).cast("int")),
                             lambda i: within(F.slice(xs, i * CHUNK + 1, F.lit(CHUNK))))
        return F.when(F.size(xs) == 0, xs).otherwise(let(chunks, shifted))

    return let(values, all_of)


def spans(text: Column, pattern: str, kind: str, least: int = 0) -> Column:
    """Leftmost matches of ``pattern``, one after another, with their positions.

    Matches whose second group is shorter than ``least`` are dropped after matching.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if least else found
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), F.transform(found, F.length).alias("length"), value.alias("value"))

    def located(steps: Column) -> Column:
        ends = running(F.transform(steps, lambda s: s["gap"] + s["length"]), lambda a, b: a + b)
        return F.zip_with(steps, ends, lambda s, end: F.struct(
            (end - s["length"]).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), s["value"].alias("value")))

    all_spans = let(steps, located)
    kept = F.filter(all_spans, lambda s: F.length(s["value"]) >= least) if least else all_spans
    return F.when(text.rlike(pattern), kept).otherwise(F.array().cast(SPAN))


def without_overlaps(runs: Column, taken: Column) -> Column:
    """The spans of ``runs`` that share no character with any of ``taken``.

    All starts of taken spans and ends of runs are put in order. A run is free if no span that starts before its end
    reaches beyond its start.
    """
    starts = F.transform(taken, lambda t: F.struct(t["start"].alias("at"), F.lit(1).alias("taken"), t["end"].alias("reach"), F.lit(None).cast(
        "struct<start:int,rank:int,end:int,value:string>").alias("run")))
    ends = F.transform(runs, lambda r: F.struct(r["end"].alias("at"), F.lit(0).alias("taken"), F.lit(0).alias("reach"), r.alias("run")))

    def free(events: Column) -> Column:
        reach = running(F.transform(events, lambda e: e["reach"]), F.greatest)
        checked = F.arrays_zip(events.alias("event"), reach.alias("reach"))
        return F.transform(F.filter(checked, lambda c: (c["event"]["taken"] == 0) & (c["reach"] <= c["event"]["run"]["start"])), lambda c: c["event"]["run"])

    return F.when((F.size(taken) == 0) | (F.size(runs) == 0), runs).otherwise(let(F.array_sort(F.concat(starts, ends)), free))


def normal_tail(z: Column) -> Column:
    """Probability that a standard normal value is above ``z``, within a few per cent far into the tail."""
    x = F.abs(z)
    tail = F.exp(-x * x / 2) / (1.64 * x + F.sqrt(0.76 * x * x + 4))
    return F.when(z >= 0, tail).otherwise(1 - tail)


def randomness(run: Column) -> Column:
    """Probability that an ordinary word as long as ``run`` looks as random; 1 for numbers and regular patterns."""
    n = F.length(run).cast("double")
    characters = F.split(run, "")
    squares = F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda total, c: total + F.pow(
        n - F.length(F.replace(run, c, F.lit(""))), F.lit(2)))
    size, excess = (F.when(run.rlike(ENCODINGS[0][0]), float(ENCODINGS[0][k])).when(
        run.rlike(ENCODINGS[1][0]), float(ENCODINGS[1][k])).otherwise(float(ENCODINGS[2][k])) for k in (1, 2))
    chi_squared = size * squares / n - n
    uneven = (size - 1 + n * excess - chi_squared) / F.sqrt(2 * (size - 1) + 4 * n * excess)
    changes = F.regexp_count(run, F.lit("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"))
    mixed = (changes - (n - 1) * WORD_CHANGES) / F.sqrt((n - 1) * WORD_CHANGES * (1 - WORD_CHANGES))
    codes = F.transform(characters, lambda c: F.ascii(c).cast("double"))
    mean = F.aggregate(codes, F.lit(0.0), lambda total, x: total + x) / n
    products = F.zip_with(codes, F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0))),
                          lambda a, b: F.struct(((a - mean) * (F.coalesce(b, mean) - mean)).alias("next"),
                                                ((a - mean) * (a - mean)).alias("own")))
    total = F.aggregate(products, F.struct(F.lit(0.0).alias("next"), F.lit(0.0).alias("own")), lambda t, p: F.struct(
        (t["next"] + p["next"]).alias("next"), (t["own"] + p["own"]).alias("own")))
    correlation = F.coalesce(F.try_divide(total["next"], total["own"]), F.lit(1.0)) * F.sqrt(n)
    regular = (F.abs(correlation) > 3) | run.rlike("^[0-9_=+/-]+$")
    return F.when(regular, 1.0).otherwise(normal_tail((uneven + mixed) / F.sqrt(F.lit(2.0))))


def false_discovery_level(chances: DataFrame, share: float = FALSE_SHARE) -> float:
    """The highest ``chance`` to report, so that about ``share`` of those reported are false.

    Chances are counted in steps of a tenth of a power of ten, so a table of fixed size reaches the driver.
    """
    step = F.least(F.floor(-10 * F.log10(F.greatest("chance", F.lit(1e-60)))), F.lit(600))
    counts = {r["step"]: r["count"] for r in chances.groupBy(step.alias("step")).count().collect()}
    total, reported, level = sum(counts.values()), 0, 0.0
    for k in sorted(counts, reverse=True):
        reported += counts[k]
        if 10 ** (-k / 10) <= share * reported / total:
            level = 10 ** (-k / 10)
    return level


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): the spans of each row of ``docs`` (doc_id, text), by start and then kind, without their values."""
    text = F.coalesce("text", F.lit(""))
    base = F.concat(spans(text, ASSIGNED, "assign", least=6), spans(text, ACCESS_KEY, "access"), spans(text, HEXADECIMAL, "hex"))
    found = docs.select("doc_id", base.alias("base"), spans(text, CANDIDATE, "random").alias("runs"))
    apart = without_overlaps(F.col("runs"), F.col("base"))
    weighted = F.transform(apart, lambda r: F.struct(
        r["start"].alias("start"), r["rank"].alias("rank"), r["end"].alias("end"),
        F.least(randomness(r["value"]) * TYPICAL_LENGTH / F.length(r["value"]), F.lit(1.0)).alias("chance")))
    plain = F.transform("base", lambda b: F.struct(b["start"].alias("start"), b["rank"].alias("rank"), b["end"].alias("end")))
    found = materialize(found.select("doc_id", plain.alias("base"), weighted.alias("runs")), "secret-candidates")
    level = false_discovery_level(found.select(F.explode("runs.chance").alias("chance")))
    reported = F.transform(F.filter("runs", lambda r: r["chance"] <= level), lambda r: F.struct(
        r["start"].alias("start"), r["rank"].alias("rank"), r["end"].alias("end")))
    return found.select("doc_id", F.array_sort(F.concat("base", reported)).alias("spans"))


def written(spans_: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kind = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans_, lambda s: F.concat_ws(
        ":", F.get(kind, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans_: Column, kind: str) -> Column:
    """How many of the spans are of ``kind``."""
    return F.size(F.filter(spans_, lambda s: s["rank"] == KINDS.index(kind))).cast("long")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """All secrets of every document, with counts by shape and a digest of those found by shape."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    shaped = F.filter("spans", lambda s: s["rank"] < KINDS.index("random"))
    counts = (count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in KINDS[:3])
    return found.select("doc_id", *counts, F.sha2(written(shaped).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def mask(text: Column, spans_: Column, mark: str = "[secret]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by ``mark``; ``spans_`` are in order of start."""

    def masked(blocks: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first, last = (F.floor(x / BLOCK).cast("int") for x in (start, end))
            near = F.when(first == last, F.get(blocks, first)).otherwise(F.array_join(F.slice(blocks, first + 1, last - first + 1), ""))
            return F.substring(near, F.pmod(start, F.lit(BLOCK)) + 1, end - start)

        def joined(gaps: Column) -> Column:
            # Every gap follows a mark but the first. One that ends before it starts lies within spans that overlap.
            parts = F.transform(gaps, lambda gap, i: F.when(gap["start"] <= gap["end"], F.concat(
                F.when(i > 0, mark).otherwise(""), F.coalesce(between(gap["start"], gap["end"]), F.lit("")))).otherwise(""))
            return F.array_join(parts, "")

        reach = running(F.transform(spans_, lambda s: s["end"]), F.greatest)
        ends = F.concat(F.transform(spans_, lambda s: s["start"]), F.array(F.length(text)))
        return let(F.arrays_zip(F.concat(F.array(F.lit(0)), reach).alias("start"), ends.alias("end")), joined)

    return F.when(F.size(spans_) == 0, text).otherwise(let(F.regexp_extract_all(text, F.lit("(?s).{1," + str(BLOCK) + "}"), F.lit(0)), masked))

"""Protein-domain sets of registry genes and the summaries built on them.

A gene's domains repeat once per transcript, so every extraction makes (gene, domain) distinct with
partial aggregation before the shuffle. Pair-level overlaps start from the requested gene pairs and
join each end's domain set; they never pair up genes through a shared (possibly very popular) domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genedup.functions.cleaning import present
from genedup.operators.pairs import extract_by_keys

SOURCES = ("interpro", "pfam")
OTHER_SOURCES = ("pirsf", "prints", "scanprosite", "pfscan", "smart", "superfamily", "tigrfam")


def registry_genes(registry: DataFrame) -> DataFrame:
    return registry.select("hgnc_id").where(F.col("hgnc_id").isNotNull())


def gene_domains(registry: DataFrame, domains: DataFrame, source: str = "interpro") -> DataFrame:
    """Distinct (hgnc_id, <source>) of registry genes; blank and null ids dropped, values kept as stored."""
    d = domains.select("hgnc_id", source).where(present(F.col(source)))
    return extract_by_keys(d, registry_genes(registry), "hgnc_id", ["hgnc_id", source])


def domain_links(registry: DataFrame, domains: DataFrame, sources=SOURCES) -> DataFrame:
    """(source, hgnc_id, domain) for every requested source."""
    parts = [gene_domains(registry, domains, s).select(F.lit(s).alias("source"), "hgnc_id",
                                                        F.col(s).alias("domain")) for s in sources]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stacked_links(registry: DataFrame, domains: DataFrame, sources=OTHER_SOURCES) -> DataFrame:
    """The same rows as :func:`domain_links`, for many sources: one scan and one shuffle serve all of them."""
    rows = domains.select("hgnc_id", F.explode(F.array(*(F.struct(F.lit(s).alias("source"), F.col(s).alias("domain")) for s in sources))).alias("d"))
    rows = rows.select("d.source", "hgnc_id", "d.domain").where(present(F.col("domain")))
    return extract_by_keys(rows, registry_genes(registry), "hgnc_id", ["source", "hgnc_id", "domain"])


def domain_gene_counts(registry: DataFrame, domains: DataFrame) -> DataFrame:
    """Registry genes per InterPro domain, with the domain's description (the smallest if they differ)."""
    counts = (gene_domains(registry, domains, "interpro")
              .groupBy("interpro").agg(F.count(F.lit(1)).alias("n_genes")))
    desc = F.col("interpro_description")
    described = (domains.where(present(F.col("interpro")) & present(desc))
                 .groupBy("interpro").agg(F.min(desc).alias("description")))
    return counts.join(described, "interpro", "left").select("interpro", "n_genes", "description")


def top_domains(counts: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` domains by gene count, ties by id; a per-partition top-k, then a ranked handful."""
    order = [F.col("n_genes").desc(), F.col("interpro").asc()]
    best = counts.select("interpro", "n_genes").orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "interpro", "n_genes")


def genes_without_domains(registry: DataFrame, domains: DataFrame) -> DataFrame:
    """Registry genes with neither an InterPro nor a Pfam domain."""
    genes = registry.select("hgnc_id", "symbol")
    for s in SOURCES:
        genes = genes.join(gene_domains(registry, domains, s).select("hgnc_id"), "hgnc_id", "left_anti")
    return genes


def shared_counts(gene_pairs: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """Per (a, b) pair, the number of domains both genes carry.

    The pair meets the first gene's domains on the gene id and then the second gene's set on
    (gene, domain), so the work is the pairs times the first gene's domain count.
    """
    a_side = links.select(F.col("hgnc_id").alias("hgnc_gene_id"), F.col("domain"))
    b_side = links.select(F.col("hgnc_id").alias("hp_hgnc_gene_id"), F.col("domain"))
    return (gene_pairs.join(a_side, "hgnc_gene_id")
            .join(b_side, ["hp_hgnc_gene_id", "domain"], "left_semi")
            .groupBy("hgnc_gene_id", "hp_hgnc_gene_id").agg(F.count(F.lit(1)).alias(name)))


def _links(registry: DataFrame, domains: DataFrame, source: str) -> DataFrame:
    return gene_domains(registry, domains, source).select("hgnc_id", F.col(source).alias("domain"))


def shared_domain_pairs(registry: DataFrame, domains: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per distinct coding pair, InterPro and Pfam domains carried by both genes (0 when none)."""
    gp = pairs.select("hgnc_gene_id", "hp_hgnc_gene_id").distinct()
    out = gp
    for s, name in (("interpro", "shared_interpro"), ("pfam", "shared_pfam")):
        out = out.join(shared_counts(gp, _links(registry, domains, s), name),
                       ["hgnc_gene_id", "hp_hgnc_gene_id"], "left")
    return out.select("hgnc_gene_id", "hp_hgnc_gene_id",
                      F.coalesce("shared_interpro", F.lit(0).cast("bigint")).alias("shared_interpro"),
                      F.coalesce("shared_pfam", F.lit(0).cast("bigint")).alias("shared_pfam"))


def pair_jaccard(registry: DataFrame, domains: DataFrame, pairs: DataFrame, source: str = "pfam") -> DataFrame:
    """Jaccard overlap of the two genes' domain sets per distinct coding pair; null when both are empty."""
    gp = pairs.select("hgnc_gene_id", "hp_hgnc_gene_id").distinct()
    links = _links(registry, domains, source)
    sizes = links.groupBy("hgnc_id").agg(F.count(F.lit(1)).alias("n"))
    shared = shared_counts(gp, links, "shared")
    out = (gp.join(shared, ["hgnc_gene_id", "hp_hgnc_gene_id"], "left")
           .join(sizes.select(F.col("hgnc_id").alias("hgnc_gene_id"), F.col("n").alias("n_a")), "hgnc_gene_id", "left")
           .join(sizes.select(F.col("hgnc_id").alias("hp_hgnc_gene_id"), F.col("n").alias("n_b")),
                 "hp_hgnc_gene_id", "left"))
    inter = F.coalesce("shared", F.lit(0))
    union = F.coalesce("n_a", F.lit(0)) + F.coalesce("n_b", F.lit(0)) - inter
    return out.select("hgnc_gene_id", "hp_hgnc_gene_id",
                      F.when(union > 0, inter / union).alias("jaccard"))


def domain_cooccurrence(registry: DataFrame, domains: DataFrame, min_genes: int = 5) -> DataFrame:
    """Unordered pairs of distinct InterPro domains carried together by at least ``min_genes`` genes.

    A pair can only reach the threshold if both its domains do, so domains below it are dropped
    first. The remaining (gene, domain) rows are paired within each gene, which emits per gene the
    square of its (small) domain count; the popular domains are never a join key.
    """
    links = _links(registry, domains, "interpro")
    frequent = (links.groupBy("domain").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_genes).select("domain"))
    kept = links.join(frequent, "domain", "left_semi")
    a = kept.select("hgnc_id", F.col("domain").alias("domain_a"))
    b = kept.select("hgnc_id", F.col("domain").alias("domain_b"))
    return (a.join(b, "hgnc_id").where(F.col("domain_a") < F.col("domain_b"))
            .groupBy("domain_a", "domain_b").agg(F.count(F.lit(1)).alias("n_genes"))
            .where(F.col("n_genes") >= min_genes))


ISSUES = ("null", "blank", "padded", "lower_case", "unknown_gene")

# Leading or trailing white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_EDGE = "^[ \\t\\n\\x0B\\f\\r]|[ \\t\\n\\x0B\\f\\r]$"


def domain_id_anomalies(registry: DataFrame, domains: DataFrame) -> DataFrame:
    """Rows per (issue, column) whose id would be lost or split by exact matching.

    One pass: every domains row is tested for every issue in a single global aggregation, then the
    counts are unpivoted and empty cells dropped.
    """
    known = registry.select("hgnc_id", F.lit(True).alias("_known")).where(F.col("hgnc_id").isNotNull())
    rows = domains.select("hgnc_id", "interpro", "pfam").join(known, "hgnc_id", "left")
    tests = {}
    for col in ("hgnc_id", "interpro", "pfam"):
        c = F.col(col)
        nonempty = c.isNotNull() & (c != F.lit(""))
        after_prefix = F.substring(c, 6, 1 << 30) if col == "hgnc_id" else c
        tests[("null", col)] = c.isNull()
        tests[("blank", col)] = c == F.lit("")
        tests[("padded", col)] = nonempty & c.rlike(WHITESPACE_EDGE)
        tests[("lower_case", col)] = nonempty & after_prefix.rlike("[a-z]")
    hg = F.col("hgnc_id")
    tests[("unknown_gene", "hgnc_id")] = hg.isNotNull() & (hg != F.lit("")) & F.col("_known").isNull()
    keys = list(tests)
    counts = rows.agg(*[F.count_if(F.coalesce(t, F.lit(False))).alias(f"c{i}") for i, t in enumerate(tests.values())])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(issue).alias("issue"), F.lit(col).alias("column"), F.col(f"c{i}").alias("n_rows"))
        for i, (issue, col) in enumerate(keys)
    ])).alias("s")
    return counts.select(stacked).select("s.issue", "s.column", "s.n_rows").where(F.col("n_rows") > 0)


def singleton_domains(registry: DataFrame, domains: DataFrame, pairs: DataFrame, source: str = "interpro") -> DataFrame:
    """Per domain: registry genes carrying it and how many of them have no coding paralog at all.

    A gene is paired when it stands at either end of a coding pair row whose other end is a
    different gene. The paired set is reduced to distinct genes (partial aggregation first) and
    meets the gene-domain links on the gene; the count per domain is a partial aggregation too, so a
    domain carried by a large share of the genes costs one small row per map task.
    """
    ends = pairs.where(F.col("hgnc_gene_id") != F.col("hp_hgnc_gene_id"))
    paired = (ends.select(F.col("hgnc_gene_id").alias("hgnc_id"))
              .unionByName(ends.select(F.col("hp_hgnc_gene_id").alias("hgnc_id")))
              .distinct().select("hgnc_id", F.lit(True).alias("_paired")))
    links = gene_domains(registry, domains, source)
    counted = (links.join(paired, "hgnc_id", "left")
               .groupBy(source).agg(F.count(F.lit(1)).alias("n_genes"),
                                    F.count_if(F.col("_paired").isNull()).alias("n_singletons")))
    return counted.select(source, "n_genes", "n_singletons",
                          (F.col("n_singletons") / F.col("n_genes")).alias("singleton_share"))

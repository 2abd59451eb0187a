"""Similarity jobs over a data folder: term and pair scores and the summaries built on them."""

from __future__ import annotations

import hashlib
import random
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genedup.operators import domains as dom
from genedup.operators import ontology as onto
from genedup.operators import pairs as pair_ops
from genedup.operators import similarity as sim
from genedup.session import apply_job_conf, output_root
from genedup.sources.kept import input_version, keep
from genedup.sources.snapshots import merge_into
from genedup.sources.tables import read_input


def build_corpus(spark: SparkSession, data_dir: str, annotated_before: datetime | None = None) -> sim.Corpus:
    """Closure, information content and gene profiles of all three branches, made once per release.

    The annotations are scanned and reduced once, to one row per gene and term with its row count and
    whether any row is not electronic; the information content and the term sets are both read from that
    table. All tables are kept in the shared checkpoint folder and used by later jobs until the ontology
    or annotation files change. With ``annotated_before``, only annotations made before that time count.
    """
    apply_job_conf(spark)
    inputs = input_version(spark, data_dir, "go_edges", "go_annotations")
    closure = keep(spark, "closure", inputs, lambda: onto.ancestor_closure(read_input(spark, data_dir, "go_edges")))
    annotations = read_input(spark, data_dir, "go_annotations")
    if annotated_before is not None:
        annotations = annotations.where(F.col("annotated_at") < F.lit(annotated_before))
        inputs = hashlib.sha1(f"{inputs} {annotated_before.isoformat()}".encode()).hexdigest()
    evidence = keep(spark, "gene-term-evidence", inputs, lambda: onto.gene_term_evidence(onto.load_branch_annotations(annotations)))

    def information_content() -> DataFrame:
        per_term = onto.annotations_in_graph(evidence, closure).groupBy("ontology", "term").agg(F.sum("n_rows").alias("c"))
        return onto.information_content_from_counts(closure, per_term)

    ic = keep(spark, "information-content", inputs, information_content)
    term_sets = evidence.where(F.col("kept") == 1).select("entrez_id", "ontology", "term")
    return sim.Corpus(closure, ic, term_sets, lambda make: keep(spark, "gene-profiles", inputs, make))


def _entrez_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_ops.homolog_entrez_pairs(read_input(spark, data_dir, "registry"), read_input(spark, data_dir, "homologs"))


def best_match_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-match-average score of each Entrez pair in each branch where both genes score."""
    return sim.best_match_average(_entrez_pairs(spark, data_dir), build_corpus(spark, data_dir))


def pair_go_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Entrez paralog pair with its process, function and component similarity."""
    return sim.pair_go_similarity(_entrez_pairs(spark, data_dir), build_corpus(spark, data_dir))


def resnik_term_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resnik similarity of every term pair that scoring the paralog pairs needs."""
    return sim.resnik_term_similarity(_entrez_pairs(spark, data_dir), build_corpus(spark, data_dir))


def most_informative_common_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared ancestor behind each positive term-pair similarity."""
    return sim.most_informative_common_ancestor(_entrez_pairs(spark, data_dir), build_corpus(spark, data_dir))


def unscorable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entrez pairs without a score in any branch, with the reason."""
    return sim.unscorable_pairs(pair_go_similarity(spark, data_dir))


def gene_mean_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene and branch, the mean and largest similarity to its scored paralog genes."""
    return sim.gene_mean_similarity(best_match_average(spark, data_dir))


def top_similar_pairs(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The pairs with the highest process-branch similarity, ranked."""
    s = pair_go_similarity(spark, data_dir).where(F.col("sim_bp").isNotNull())
    order = [F.col("sim_bp").desc(), F.col("entrez_gene").asc(), F.col("entrez_paralog").asc()]
    best = s.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "entrez_gene", "entrez_paralog", "sim_bp")


def _scored_pair_rows(spark: SparkSession, data_dir: str, fraction: float | None = None,
                      seed: int | None = None, keep=("hp_subtype_ordinal",)) -> DataFrame:
    """Coding pair rows (repeats kept, optionally a uniform sample) once per branch that scores them."""
    registry = read_input(spark, data_dir, "registry")
    pairs = pair_ops.coding_pairs(registry, read_input(spark, data_dir, "homologs"))
    if fraction is not None:
        # By a hash of the row, so that every use of the sample sees the same rows.
        steps = 1 << 30
        seed = random.randrange(steps) if seed is None else seed
        pairs = pairs.where(F.pmod(F.xxhash64(*pairs.columns, F.lit(seed)), F.lit(steps)) < int(fraction * steps))
    rows = pair_ops.with_entrez_ends(registry, pairs.select("hgnc_gene_id", "hp_hgnc_gene_id", *keep))
    rows = rows.select(*keep, "entrez_gene", "entrez_paralog")
    return sim.scores_by_branch(sim.score_rows(rows, build_corpus(spark, data_dir)))


def similarity_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean similarity of coding pair rows per duplication age and branch."""
    return (_scored_pair_rows(spark, data_dir)
            .groupBy("hp_subtype_ordinal", "ontology")
            .agg(F.count(F.lit(1)).alias("n_pairs"), F.avg("score").alias("mean_score")))


def similarity_by_age_sampled(spark: SparkSession, data_dir: str, fraction: float = 0.4,
                              seed: int | None = None) -> DataFrame:
    """Estimated process-branch pair count and mean similarity per age from a Bernoulli sample.

    Only the sampled pairs are scored. The count is scaled by 1 / fraction. With the default
    fraction an age of 2,000 scored rows gets about 800 sampled rows: a relative count error near
    2.7 percent and a mean error near 0.01 (one standard deviation).
    """
    rows = _scored_pair_rows(spark, data_dir, fraction, seed).where(F.col("ontology") == "BP")
    return (rows.groupBy("hp_subtype_ordinal")
            .agg(F.round(F.count(F.lit(1)) / F.lit(fraction)).cast("bigint").alias("n_pairs"),
                 F.avg("score").alias("mean_score")))


def similarity_table_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Bring the stored pair-similarity table up to date: update, insert and delete by pair."""
    current = pair_go_similarity(spark, data_dir)
    root = table_dir or f"{output_root(spark)}/tables/pair_similarity"
    return merge_into(spark, root, current, ["entrez_gene", "entrez_paralog"])


def similarity_by_identity_bin(spark: SparkSession, data_dir: str, width: int = 10) -> DataFrame:
    """Mean similarity of coding pair rows per forward-identity bin and branch.

    Asks whether sequence identity predicts shared function: bins are ``width`` points wide, 100 falls
    in the last bin, rows without a forward identity are left out, repeats count each time.
    """
    rows = _scored_pair_rows(spark, data_dir, keep=("hp_perc_id",)).where(F.col("hp_perc_id").isNotNull())
    x = F.col("hp_perc_id")
    bin_ = F.when(x == F.lit(100.0), F.lit(100 - width)).otherwise(F.floor(x / width) * width).cast("int")
    return (rows.groupBy(bin_.alias("bin"), "ontology")
            .agg(F.count(F.lit(1)).alias("n_pairs"), F.avg("score").alias("mean_score")))


def domain_vs_function(spark: SparkSession, data_dir: str, source: str = "pfam", branch: str = "BP") -> DataFrame:
    """Per duplication age, whether shared Pfam domains go with shared function.

    Each coding pair row (repeats kept) gets the Jaccard overlap of its two genes' Pfam sets and its
    best-match-average score in the process branch; rows lacking either are left out. Per age: the
    rows, the mean overlap, the mean score and the Pearson correlation of the two, which is null when
    either value is constant within the age. All four are algebraic aggregates, so each map task sends
    one partial row per age.
    """
    registry = read_input(spark, data_dir, "registry")
    homologs = read_input(spark, data_dir, "homologs")
    pairs = pair_ops.coding_pairs(registry, homologs)
    keys = pair_ops.coding_pair_keys(registry, homologs)
    overlap = dom.pair_jaccard(registry, read_input(spark, data_dir, "domains"), keys, source) \
        .where(F.col("jaccard").isNotNull())
    rows = pair_ops.with_entrez_ends(registry, pairs.select("hgnc_gene_id", "hp_hgnc_gene_id", "hp_subtype_ordinal"))
    scored = sim.scores_by_branch(sim.score_rows(rows, build_corpus(spark, data_dir))).where(F.col("ontology") == branch)
    x, y = F.col("jaccard"), F.col("score")
    sx, sy = F.stddev_pop(x), F.stddev_pop(y)
    corr = F.when((sx > 0) & (sy > 0), F.covar_pop(x, y) / (sx * sy))
    return (scored.join(overlap, ["hgnc_gene_id", "hp_hgnc_gene_id"])
            .groupBy("hp_subtype_ordinal")
            .agg(F.count(F.lit(1)).alias("n_pairs"), F.avg(x).alias("mean_jaccard"), F.avg(y).alias("mean_score"),
                 corr.alias("correlation")))

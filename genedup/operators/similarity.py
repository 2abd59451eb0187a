"""Functional similarity of gene pairs: Resnik term similarity combined by best-match average.

Within one branch, with ``w(x)`` the normalised information content of term ``x``:

* ``sim(s, t)`` is the largest ``w(x)`` over common ancestors ``x`` of ``s`` and ``t`` (0 if none);
* ``BMA(A, B) = (sum_s max_t sim(s, t) + sum_t max_s sim(s, t)) / (|A| + |B|)``.

The best match of ``s`` among the terms of gene ``b`` is the largest ``w(x)`` with ``x`` an ancestor of ``s`` that is also an
ancestor of some term of ``b``, and BMA is the mean of the best matches of all terms of both genes.

Each gene has one profile row: the numbers of its own terms. Only these are shuffled. What lies above a term is bounded by the
vocabulary and broadcast; it is looked up where a pair meets the other gene, one row per term at a time, and each
row leaves one number. The pair side is the only large input. It is shuffled by gene, and pairs of the hub gene
are dealt over several tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genedup.operators.ontology import BRANCHES, closure_terms
from genedup.session import broadcast_limit, materialize

SCORE_COLUMNS = {"BP": "sim_bp", "MF": "sim_mf", "CC": "sim_cc"}
#: The pairs of one gene are scored in so many parts, as the hub gene stands in a tenth of all.
PARTS = 4


class Corpus:
    """The per-branch tables pair scoring needs, built once and shared by all scoring jobs.

    ``graph_terms``: (entrez_id, ontology, term), each gene's non-electronic terms in the branch graph.
    ``terms``: the same, in branches whose normalised IC is defined.
    ``above``: (number, ontology, above, weights), one row per term, numbered through all branches: its ancestors' numbers,
    best first, and their weights.
    ``profiles``: (entrez_id, terms, n_above), one row per gene: the numbers of its terms in all branches, and how many
    ancestors these have. ``store`` writes the profiles it is to make once and reads them back, since every scoring job
    joins them twice.
    """

    def __init__(self, closure: DataFrame, ic: DataFrame, term_sets: DataFrame,
                 store: Callable[[Callable[[], DataFrame]], DataFrame] = lambda make: materialize(make(), "gene-profiles")):
        self._store = store
        self.closure = closure.select("ontology", "term", "ancestor")
        self.ic = ic.select("ontology", "term", "ic", "ic_norm")
        w = self.ic.where(F.col("ic_norm").isNotNull()).select(
            "ontology", F.col("term").alias("ancestor"), F.col("ic_norm").alias("w"))
        # Branches whose normalised IC is defined (largest IC above 0); others are never scored.
        self.scorable = self.ic.where(F.col("ic_norm").isNotNull()).select("ontology").distinct()
        self.graph_terms = (term_sets.select("entrez_id", "ontology", "term")
                            .join(closure_terms(closure), ["ontology", "term"], "left_semi"))
        self.terms = self.graph_terms.join(self.scorable, "ontology", "left_semi")
        # Ancestors are numbered per branch from the most informative down (ties by id), so the best
        # shared ancestor of two arrays is the smallest shared number, found by a hash intersection
        # of plain longs. The numbering covers the vocabulary only: at most a few tens of thousands
        # of rows per branch, whatever the annotation volume.
        ranked = w.select("ontology", "ancestor", "w", F.row_number().over(
            Window.partitionBy("ontology").orderBy(F.col("w").desc(), F.col("ancestor"))).cast("long").alias("r"))
        # Each term's ancestor arrays, best first, for the similarity of single terms: a table the size of the closure.
        self.term_arrays = (self.closure.join(ranked, ["ontology", "ancestor"])
                            .groupBy("ontology", "term")
                            .agg(F.array_sort(F.collect_list(F.struct("r", "w", F.col("ancestor").alias("id"))))
                                 .alias("_a"))
                            .select("ontology", "term", F.struct(F.col("_a.r").alias("r"), F.col("_a.w").alias("w"),
                                                                 F.col("_a.id").alias("id")).alias("anc")))
        # Numbers of different branches differ, by their remainder.
        branch = F.array_position(F.array(*map(F.lit, BRANCHES)), F.col("ontology"))
        number = lambda r: (r * len(BRANCHES) + branch).cast("int")
        self._numbered = self.term_arrays.join(
            ranked.select("ontology", F.col("ancestor").alias("term"), number(F.col("r")).alias("number")), ["ontology", "term"])
        self.above = self._numbered.select("number", "ontology", F.transform("anc.r", number).alias("above"), F.col("anc.w").alias("weights"))
        self._materialized = None
        self.profile_bytes = None

    @property
    def profiles(self) -> DataFrame:
        """The gene profiles, written once, with an estimate of their size in memory.

        ``profile_bytes`` counts the ancestors that pair scoring looks up for each gene too, which no file size tells;
        the profiles are broadcast only below the session's limit.
        """
        if self._materialized is None:
            terms = self._numbered.select("ontology", "term", "number", F.size("anc.r").alias("n"))
            self._materialized = self._store(lambda: self.terms.join(terms, ["ontology", "term"]).groupBy("entrez_id").agg(
                F.array_sort(F.collect_list("number")).alias("terms"), F.sum("n").alias("n_above")))
            self.profile_bytes = self._materialized.agg(F.sum(96 + 4 * (F.size("terms") + F.col("n_above")))).first()[0] or 0
        return self._materialized

    def profile_side(self, df: DataFrame) -> DataFrame:
        """A join side built from the profiles: broadcast when their measured size is under the session's
        limit, otherwise a sort-merge join, which can spill, whatever the planner guesses from the compressed files."""
        self.profiles
        limit = broadcast_limit(df.sparkSession)
        return F.broadcast(df) if 0 <= self.profile_bytes <= limit else df.hint("merge")


def requested_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct (entrez_gene, entrez_paralog) with both ends present and different."""
    return pairs.select("entrez_gene", "entrez_paralog").where(
        F.col("entrez_gene").isNotNull() & F.col("entrez_paralog").isNotNull()
        & (F.col("entrez_gene") != F.col("entrez_paralog"))).distinct()


def unordered_pairs(pairs: DataFrame) -> DataFrame:
    """Each requested pair once, as (gene_lo, gene_hi) with gene_lo < gene_hi, and which directions were asked."""
    p = requested_pairs(pairs)
    low_first = F.col("entrez_gene") < F.col("entrez_paralog")
    return (p.select(F.least("entrez_gene", "entrez_paralog").alias("gene_lo"),
                     F.greatest("entrez_gene", "entrez_paralog").alias("gene_hi"), low_first.alias("_f"))
            .groupBy("gene_lo", "gene_hi")
            .agg(F.max(F.col("_f")).alias("want_lo_hi"), F.max(~F.col("_f")).alias("want_hi_lo")))


def _ancestors_by_gene(corpus: Corpus) -> DataFrame:
    """(other, part, <branch>...): per gene and branch the ancestors of its terms, empty where it has no term.

    The profiles are dealt by gene while they are small, and the ancestors are looked up and gathered where they then lie.
    """
    part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    dealt = corpus.profiles.select(F.col("entrez_id").alias("other"), "terms", part).repartition("other", "part")
    found = dealt.select("other", "part", F.explode("terms").alias("number")).join(F.broadcast(corpus.above.drop("weights")), "number")
    return found.groupBy("other", "part").agg(*(
        F.array_distinct(F.flatten(F.collect_list(F.when(F.col("ontology") == b, F.col("above"))))).alias(b) for b in BRANCHES))


def pair_go_similarity(pairs: DataFrame, corpus: Corpus, branches=BRANCHES) -> DataFrame:
    """Every input pair with one score column per branch, null where that branch cannot score it.

    A pair asked for in both directions is scored once. It gives two rows, one for the terms of either gene; each term
    finds its best match among the ancestors of the other gene. Null ends and equal ones stay, without a score.
    """
    gene, paralog = F.col("entrez_gene"), F.col("entrez_paralog")
    turned = F.coalesce(gene > paralog, F.lit(False))
    asked = (pairs.groupBy(F.when(turned, paralog).otherwise(gene).alias("low"), F.when(turned, gene).otherwise(paralog).alias("high"))
             .agg(F.count_if(~turned).cast("int").alias("n"), F.count_if(turned).cast("int").alias("n_turned")))
    way = lambda a, b, back: F.struct(F.col(a).alias("gene"), F.col(b).alias("other"), F.lit(back).alias("back"))
    ends = asked.select("n", "n_turned", F.inline(F.array(way("low", "high", False), way("high", "low", True))))
    own = corpus.profiles.select(F.col("entrez_id").alias("gene"), "terms")
    met = (ends.join(corpus.profile_side(own), "gene", "left").withColumn("part", F.pmod("gene", F.lit(PARTS)).cast("int"))
           .join(corpus.profile_side(_ancestors_by_gene(corpus)), ["other", "part"], "left")
           .select("gene", "other", "back", "n", "n_turned", *BRANCHES, F.explode_outer("terms").alias("number"))
           .join(F.broadcast(corpus.above), "number", "left"))

    def best_match(branch: str) -> Column:
        shared = F.array_min(F.array_intersect("above", branch))
        weight = F.get("weights", (F.array_position("above", shared) - 1).cast("int"))
        return F.when((F.col("ontology") == branch) & (F.size(branch) > 0), F.coalesce(weight, F.lit(0.0)))

    low, high = F.when(F.col("back"), F.col("other")).otherwise(F.col("gene")), F.when(F.col("back"), F.col("gene")).otherwise(F.col("other"))
    scored = met.groupBy(low.alias("low"), high.alias("high"), "n", "n_turned").agg(*(F.avg(best_match(b)).alias(b) for b in branches))
    # Each requested direction is given as often as it was asked for.
    directions = F.concat(F.array_repeat(F.struct(F.col("low").alias("entrez_gene"), F.col("high").alias("entrez_paralog")), F.col("n")),
                          F.array_repeat(F.struct(F.col("high").alias("entrez_gene"), F.col("low").alias("entrez_paralog")), F.col("n_turned")))
    different = F.col("low") < F.col("high")
    return scored.select(F.inline(directions), *(F.when(different, F.col(b)).alias(SCORE_COLUMNS[b]) for b in branches))


def best_match_average(pairs: DataFrame, corpus: Corpus) -> DataFrame:
    """(entrez_gene, entrez_paralog, ontology, score) for every requested pair and branch where both genes score."""
    return scores_by_branch(pair_go_similarity(requested_pairs(pairs), corpus))


def scores_by_branch(scored: DataFrame) -> DataFrame:
    """Rows with one score column per branch, once per branch that scores them: (..., ontology, score)."""
    kept = [c for c in scored.columns if c not in SCORE_COLUMNS.values()]
    branches = F.array(*(F.struct(F.lit(b).alias("ontology"), F.col(name).alias("score")) for b, name in SCORE_COLUMNS.items()))
    return scored.select(*kept, F.inline(branches)).where(F.col("score").isNotNull())


def score_rows(rows: DataFrame, corpus: Corpus) -> DataFrame:
    """``rows``, repeats kept, with one score column per branch for their ``entrez_gene`` and ``entrez_paralog``.

    The rows are written once, as they are read twice: for their pairs, and to take up the scores.
    """
    rows = materialize(rows, "rows-to-score")
    scores = pair_go_similarity(requested_pairs(rows), corpus)
    return rows.join(scores, ["entrez_gene", "entrez_paralog"], "left").select(*rows.columns, *SCORE_COLUMNS.values())


def needed_term_pairs(pairs: DataFrame, corpus: Corpus) -> DataFrame:
    """Distinct (ontology, term_a, term_b) over every scorable pair: the first gene's terms times the second's.

    Each pair first takes up the terms of the end that stands in fewer pairs, and repeats are removed before it meets the
    other one: many genes share a term, so a hub gene keeps one row per term of its partners, however many they are.
    """
    asked = requested_pairs(pairs)
    n = F.count(F.lit(1))
    ends = (asked.join(asked.groupBy("entrez_gene").agg(n.alias("n_gene")), "entrez_gene")
            .join(asked.groupBy("entrez_paralog").agg(n.alias("n_paralog")), "entrez_paralog"))
    gene_first = F.col("n_gene") <= F.col("n_paralog")
    ends = ends.select(gene_first.alias("gene_first"), F.when(gene_first, F.col("entrez_gene")).otherwise(F.col("entrez_paralog")).alias("few"),
                       F.when(gene_first, F.col("entrez_paralog")).otherwise(F.col("entrez_gene")).alias("many"))
    few, many = (corpus.graph_terms.select(F.col("entrez_id").alias(end), "ontology", F.col("term").alias(f"{end}_term")) for end in ("few", "many"))
    met = ends.join(few, "few").select("ontology", "many", "gene_first", "few_term").distinct().join(many, ["many", "ontology"])
    first, second = F.col("few_term"), F.col("many_term")
    return met.select("ontology", F.when(F.col("gene_first"), first).otherwise(second).alias("term_a"),
                      F.when(F.col("gene_first"), second).otherwise(first).alias("term_b")).distinct()


def _best_shared(term_pairs: DataFrame, corpus: Corpus) -> DataFrame:
    """Term pairs with their ancestor arrays met in the row: ``_pos`` is the position, in term_a's
    arrays, of the most informative shared ancestor (ties to the smallest id), null when none is shared.

    The term arrays are bounded by the vocabulary (terms times their ancestors), so adaptive execution
    can broadcast them; no per-ancestor rows are built.
    """
    ta = corpus.term_arrays.select("ontology", F.col("term").alias("term_a"), F.col("anc").alias("_a"))
    tb = corpus.term_arrays.select("ontology", F.col("term").alias("term_b"), F.col("anc.r").alias("_rb"))
    j = term_pairs.join(tb, ["ontology", "term_b"], "left").join(ta, ["ontology", "term_a"], "left")
    top = F.array_min(F.array_intersect(F.col("_a.r"), F.col("_rb")))
    return j.withColumn("_pos", F.array_position(F.col("_a.r"), top).cast("int"))


def resnik_term_similarity(pairs: DataFrame, corpus: Corpus) -> DataFrame:
    """(ontology, term_a, term_b, sim) for every term pair that scoring the pairs needs.

    sim is the normalised IC of the most informative common ancestor, 0 when there is none, and null in
    a branch whose normalised IC is undefined.
    """
    j = _best_shared(needed_term_pairs(pairs, corpus), corpus)
    defined = corpus.scorable.select("ontology", F.lit(True).alias("_defined"))
    best = F.coalesce(F.element_at(F.col("_a.w"), F.col("_pos")), F.lit(0.0))
    return (j.join(defined, "ontology", "left")
            .select("ontology", "term_a", "term_b", F.when(F.col("_defined"), best).alias("sim")))


def most_informative_common_ancestor(pairs: DataFrame, corpus: Corpus) -> DataFrame:
    """(ontology, term_a, term_b, mica, ic_norm) for needed term pairs with a positive similarity.

    Ancestors are numbered by IC descending, ties by id, so the smallest shared number is the common
    ancestor with the largest IC and, among equals, the smallest id.
    """
    j = _best_shared(needed_term_pairs(pairs, corpus), corpus)
    return (j.select("ontology", "term_a", "term_b", F.element_at(F.col("_a.id"), F.col("_pos")).alias("mica"),
                     F.element_at(F.col("_a.w"), F.col("_pos")).alias("ic_norm"))
            .where(F.col("ic_norm") > 0))


def unscorable_pairs(similarity: DataFrame) -> DataFrame:
    """Pairs with no score in any branch, with the first reason that applies."""
    none = F.col("sim_bp").isNull() & F.col("sim_mf").isNull() & F.col("sim_cc").isNull()
    reason = (F.when(F.col("entrez_gene").isNull() | F.col("entrez_paralog").isNull(), F.lit("null_end"))
              .when(F.col("entrez_gene") == F.col("entrez_paralog"), F.lit("same_gene"))
              .otherwise(F.lit("no_terms")))
    return similarity.where(none).select("entrez_gene", "entrez_paralog", reason.alias("reason"))


def gene_mean_similarity(bma: DataFrame) -> DataFrame:
    """Per (gene, branch): scored paralog genes, mean and largest score. ``bma`` holds each pair once per branch."""
    return bma.groupBy("entrez_gene", "ontology").agg(
        F.count(F.lit(1)).alias("paralog_count"),
        F.avg("score").alias("mean_score"), F.max("score").alias("max_score"))

"""Gene Ontology tables: branch annotations, ancestor closure, information content and graph checks.

The ontology graph (terms and edges) is bounded by the vocabulary, not by the annotation volume, so
tables derived from it alone (closure, depths, IC per term) stay small; adaptive execution broadcasts
them into joins with the large annotation tables. Annotation rows are always reduced to per-term
or per-(gene, term) rows before they meet the closure, so the hot term is pre-aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genedup.session import checkpoint_root, materialize_path, remove_scratch

BRANCHES = ("BP", "MF", "CC")
ELECTRONIC = "IEA"


class GraphLoopLimit(RuntimeError):
    """An iterative graph job needed more rounds than allowed."""


def not_electronic(evidence: str = "evidence") -> F.Column:
    """Evidence other than the electronic code; a null evidence is kept."""
    c = F.col(evidence)
    return c.isNull() | (c != F.lit(ELECTRONIC))


def load_branch_annotations(annotations: DataFrame, branches=BRANCHES) -> DataFrame:
    """Distinct (entrez_id, term, evidence, ontology) of the three branches, with gene and term present."""
    return branch_annotation_rows(annotations, branches).distinct()


def branch_annotation_rows(annotations: DataFrame, branches=BRANCHES) -> DataFrame:
    """The same with repeated rows kept, for jobs that repeats cannot change."""
    return (annotations
            .where(F.col("ontology").isin(*branches) & F.col("entrez_id").isNotNull() & F.col("term").isNotNull())
            .select("entrez_id", "term", "evidence", "ontology"))


def gene_term_sets(branch_annotations: DataFrame, drop=(ELECTRONIC,)) -> DataFrame:
    """Distinct (entrez_id, ontology, term) from annotations whose evidence is not dropped."""
    keep = F.col("evidence").isNull() | ~F.col("evidence").isin(*drop)
    return branch_annotations.where(keep).select("entrez_id", "ontology", "term").distinct()


def distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.select("ontology", "term", "parent").distinct()


def branch_terms(edges: DataFrame) -> DataFrame:
    """(ontology, term) for every term named at either end of an edge of that branch."""
    e = edges.select("ontology", "term", "parent")
    return (e.select("ontology", "term")
            .unionByName(e.select("ontology", F.col("parent").alias("term")))
            .distinct())


def longer_paths(reached: DataFrame, length: int) -> DataFrame:
    """Paths of more than ``length`` edges, up to twice as many: those of exactly ``length`` extended by every known one."""
    x, y = reached.where(F.col("distance") == length).alias("x"), reached.where(F.col("distance") > 0).alias("y")
    return (x.join(y, (F.col("x.ontology") == F.col("y.ontology")) & (F.col("x.ancestor") == F.col("y.term")))
            .select(F.col("x.ontology").alias("ontology"), F.col("x.term").alias("term"), F.col("y.ancestor").alias("ancestor"),
                    (F.col("x.distance") + F.col("y.distance")).alias("distance")))


def path_doubling(base: DataFrame, keep: str, label: str, max_rounds: int = 10000) -> DataFrame:
    """Close (ontology, term, ancestor, distance) rows under path composition, keeping the min or max distance.

    ``base`` holds every reflexive row at distance 0 and every edge at distance 1. After round k all paths
    of up to 2^k edges are covered. A path of more than half that length begins with one of exactly half of
    it, so a round extends only those, by all known paths, and keeps what it had. With ``keep="min"`` the
    result is the shortest distance between every reachable pair; with ``keep="max"`` it is the longest, which is only finite on a graph without cycles, so
    callers remove cycles first.

    The loop stops after round k when the largest distance is below 2^k: a pair whose shortest (or
    longest) path were longer than 2^k would have a prefix pair at exactly 2^k. So it needs about
    log2(depth) rounds and no extra confirming round. Each round is written as a table in the shared
    checkpoint folder, which cuts the lineage; the previous round's table is then removed. More than
    ``max_rounds`` rounds, or distances beyond 2^30 (a cycle under ``max``), raise instead of returning
    a truncated result.
    """
    agg = F.min if keep == "min" else F.max
    keys = ["ontology", "term", "ancestor"]
    reached, path = base.select(*keys, F.col("distance").cast("int").alias("distance")), None
    for k in range(1, min(max_rounds, 31) + 1):
        longer = longer_paths(reached, 1 << (k - 1))
        nxt, nxt_path = materialize_path(reached.unionByName(longer).groupBy(*keys).agg(agg("distance").alias("distance")), label)
        if path is not None:
            remove_scratch(reached.sparkSession, path)
        reached, path = nxt, nxt_path
        longest = reached.agg(F.max("distance")).first()[0]
        if longest is None or longest < (1 << k):
            return reached
    raise GraphLoopLimit(f"{label} still changing after {min(max_rounds, 31)} rounds")


def ancestor_closure(edges: DataFrame, max_rounds: int = 10000) -> DataFrame:
    """(ontology, term, ancestor, distance): every ancestor of every term, itself at distance 0.

    Terms of a branch are the ends of its edges; repeated edges count once and every relation is
    followed. The shortest distances come from min-plus path doubling (``path_doubling``), which
    needs about log2(depth) rounds rather than one per level. Cycles are allowed: the reachable set is
    finite, so the loop still ends. The closure is bounded by the vocabulary (terms times their
    ancestors), not by the annotation volume.
    """
    checkpoint_root(edges.sparkSession)
    e = distinct_edges(edges)
    base = (branch_terms(e).select("ontology", "term", F.col("term").alias("ancestor"), F.lit(0).alias("distance"))
            .unionByName(e.select("ontology", "term", F.col("parent").alias("ancestor"), F.lit(1).alias("distance"))))
    return path_doubling(base, "min", "closure", max_rounds)


def cycle_terms(edges: DataFrame, closure: DataFrame) -> DataFrame:
    """(ontology, term) of terms that are their own ancestor through at least one edge, self loops included."""
    back = closure.select("ontology", F.col("term").alias("parent"), F.col("ancestor").alias("term"))
    return distinct_edges(edges).join(back, ["ontology", "term", "parent"], "left_semi").select("ontology", "term").distinct()


def closure_terms(closure: DataFrame) -> DataFrame:
    """(ontology, term) of the graph: the reflexive closure rows."""
    return closure.where(F.col("distance") == 0).select("ontology", "term")


def term_numbers(closure: DataFrame) -> DataFrame:
    """(ontology, term, number): the terms of each branch counted in order of id. Sets of numbers are smaller and faster than sets of ids."""
    return closure_terms(closure).select("ontology", "term", F.row_number().over(
        Window.partitionBy("ontology").orderBy("term")).alias("number"))


def annotations_in_graph(branch_annotations: DataFrame, closure: DataFrame) -> DataFrame:
    """Branch annotations whose term is a term of that branch's graph."""
    return branch_annotations.join(closure_terms(closure), ["ontology", "term"], "left_semi")


def information_content(closure: DataFrame, branch_annotations: DataFrame) -> DataFrame:
    """(ontology, term, n, ic, ic_norm) for terms with annotations at or below them.

    Annotations are counted per term first (the hot term collapses map-side), then the per-term counts
    are summed over the closure: n(t) counts annotation rows on t or any descendant, N all rows of the
    branch, ic = ln(N / n), ic_norm = ic / max ic of the branch (null when that is 0).
    """
    per_term = (annotations_in_graph(branch_annotations, closure)
                .groupBy("ontology", "term").agg(F.count(F.lit(1)).alias("c")))
    return information_content_from_counts(closure, per_term)


def gene_term_evidence(branch_annotations: DataFrame) -> DataFrame:
    """(ontology, term, entrez_id, n_rows, kept) per annotated gene and term.

    ``n_rows`` counts the gene's distinct annotation rows on the term (one per evidence code, a missing
    code included) and ``kept`` is 1 when any of them is not electronic. One table serves information
    content (rows summed per term) and the gene term sets (pairs kept), so jobs needing both scan the
    annotations and make them distinct once.
    """
    return (branch_annotations.groupBy("ontology", "term", "entrez_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.max(not_electronic().cast("int")).alias("kept")))


def information_content_from_counts(closure: DataFrame, per_term: DataFrame) -> DataFrame:
    """Information content from (ontology, term, c) annotation row counts of terms in the graph."""
    n = (per_term.join(closure.select("ontology", "term", "ancestor"), ["ontology", "term"])
         .groupBy("ontology", F.col("ancestor").alias("term")).agg(F.sum("c").alias("n")))
    total = per_term.groupBy("ontology").agg(F.sum("c").alias("_total"))
    ic = n.join(total, "ontology").select("ontology", "term", "n", F.ln(F.col("_total") / F.col("n")).alias("ic"))
    top = ic.groupBy("ontology").agg(F.max("ic").alias("_max"))
    return ic.join(top, "ontology").select(
        "ontology", "term", "n", "ic",
        F.when(F.col("_max") > 0, F.col("ic") / F.col("_max")).alias("ic_norm"))


def go_term_depth(edges: DataFrame, closure: DataFrame, max_rounds: int = 10000) -> DataFrame:
    """(ontology, term, min_depth, max_depth): shortest and longest path up to a root of the branch.

    A root has no outgoing edge. The shortest path comes from the closure. A term that can reach a
    cycle has no longest path; the rest of the graph has none, so the longest distances come from
    max-plus path doubling over the terms that reach no cycle (their edges stay among themselves:
    a parent of such a term cannot reach a cycle either).
    """
    checkpoint_root(edges.sparkSession)
    e = distinct_edges(edges)
    terms = closure_terms(closure)
    roots = terms.join(e.select("ontology", "term"), ["ontology", "term"], "left_anti")
    to_root = closure.join(roots.withColumnRenamed("term", "ancestor"), ["ontology", "ancestor"], "left_semi")
    min_depth = to_root.groupBy("ontology", "term").agg(F.min("distance").alias("min_depth"))
    tainted = (closure.join(cycle_terms(e, closure).withColumnRenamed("term", "ancestor"), ["ontology", "ancestor"],
                            "left_semi")
               .select("ontology", "term").distinct())
    acyclic = terms.join(tainted, ["ontology", "term"], "left_anti")
    base = (acyclic.select("ontology", "term", F.col("term").alias("ancestor"), F.lit(0).alias("distance"))
            .unionByName(e.join(acyclic, ["ontology", "term"], "left_semi")
                         .select("ontology", "term", F.col("parent").alias("ancestor"), F.lit(1).alias("distance"))))
    longest = path_doubling(base, "max", "longest-paths", max_rounds)
    max_depth = (longest.join(roots.withColumnRenamed("term", "ancestor"), ["ontology", "ancestor"], "left_semi")
                 .groupBy("ontology", "term").agg(F.max("distance").alias("max_depth")))
    return (terms.join(min_depth, ["ontology", "term"], "left")
            .join(max_depth, ["ontology", "term"], "left")
            .select("ontology", "term", F.col("min_depth").cast("int").alias("min_depth"),
                    F.col("max_depth").cast("int").alias("max_depth")))


def descendant_counts(closure: DataFrame) -> DataFrame:
    """Distinct other terms below each term; leaves get 0."""
    return (closure.groupBy("ontology", F.col("ancestor").alias("term"))
            .agg(F.count_if(F.col("term") != F.col("ancestor")).alias("n_descendants")))


def gene_counts_by_term(closure: DataFrame, annotations: DataFrame, flag: F.Column) -> DataFrame:
    """(ontology, term, n_genes, n_flagged): distinct genes annotated to each term or below, and those with ``flag`` on any such row.

    ``annotations`` may repeat rows. Each annotated term brings the numbers of its ancestors as one array. The arrays of a
    gene are united in its row, so genes are never shuffled once per ancestor, and only counts leave the tasks.
    """
    numbers = term_numbers(closure)
    above = (closure.select("ontology", "term", "ancestor").join(numbers.withColumnRenamed("term", "ancestor"), ["ontology", "ancestor"])
             .groupBy("ontology", "term").agg(F.array_sort(F.collect_list("number")).alias("above")))
    genes = (annotations.groupBy("ontology", "term", "entrez_id").agg(F.max(flag.cast("int")).alias("f"))
             .join(above, ["ontology", "term"])
             # Dealt before they are gathered, rows stay in order of term, so that the equal arrays of neighbours compress.
             .repartition("ontology", "entrez_id").groupBy("ontology", "entrez_id").agg(F.collect_list(F.struct("f", "above")).alias("sets")))

    def united(sets: F.Column, f: int) -> F.Column:
        numbers_ = F.array_distinct(F.flatten(F.transform(sets, lambda s: s["above"])))
        return F.transform(numbers_, lambda n: F.struct(n.alias("number"), F.lit(f).alias("f")))

    flagged = F.filter("sets", lambda s: s["f"] == 1)
    counts = (genes.select("ontology", F.inline(F.concat(united(F.col("sets"), 0), united(flagged, 1))))
              .groupBy("ontology", "number").agg(F.count_if(F.col("f") == 0).alias("n_genes"), F.count_if(F.col("f") == 1).alias("n_flagged")))
    return counts.join(numbers, ["ontology", "number"]).select("ontology", "term", "n_genes", "n_flagged")


def term_gene_counts(closure: DataFrame, annotations: DataFrame) -> DataFrame:
    """Distinct genes annotated to each term or a descendant, all evidence and non-electronic only."""
    return gene_counts_by_term(closure, annotations, not_electronic()).withColumnRenamed("n_flagged", "n_genes_non_iea")


def annotations_outside_dag(terms: DataFrame, closure: DataFrame, annotations: DataFrame) -> DataFrame:
    """Annotation rows whose term is not in its branch's graph, per (ontology, term)."""
    outside = (annotations.where(F.col("term").isNotNull())
               .join(closure_terms(closure), ["ontology", "term"], "left_anti"))
    per_term = outside.groupBy("ontology", "term").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("entrez_id").alias("n_genes"))
    known = terms.select("term", F.lit(True).alias("known"), F.col("is_obsolete").alias("obsolete"))
    return (per_term.join(known, "term", "left")
            .select("ontology", "term", "n_rows", "n_genes",
                    F.coalesce("known", F.lit(False)).alias("known"), "obsolete"))


def evidence_mix(annotations: DataFrame) -> DataFrame:
    """Rows and distinct genes per (ontology, evidence), with the share of the ontology's rows."""
    per = annotations.groupBy("ontology", "evidence").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("entrez_id").alias("n_genes"))
    # The aggregated table has one row per (branch, code): a window over it is tiny.
    total = F.sum("n_rows").over(Window.partitionBy("ontology"))
    return per.select("ontology", "evidence", "n_rows", "n_genes", (F.col("n_rows") / total).alias("share"))


def gene_annotation_summary(annotations: DataFrame, branches=BRANCHES) -> DataFrame:
    """Per (gene, branch): distinct terms, distinct non-electronic terms and the first annotation time."""
    rows = annotations.where(F.col("ontology").isin(*branches) & F.col("entrez_id").isNotNull()
                             & F.col("term").isNotNull())
    per_term = rows.groupBy("entrez_id", "ontology", "term").agg(
        F.max(not_electronic().cast("int")).alias("f"), F.min("annotated_at").alias("t"))
    return per_term.groupBy("entrez_id", "ontology").agg(
        F.count(F.lit(1)).alias("n_terms"), F.count_if(F.col("f") == 1).alias("n_terms_non_iea"),
        F.min("t").alias("first_at"))


def ontology_integrity_check(terms: DataFrame, edges: DataFrame, closure: DataFrame) -> DataFrame:
    """(issue, ontology, term, parent) for edges and terms that break the graph's assumptions."""
    e = distinct_edges(edges)
    t_term = terms.select(F.col("term"), F.col("ontology").alias("t_ont"))
    t_par = terms.select(F.col("term").alias("parent"), F.col("ontology").alias("p_ont"))
    ends = e.join(t_term, "term", "left").join(t_par, "parent", "left")
    issue = F.explode(F.array(
        F.when(F.col("t_ont").isNull(), F.lit("unknown_term")),
        F.when(F.col("p_ont").isNull(), F.lit("unknown_parent")),
        F.when((F.col("t_ont").isNotNull() & (F.col("t_ont") != F.col("ontology")))
               | (F.col("p_ont").isNotNull() & (F.col("p_ont") != F.col("ontology"))), F.lit("branch_mismatch")),
        F.when(F.col("term") == F.col("parent"), F.lit("self_loop")),
    )).alias("issue")
    edge_issues = ends.select(issue, "ontology", "term", "parent").where(F.col("issue").isNotNull())
    repeated = (edges.groupBy("ontology", "term", "parent", "relation").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1)
                .select(F.lit("repeated_edge").alias("issue"), "ontology", "term", "parent").distinct())
    cycles = cycle_terms(e, closure).select(F.lit("on_cycle").alias("issue"), "ontology", "term",
                                            F.lit(None).cast("string").alias("parent"))
    return edge_issues.unionByName(repeated).unionByName(cycles)


def annotations_by_year(annotations: DataFrame) -> DataFrame:
    """Rows per (UTC year, ontology), and genes first annotated in that ontology in that year."""
    rows = annotations.where(F.col("annotated_at").isNotNull())
    year = F.year("annotated_at")
    counts = rows.groupBy(year.alias("year"), "ontology").agg(F.count(F.lit(1)).alias("n_rows"))
    first = (rows.where(F.col("entrez_id").isNotNull())
             .groupBy("entrez_id", "ontology").agg(F.min("annotated_at").alias("first"))
             .groupBy(F.year("first").alias("year"), "ontology").agg(F.count(F.lit(1)).alias("n_new_genes")))
    joined = counts.join(first, (counts["year"] == first["year"]) & counts["ontology"].eqNullSafe(first["ontology"]),
                         "left")
    return joined.select(counts["year"].cast("int").alias("year"), counts["ontology"], "n_rows",
                         F.coalesce("n_new_genes", F.lit(0).cast("bigint")).alias("n_new_genes"))

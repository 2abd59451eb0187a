"""Steps whose cost must grow in line with the tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from genedup.operators import domains, duplicate_fate
from genedup.operators import ontology as onto
from genedup.operators import similarity as sim
from genedup.session import DEFAULT_CONF, apply_job_conf

ANNOTATION = "ontology string, term string, entrez_id long, evidence string"


def test_longer_paths_reach_each_ancestor_of_a_chain_once(spark):
    chain = [("BP", f"t{i:02d}", f"t{j:02d}", j - i) for i in range(20) for j in range(i, min(i + 5, 20))]
    known = spark.createDataFrame(chain, "ontology string, term string, ancestor string, distance int")
    got = sorted((r.term, r.ancestor, r.distance) for r in onto.longer_paths(known, 4).collect())
    assert got == [(f"t{i:02d}", f"t{j:02d}", j - i) for i in range(20) for j in range(i + 5, min(i + 9, 20))]


def test_tables_that_compress_well_are_not_taken_for_small(spark, workdir):
    apply_job_conf(spark)
    spark.range(200_000).select(F.format_string("HGNC:%d", "id").alias("hgnc_id")).write.parquet(f"{workdir}/genes")
    guessed = spark.read.parquet(f"{workdir}/genes")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert int(str(guessed)) >= 200_000 * 32  # a row holds its null bits, the place of the text and the text


def test_genes_count_once_per_term_however_many_ways_lead_up(spark):
    edges = spark.createDataFrame([("BP", t, p, "is_a") for t, p in ("ba", "ca", "db", "dc", "dc")], "ontology string, term string, parent string, relation string")
    rows = [("BP", "d", 1, "IEA"), ("BP", "d", 1, "IEA"), ("BP", "b", 1, None), ("BP", "d", 2, "IEA"), ("BP", "a", 3, "IDA"), ("MF", "a", 4, "IDA")]
    found = onto.gene_counts_by_term(onto.ancestor_closure(edges), spark.createDataFrame(rows, ANNOTATION), onto.not_electronic())
    assert sorted(map(tuple, found.collect())) == [("BP", "a", 3, 2), ("BP", "b", 2, 1), ("BP", "c", 2, 0), ("BP", "d", 2, 0)]


def test_profiles_do_not_grow_with_the_depth_of_the_ontology(spark):
    """A chain of 20 terms with a side branch: genes hold their own term alone, and score by their best shared ancestor."""
    steps = [(f"t{i:02d}", f"t{i - 1:02d}") for i in range(1, 20)] + [("side", "t05"), ("t05", "t07")]  # the last one closes a cycle
    edges = spark.createDataFrame([("BP", t, p, "is_a") for t, p in steps], "ontology string, term string, parent string, relation string")
    closure = onto.ancestor_closure(edges)
    terms = {1: "t19", 2: "side", 3: "t12"} | {10 + i: f"t{i:02d}" for i in range(20)}
    annotations = spark.createDataFrame([("BP", t, g, "IDA") for g, t in terms.items()], ANNOTATION)
    ic = onto.information_content(closure, annotations)
    corpus = sim.Corpus(closure, ic, onto.gene_term_sets(annotations))
    held = {r.entrez_id: len(r.terms) for r in corpus.profiles.collect()}
    assert held.keys() == terms.keys() and max(held.values()) == 1
    weight = {r.term: r.ic_norm for r in ic.collect()}
    pairs = spark.createDataFrame([(1, 2), (3, 1), (2, 3)], "entrez_gene long, entrez_paralog long")
    found = {(r.entrez_gene, r.entrez_paralog): r.score for r in sim.best_match_average(pairs, corpus).collect()}
    assert found == {(1, 2): weight["t07"], (3, 1): weight["t12"], (2, 3): weight["t07"]}


def test_a_partition_fits_a_task_once_its_rows_are_unpacked():
    for size in ("advisoryPartitionSizeInBytes", "skewJoin.skewedPartitionThresholdInBytes"):
        packed = int(DEFAULT_CONF[f"spark.sql.adaptive.{size}"].removesuffix("m"))
        assert packed * 20 <= 512  # megabytes; homolog rows take some 20 times their compressed size


def test_repeated_domains_are_dropped_before_they_meet_the_genes(spark):
    """Their rows compress so well that a partition of them would be larger in memory than its size tells."""
    genes = spark.createDataFrame([("g1",), ("g2",)], "hgnc_id string")
    rows = spark.createDataFrame([("g1", "d")] * 50 + [("g2", "d"), ("g3", "e"), (None, "e"), ("g2", "")], "hgnc_id string, pfam string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = domains.gene_domains(genes, rows, "pfam")
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert -1 < plan.index("Join LeftSemi") < plan.index("Aggregate")
        assert sorted(map(tuple, found.collect())) == [("g1", "d"), ("g2", "d")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_a_hub_gene_asks_once_for_each_term_of_its_partners(spark):
    edges = spark.createDataFrame([("BP", t, "root", "is_a") for t in "abcd"], "ontology string, term string, parent string, relation string")
    closure = onto.ancestor_closure(edges)
    terms = {0: "ab", 1: "d"} | {g: "c" for g in range(2, 300)}
    annotations = spark.createDataFrame([("BP", t, g, "IDA") for g, of_gene in terms.items() for t in of_gene], ANNOTATION)
    corpus = sim.Corpus(closure, onto.information_content(closure, annotations), onto.gene_term_sets(annotations))
    asked = [(0, g) for g in range(2, 300)] + [(g, 0) for g in range(2, 300)] + [(1, 2)]
    found = sim.needed_term_pairs(spark.createDataFrame(asked, "entrez_gene long, entrez_paralog long"), corpus)
    assert sorted((r.term_a, r.term_b) for r in found.collect()) == [("a", "c"), ("b", "c"), ("c", "a"), ("c", "b"), ("d", "c")]
    nodes, rows = [found._jdf.queryExecution().executedPlan().finalPhysicalPlan()], []
    while nodes:
        node = nodes.pop()
        if "Join" in node.nodeName():
            rows.append(node.metrics().apply("numOutputRows").value())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if "QueryStage" in node.nodeName():
            nodes.append(node.plan())
    assert max(rows) <= len(asked)  # a row per pair, not one per pair and term of the hub


def test_pairs_carry_the_terms_of_their_genes_as_numbers(spark):
    edges = spark.createDataFrame([("BP", "a", "root", "is_a"), ("BP", "b", "root", "is_a")], "ontology string, term string, parent string, relation string")
    terms = spark.createDataFrame([(1, "BP", "a"), (2, "BP", "a"), (2, "BP", "b"), (3, "BP", "b")], "entrez_id long, ontology string, term string")
    pairs = spark.createDataFrame([(1, 2), (2, 1), (1, 3)], "entrez_gene long, entrez_paralog long")
    found = duplicate_fate.term_retention(pairs, terms, onto.ancestor_closure(edges))
    assert sorted((r.term, r.n_either, r.n_both) for r in found.collect()) == [("a", 2, 1), ("b", 2, 0), ("root", 2, 2)]
    nodes = [found._jdf.queryExecution().optimizedPlan()]
    while nodes:
        node = nodes.pop()
        assert "array<string>" not in node.schema().simpleString()
        nodes += [node.children().apply(i) for i in range(node.children().size())]


def test_pairs_are_dealt_with_the_terms_of_a_gene_alone(spark):
    """What lies above the terms grows with the ontology, so no shuffle carries it."""
    edges = spark.createDataFrame([("BP", t, p, "is_a") for t, p in ("ba", "cb", "db")], "ontology string, term string, parent string, relation string")
    closure = onto.ancestor_closure(edges)
    annotations = spark.createDataFrame([("BP", t, g, "IDA") for g, t in {1: "c", 2: "d", 3: "a"}.items()], ANNOTATION)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        corpus = sim.Corpus(closure, onto.information_content(closure, annotations), onto.gene_term_sets(annotations))
        found = sim.pair_go_similarity(spark.createDataFrame([(1, 2), (2, 1), (3, 3), (None, 1)], "entrez_gene long, entrez_paralog long"), corpus)
        rows = {(r.entrez_gene, r.entrez_paralog): r.sim_bp for r in found.collect()}
        assert rows.keys() == {(1, 2), (2, 1), (3, 3), (None, 1)} and rows[1, 2] == rows[2, 1] > 0 and rows[3, 3] is rows[None, 1] is None
        nodes, dealt = [found._jdf.queryExecution().executedPlan().initialPlan()], []
        while nodes:
            node = nodes.pop()
            if node.nodeName() == "Exchange":
                dealt += [f for f in node.schema().simpleString()[7:-1].split(",") if "array<" in f]
            if node.nodeName() != "BroadcastExchange":  # the vocabulary
                nodes += [node.children().apply(i) for i in range(node.children().size())]
        assert dealt and set(dealt) == {"terms:array<int>"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)

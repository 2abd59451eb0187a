"""Laws the jobs must obey on real tables: monotone counts, complete registries, closure and score bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from genedup.plans import ontology, gene_pairs, similarity

COUNTS = [f"n_ge_{t}" for t in (0, 10, 20, 30, 40, 50)]


def test_profile_counts_fall_with_the_threshold(spark, sf_mid):
    for job in (gene_pairs.identity_profile_one_way, gene_pairs.identity_profile_two_way):
        df = job(spark, sf_mid)
        broken = df.where(F.exists(F.array(*[F.col(a) < F.col(b) for a, b in zip(COUNTS, COUNTS[1:])]),
                                   lambda x: x))
        assert broken.count() == 0


def test_two_way_never_exceeds_one_way(spark, sf_mid):
    key = ["hgnc_id", "hp_subtype_ordinal"]
    one = gene_pairs.identity_profile_one_way(spark, sf_mid).select(*key, *[F.col(c).alias("o_" + c) for c in COUNTS])
    two = gene_pairs.identity_profile_two_way(spark, sf_mid)
    joined = two.join(one, key, "left")
    bad = joined.where(F.exists(F.array(*[F.col(c) > F.coalesce(F.col("o_" + c), F.lit(0)) for c in COUNTS]),
                                lambda x: x))
    assert bad.count() == 0


def test_every_registry_gene_appears(spark, sf_mid):
    registry = spark.read.parquet(f"{sf_mid}/registry.parquet").select("hgnc_id")
    for job in (gene_pairs.identity_profile_one_way, gene_pairs.identity_profile_two_way,
                gene_pairs.paralog_count_per_gene, gene_pairs.paralog_families):
        ids = job(spark, sf_mid).select("hgnc_id").distinct()
        assert registry.join(ids, "hgnc_id", "left_anti").count() == 0


def test_families_hold_both_genes_of_each_edge(spark, sf_mid):
    fam = gene_pairs.paralog_families(spark, sf_mid)
    pairs = gene_pairs.coding_pairs(spark, sf_mid).where(
        (F.col("hp_perc_id") >= 40) & (F.col("hp_perc_id_r1") >= 40))
    a = fam.select(F.col("hgnc_id").alias("hgnc_gene_id"), F.col("family_id").alias("fa"))
    b = fam.select(F.col("hgnc_id").alias("hp_hgnc_gene_id"), F.col("family_id").alias("fb"))
    assert pairs.join(a, "hgnc_gene_id").join(b, "hp_hgnc_gene_id").where(F.col("fa") != F.col("fb")).count() == 0


def test_closure_is_reflexive_and_transitive(spark, sf_mid):
    c = ontology.ancestor_closure(spark, sf_mid).cache()
    terms = c.select("ontology", "term").distinct()
    assert terms.count() == c.where(F.col("distance") == 0).count()
    x, y = c.alias("x"), c.alias("y")
    composed = (x.join(y, (F.col("x.ontology") == F.col("y.ontology")) & (F.col("x.ancestor") == F.col("y.term")))
                .select(F.col("x.ontology").alias("ontology"), F.col("x.term").alias("term"),
                        F.col("y.ancestor").alias("ancestor")))
    assert composed.join(c, ["ontology", "term", "ancestor"], "left_anti").count() == 0


def test_ancestor_information_never_exceeds_descendant(spark, sf_mid):
    ic = ontology.information_content(spark, sf_mid)
    c = ontology.ancestor_closure(spark, sf_mid)
    child = ic.select("ontology", "term", F.col("ic").alias("ic_child"))
    anc = ic.select("ontology", F.col("term").alias("ancestor"), F.col("ic").alias("ic_anc"))
    bad = c.join(child, ["ontology", "term"]).join(anc, ["ontology", "ancestor"]).where(
        F.col("ic_anc") > F.col("ic_child") + 1e-12)
    assert bad.count() == 0
    assert ic.where((F.col("ic_norm") < 0) | (F.col("ic_norm") > 1)).count() == 0


def test_pair_scores_symmetric_and_bounded(spark, sf_mid):
    s = similarity.pair_go_similarity(spark, sf_mid).cache()
    cols = ["sim_bp", "sim_mf", "sim_cc"]
    for c in cols:
        assert s.where((F.col(c) < 0) | (F.col(c) > 1)).count() == 0
    rev = s.select(F.col("entrez_paralog").alias("entrez_gene"), F.col("entrez_gene").alias("entrez_paralog"),
                   *[F.col(c).alias("r_" + c) for c in cols])
    joined = s.join(rev, ["entrez_gene", "entrez_paralog"])
    assert joined.count() > 0
    for c in cols:
        assert joined.where(~F.col(c).eqNullSafe(F.col("r_" + c))).count() == 0


def test_corpus_reads_ic_and_term_sets_from_one_reduced_table(spark, sf_small):
    from genedup.operators import ontology as onto
    from genedup.plans import similarity
    from genedup.sources.tables import read_input
    from tests.compare import spark_rows
    closure = onto.ancestor_closure(read_input(spark, sf_small, "go_edges"))
    annotations = onto.load_branch_annotations(read_input(spark, sf_small, "go_annotations"))
    corpus = similarity.build_corpus(spark, sf_small)
    cols = ["ontology", "term", "ic", "ic_norm"]
    assert spark_rows(corpus.ic.select(*cols)) == spark_rows(onto.information_content(closure, annotations).select(*cols))
    direct = onto.gene_term_sets(annotations).join(onto.closure_terms(closure), ["ontology", "term"], "left_semi")
    assert spark_rows(corpus.graph_terms.select("entrez_id", "ontology", "term")) == \
        spark_rows(direct.select("entrez_id", "ontology", "term"))

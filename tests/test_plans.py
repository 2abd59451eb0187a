"""Physical plans: no Python in the row path, no Cartesian products, pruned and filtered scans."""

from __future__ import annotations

import pytest

from genedup.plans import ontology, gene_pairs, similarity


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [gene_pairs.coding_pairs, gene_pairs.identity_profile_two_way,
                                 gene_pairs.paralog_count_per_gene,
                                 ontology.information_content,
                                 similarity.pair_go_similarity])
def test_no_python_or_cartesian(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_profile_counts_in_one_aggregation(spark, sf_small):
    spark.catalog.clearCache()
    plan = gene_pairs.identity_profile_two_way(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    aggregates = [line for line in plan.splitlines() if "Aggregate [" in line]
    # The pair distinct and one counting pass that yields all six thresholds.
    assert len(aggregates) == 2
    assert sum("n_ge_0" in a and "n_ge_50" in a for a in aggregates) == 1


def test_pair_set_jobs_read_two_homolog_columns(spark, sf_small):
    plan = _plan(gene_pairs.entrez_pairs(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "homologs" in line][0]
    read_schema = scan.split("ReadSchema:")[1]
    assert "perc_id" not in read_schema and "subtype" not in read_schema


def test_pair_keys_equal_distinct_pair_columns(spark):
    import os

    from genedup.operators import pairs as pair_ops
    from genedup.sources.tables import read_input
    from tests.conftest import data_root
    odd = os.path.join(data_root(), "odd")
    registry, homologs = read_input(spark, odd, "registry"), read_input(spark, odd, "homologs")
    full = pair_ops.coding_pairs(registry, homologs).select("hgnc_gene_id", "hp_hgnc_gene_id").distinct()
    keys = pair_ops.coding_pair_keys(registry, homologs)
    assert sorted(map(tuple, keys.collect())) == sorted(map(tuple, full.collect()))
    repeats = pair_ops.coding_pairs(registry, homologs, drop_repeats=False)
    assert repeats.count() >= full.count()


def test_profiles_broadcast_only_under_measured_limit(spark, sf_small):
    from genedup.operators import similarity as sim
    from tests.compare import spark_rows
    pairs = similarity._entrez_pairs(spark, sf_small)
    corpus = similarity.build_corpus(spark, sf_small)
    corpus.profiles
    assert corpus.profile_bytes > 0
    small = sim.best_match_average(pairs, corpus)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = sim.best_match_average(pairs, corpus)
        plan = _plan(shuffled)
        assert "SortMergeJoin" in plan and "ShuffledHashJoin" not in plan
        assert spark_rows(shuffled) == spark_rows(small)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)

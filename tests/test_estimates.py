"""Approximate and sampled jobs against exact answers computed here by brute force."""

from __future__ import annotations

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from genedup.plans import gene_pairs, similarity


def test_quartiles_rank_within_one_percent(spark, sf_mid):
    values = defaultdict(list)
    for r in gene_pairs.coding_pairs(spark, sf_mid).where(F.col("hp_perc_id").isNotNull()).collect():
        values[r.hp_subtype_ordinal].append(r.hp_perc_id)
    got = {r.hp_subtype_ordinal: r for r in gene_pairs.identity_quantiles_by_age(spark, sf_mid).collect()}
    assert set(got) == set(values)
    for age, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[age].n_pairs == n
        for p, q in ((0.25, got[age].q25), (0.5, got[age].q50), (0.75, got[age].q75)):
            lo, hi = bisect.bisect_left(xs, q), bisect.bisect_right(xs, q)
            assert hi > lo, f"{q} is not a value of age {age}"
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_genes_within_five_percent(spark, sf_mid):
    pairs = gene_pairs.coding_pairs(spark, sf_mid)
    exact = {r.hp_subtype_ordinal: (r.n_rows, r.n_genes) for r in pairs.select(
        "hp_subtype_ordinal", F.explode(F.array("hgnc_gene_id", "hp_hgnc_gene_id")).alias("g"))
        .groupBy("hp_subtype_ordinal").agg((F.count(F.lit(1)) / 2).cast("long").alias("n_rows"),
                                           F.count_distinct("g").alias("n_genes")).collect()}
    got = {r.hp_subtype_ordinal: (r.n_rows, r.n_genes)
           for r in gene_pairs.approx_distinct_genes_by_age(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for age, (rows, genes) in exact.items():
        assert got[age][0] == rows
        assert abs(got[age][1] - genes) <= 0.05 * genes + 1


def test_sampled_similarity_close_to_exact(spark, sf_mid):
    exact = {r.hp_subtype_ordinal: (r.n_pairs, r.mean_score)
             for r in similarity.similarity_by_age(spark, sf_mid).where(F.col("ontology") == "BP").collect()}
    est = {r.hp_subtype_ordinal: (r.n_pairs, r.mean_score)
           for r in similarity.similarity_by_age_sampled(spark, sf_mid, seed=11).collect()}
    large = [a for a, (n, _) in exact.items() if n >= 2000]
    checked = large or [max(exact, key=lambda a: exact[a][0])]
    for age in checked:
        n, mean = exact[age]
        assert abs(est[age][0] - n) <= 0.1 * n
        assert abs(est[age][1] - mean) <= 0.02 + (0.0 if large else 0.03)

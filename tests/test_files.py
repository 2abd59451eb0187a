"""Gzip TSV exports: round trips, refused values, reruns, and the file-writing jobs."""

from __future__ import annotations

import glob
import gzip
import os
import tempfile

import pytest
from pyspark.sql import Row

from genedup.plans import gene_pairs, jobs
from genedup.schemas import PAIRS
from genedup.sources.tsv import read_tsv, write_tsv_gzip
from tests.compare import assert_same, spark_rows
from tests.tables import write_tables


def _lines(folder: str) -> list[str]:
    """The header once, then the data lines of every part file (each part repeats the header)."""
    out: list[str] = []
    for part in sorted(glob.glob(f"{folder}/part-*")):
        with gzip.open(part, "rt") as f:
            lines = f.read().splitlines()
        if lines:
            out.extend(lines if not out else lines[1:])
    return out


def test_pairs_round_trip_keeps_nulls_and_numbers(spark, sf_small):
    assert_same(spark_rows(jobs.pairs_tsv_roundtrip(spark, sf_small)),
                spark_rows(gene_pairs.coding_pairs(spark, sf_small)), "pairs")


def test_profile_round_trip(spark, sf_small):
    assert_same(spark_rows(jobs.profile_tsv_roundtrip(spark, sf_small)),
                spark_rows(gene_pairs.identity_profile_two_way(spark, sf_small)), "profile")


def test_awkward_values(spark):
    path = tempfile.mkdtemp(prefix="genedup-tsv-") + "/t.tsv.gz"
    rows = [Row(hgnc_gene_id="HGNC:1", hp_hgnc_gene_id="HGNC:2", hp_subtype='quote " inside',
                hp_subtype_ordinal=" lead", hp_orthology_type="trail ", hp_perc_id=100.0, hp_perc_id_r1=None,
                hp_paralogy_confidence=None)]
    df = spark.createDataFrame(rows, PAIRS)
    write_tsv_gzip(df, path)
    lines = _lines(path)
    assert lines[0].split("\t") == list(PAIRS.fieldNames())
    assert lines[1].split("\t")[-2:] == ["NA", "NA"]
    assert_same(spark_rows(read_tsv(spark, path, PAIRS)), spark_rows(df), "awkward")


@pytest.mark.parametrize("bad", ["a\tb", "a\nb", "a\rb"])
def test_tabs_and_line_breaks_are_refused(spark, bad):
    path = tempfile.mkdtemp(prefix="genedup-tsv-") + "/t.tsv.gz"
    df = spark.createDataFrame([Row(a="ok", b=bad)])
    with pytest.raises(Exception, match="tab or line break"):
        write_tsv_gzip(df, path)


def test_paralog_outputs_written_and_replaced(spark, sf_small):
    out = tempfile.mkdtemp(prefix="genedup-out-")
    first = spark_rows(jobs.build_paralog_outputs(spark, sf_small, out))
    second = spark_rows(jobs.build_paralog_outputs(spark, sf_small, out))
    assert first == second == spark_rows(gene_pairs.coding_pairs(spark, sf_small))
    header = _lines(f"{out}/{jobs.TWO_WAY_FILE}")[0].split("\t")
    assert header[4:] == [f"bidir.%identical.aa>{t}" for t in (0, 10, 20, 30, 40, 50)]
    header = _lines(f"{out}/{jobs.ONE_WAY_FILE}")[0].split("\t")
    assert header[4] == "unidir.%identical.aa>0"
    profile_lines = _lines(f"{out}/{jobs.TWO_WAY_FILE}")
    assert len(profile_lines) - 1 == gene_pairs.identity_profile_two_way(spark, sf_small).count()


def test_similarity_output_reads_saved_pairs(spark, sf_small):
    from genedup.plans import similarity
    out = tempfile.mkdtemp(prefix="genedup-out-")
    got = spark_rows(jobs.build_similarity_output(spark, sf_small, out))
    assert_same(got, spark_rows(similarity.pair_go_similarity(spark, sf_small)), "similarity")
    again = jobs.build_similarity_output(spark, sf_small, out)
    assert_same(spark_rows(again), got, "rerun")


def test_empty_text_survives_the_round_trip(spark, workdir):
    rows = [("a", "", 1), ("b", None, None), ("", "x y ", 3)]
    schema = "name string, note string, n long"
    write_tsv_gzip(spark.createDataFrame(rows, schema), f"{workdir}/t.tsv.gz")
    back = read_tsv(spark, f"{workdir}/t.tsv.gz", spark.createDataFrame([], schema).schema)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_similarity_job_notices_new_homologs(spark, workdir):
    """Made-up genes: after the homologs change, a rerun in the same folder scores the new pairs."""
    def gene(n):
        return {"hgnc_id": f"HGNC:{n}", "symbol": f"G{n}", "ensembl_gene_id": f"ENSG{n:011d}", "entrez_id": n}

    def edge(a, b):
        return {"ensembl_gene_id": f"ENSG{a:011d}", "hsapiens_paralog_ensembl_gene": f"ENSG{b:011d}",
                "hsapiens_paralog_subtype": "Vertebrata", "hsapiens_paralog_perc_id": 50.0, "hsapiens_paralog_perc_id_r1": 50.0}

    folder = write_tables(spark, {"registry": [gene(n) for n in (1, 2, 3)], "homologs": [edge(1, 2)]})
    assert jobs.build_similarity_output(spark, folder, workdir).count() == 1
    newer = write_tables(spark, {"homologs": [edge(1, 3), edge(3, 1)]})
    changed = spark.read.parquet(f"{newer}/homologs.parquet")
    changed.write.mode("overwrite").parquet(f"{folder}/homologs.parquet")
    assert jobs.build_similarity_output(spark, folder, workdir).count() == 2


def test_kept_tables_notice_files_at_any_depth_and_changed_code(spark, workdir, monkeypatch):
    """Made-up annotations in folders by year and month."""
    from genedup.plans import similarity
    from genedup.sources import kept

    row = {"entrez_id": 1, "term": "GO:1", "evidence": "IDA", "ontology": "BP"}
    folder = write_tables(spark, {"go_edges": [{"ontology": "BP", "term": t, "parent": "GO:0", "relation": "is_a"} for t in ("GO:1", "GO:2")]})
    path = f"{workdir}/go_annotations.parquet"
    os.symlink(f"{folder}/go_edges.parquet", f"{workdir}/go_edges.parquet")

    def add(month, **changes):
        new = spark.read.parquet(f"{write_tables(spark, {'go_annotations': [row | changes]})}/go_annotations.parquet")
        new.write.parquet(f"{path}/year=2001/month={month}")

    def content():
        return {r.term: round(r.ic, 6) for r in similarity.build_corpus(spark, workdir).ic.collect() if r.ic}

    add(1)
    assert content() == {}
    add(2, term="GO:2")
    assert content() == {"GO:1": 0.693147, "GO:2": 0.693147}
    before = kept.input_version(spark, workdir, "go_edges")
    monkeypatch.setattr(kept, "code_version", lambda: "changed")
    assert kept.input_version(spark, workdir, "go_edges") != before

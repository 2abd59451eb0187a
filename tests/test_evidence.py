"""Hand-worked cases of the jobs that bring evidence on pairs and genes together. All rows are made up."""

from __future__ import annotations

import shutil
import tempfile

import pytest

from genedup.plans import evidence, gene_pairs, similarity
from tests.tables import write_tables
from tests.test_golden import _h


def _gene(i: int, **other) -> dict:
    return {"hgnc_id": f"HGNC:{i}", "symbol": f"G{i}", "ensembl_gene_id": f"ENSG{i}", "entrez_id": 100 + i} | other


@pytest.fixture(scope="module")
def folder(spark):
    registry = [_gene(1), _gene(2), _gene(3), _gene(4, entrez_id=None), _gene(5, ensembl_gene_id=" ", symbol=" Lost ")]
    homologs = [_h("ENSG1", "ENSG2", "Vertebrata", 80.0, 60.0), _h("ENSG2", "ENSG1", "Vertebrata", 60.0, 80.0),
                _h("ENSG1", "ENSG2", "Vertebrata", 80.0, 60.0),          # repeated row
                _h("ENSG1", "ENSG3", "Bilateria", 60.0, 90.0),           # ties with gene 2; the smaller id wins
                _h("ENSG3", "ENSG1", "Bilateria", 90.0, 60.0),
                _h("ENSG3", "ENSG4", None, None, 99.0),                  # an unknown identity is never the closest
                _h("ENSG9", "ENSG1", "Bilateria", 10.0, 10.0) | {"external_gene_name": "LOST"}]
    previous = [homologs[0], homologs[1] | {"hsapiens_paralog_perc_id": 61.0}, homologs[3] | {"hsapiens_paralog_subtype": "Chordata"},
                _h("ENSG2", "ENSG3", "Bilateria", 20.0, 20.0), homologs[5]]
    edges = [{"ontology": "BP", "term": t, "parent": "R", "relation": "is_a"} for t in ("A", "B")]
    annotations = [{"entrez_id": g, "term": t, "evidence": e, "ontology": "BP"}
                   for g, t, e in ((101, "A", "IEA"), (102, "A", "IDA"), (102, "A", "IMP"), (103, "A", "IDA"), (103, "B", "IDA"))]
    domains = [{"hgnc_id": f"HGNC:{i}", "ensembl_transcript_id": "T", "interpro": "I", "pfam": p} for i, p in ((1, "P"), (2, "P"), (2, "Q"))]
    return write_tables(spark, {"registry": registry, "homologs": homologs, "homologs_previous": previous, "go_edges": edges,
                                "go_annotations": annotations, "domains": domains})


def _rows(df) -> set:
    return set(map(tuple, df.collect()))


def test_closest_partner_breaks_ties_by_id(spark, folder):
    assert _rows(evidence.closest_paralog(spark, folder)) == {
        ("HGNC:1", "HGNC:2", 60.0, True), ("HGNC:2", "HGNC:1", 60.0, True), ("HGNC:3", "HGNC:1", 60.0, False)}


def test_changes_between_releases(spark, folder):
    assert _rows(evidence.release_changes(spark, folder)) == {
        ("HGNC:2", "HGNC:1", "changed", False, True), ("HGNC:1", "HGNC:3", "changed", True, False),
        ("HGNC:3", "HGNC:1", "added", None, None), ("HGNC:2", "HGNC:3", "removed", None, None)}


def test_lost_genes_are_found_by_name(spark, folder):
    assert _rows(evidence.recover_unmapped_genes(spark, folder)) == {("ENSG9", "HGNC:5", " Lost ", 1, 0, True)}


def test_terms_are_proposed_from_close_genes(spark, folder):
    assert _rows(evidence.propose_gene_terms(spark, folder)) == {(101, "BP", "A", 2, 2, 1.0), (101, "BP", "B", 1, 2, 0.5)}


def test_share_of_scorable_pairs(spark, folder):
    got = _rows(evidence.branch_scorable_share(spark, folder))
    assert len(got) == 9 and {r for r in got if r[1] == "BP"} == {
        ("4", "BP", 2, 0, 0.0), ("2", "BP", 2, 0, 0.0), (None, "BP", 1, 0, 0.0)}


def test_summary_tables_keep_every_gene_and_pair_row(spark, folder):
    genes = {r.hgnc_id: r for r in evidence.gene_summary_table(spark, folder).collect()}
    assert len(genes) == 5 and genes["HGNC:5"].paralog_count == 0 and genes["HGNC:5"].closest_id is None
    assert (genes["HGNC:2"].n_pfam, genes["HGNC:2"].n_interpro, genes["HGNC:2"].n_terms, genes["HGNC:3"].n_terms) == (2, 1, 1, 2)
    table = evidence.pair_evidence_table(spark, folder).collect()
    assert len(table) == gene_pairs.coding_pairs(spark, folder).count()
    first = next(r for r in table if (r.symbol, r.hp_symbol) == ("G1", "G2"))
    assert (first.shared_interpro, first.shared_pfam, first.pfam_jaccard) == (1, 1, 0.5)


def test_text_registry_gives_the_same_pairs(spark, folder):
    table = spark.read.parquet(f"{folder}/registry.parquet").toPandas()
    other = tempfile.mkdtemp(prefix="genedup-tables-")
    shutil.copytree(f"{folder}/homologs.parquet", f"{other}/homologs.parquet")
    table["entrez_id"] = table["entrez_id"].astype("Int64")
    table[["entrez_id", "symbol", "ensembl_gene_id", "hgnc_id"]].to_csv(f"{other}/registry.tsv.gz", sep="\t", index=False)
    for job in (gene_pairs.coding_pairs, gene_pairs.entrez_pairs, gene_pairs.identity_profile_two_way):
        assert sorted(map(str, job(spark, other).collect())) == sorted(map(str, job(spark, folder).collect()))
    table[["symbol", "ensembl_gene_id", "hgnc_id"]].to_csv(f"{other}/registry.tsv.gz", sep="\t", index=False)
    with pytest.raises(ValueError, match="entrez_id"):
        gene_pairs.coding_pairs(spark, other)


def test_corpus_is_reused_until_its_inputs_change(spark, folder):
    other = shutil.copytree(folder, tempfile.mkdtemp(prefix="genedup-tables-") + "/data")
    first, again = (similarity.build_corpus(spark, other).profiles for _ in range(2))
    assert first.inputFiles() == again.inputFiles()
    more = spark.createDataFrame([(101, "B", "IDA", "BP")], "entrez_id long, term string, evidence string, ontology string")
    table = spark.read.parquet(f"{folder}/go_annotations.parquet").unionByName(more, allowMissingColumns=True)
    table.write.mode("overwrite").parquet(f"{other}/go_annotations.parquet")
    changed = similarity.build_corpus(spark, other).profiles
    assert changed.inputFiles() != first.inputFiles() and changed.count() == first.count() + 1

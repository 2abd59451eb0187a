"""Small cases worked out by hand for graph jobs, input checks and counts. All rows are made up."""

from __future__ import annotations

import datetime
import math

import pytest

from genedup.operators.enrichment import chance_of_at_least, term_enrichment
from genedup.plans import gene_pairs, jobs, ontology, quality, similarity
from tests.tables import write_tables
from tests.test_golden import _h, similarity_tables  # the fixture is used by name


def _rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


def _genes(*numbers: int) -> list[dict]:
    return [{"hgnc_id": f"HGNC:{i}", "symbol": f"G{i}", "ensembl_gene_id": f"ENSG{i}", "entrez_id": 100 + i} for i in numbers]


def test_families_follow_pairs_at_the_threshold_in_code_point_order(spark):
    homologs = [_h("ENSG2", "ENSG10", "Vertebrata", 40.0, 40.0), _h("ENSG10", "ENSG3", "Vertebrata", 90.0, 41.0),
                _h("ENSG3", "ENSG4", "Vertebrata", 90.0, 39.9),      # one direction is too low
                _h("ENSG4", "ENSG5", "Vertebrata", 90.0, None),      # an unknown identity never passes
                _h("ENSG5", "ENSG5", "Vertebrata", 99.0, 99.0)]
    folder = write_tables(spark, {"registry": _genes(2, 3, 4, 5, 10), "homologs": homologs})
    assert _rows(gene_pairs.paralog_families(spark, folder)) == [
        ("HGNC:10", "HGNC:10", 3), ("HGNC:2", "HGNC:10", 3), ("HGNC:3", "HGNC:10", 3), ("HGNC:4", "HGNC:4", 1), ("HGNC:5", "HGNC:5", 1)]


def test_edges_without_a_mirror(spark):
    homologs = [_h("A", "B", "V", 10.0, 20.0), _h("B", "A", "V", 20.0, 10.0),
                _h("A", "C", "V", 10.0, 20.0),                                       # never reversed
                _h("B", "C", "V", None, float("nan")), _h("C", "B", "V", None, None),  # unknown identities are equal
                _h("D", "E", "V", 1.0, 2.0), _h("E", "D", "W", 2.0, 1.0),            # ages differ
                _h("F", "G", "V", 1.0, 2.0), _h("F", "G", "V", 3.0, 4.0), _h("G", "F", "V", 2.0, 1.0),
                _h("H", "", "V", 1.0, 1.0), _h("H", "H", "V", 100.0, 100.0)]
    folder = write_tables(spark, {"homologs": homologs})
    assert _rows(quality.missing_reverse_edges(spark, folder)) == [
        ("A", "C", "no_reverse"), ("D", "E", "mismatch"), ("E", "D", "mismatch"), ("F", "G", "mismatch")]


def test_registry_problems(spark):
    one, two, three, four = _genes(1, 2, 3, 4)
    registry = [one, two | {"ensembl_gene_id": "ENSG1"}, three | {"ensembl_gene_id": "", "entrez_id": None},
                four | {"hgnc_id": "HGNC:4\n"}, *_genes(5)]
    assert _rows(quality.registry_validate(spark, write_tables(spark, {"registry": registry}))) == sorted([
        ("HGNC:1", "shared_ensembl", "ENSG1"), ("HGNC:2", "shared_ensembl", "ENSG1"), ("HGNC:3", "missing_ensembl", None),
        ("HGNC:3", "missing_entrez", None), ("HGNC:4\n", "bad_id", None)], key=repr)


def test_genes_count_once_for_every_ancestor(spark, similarity_tables):
    assert _rows(ontology.term_gene_counts(spark, similarity_tables)) == [
        ("BP", "A", 3, 3), ("BP", "B", 4, 2), ("BP", "C", 3, 3), ("BP", "D", 2, 1), ("BP", "E", 2, 1), ("BP", "R", 4, 3)]


def test_common_ancestor_ties_go_to_the_smallest_term(spark, similarity_tables):
    got = {(r.term_a, r.term_b): r.mica for r in similarity.most_informative_common_ancestor(spark, similarity_tables).collect()}
    # D lies under both A and B, which are equally informative; C and E share the root alone, which tells nothing.
    assert got[("C", "C")] == "C" and got[("C", "D")] == "A" and ("C", "E") not in got


def test_new_genes_count_in_their_first_year(spark):
    def row(gene, year, branch, month=6):
        return {"entrez_id": gene, "term": "T", "ontology": branch, "annotated_at": year and datetime.datetime(year, month, 1, tzinfo=datetime.UTC)}

    rows = [row(1, 2001, "BP"), row(1, 2001, "BP"), row(1, 2002, "BP"), row(2, 2002, "BP", 1), row(None, 2002, "BP"), row(1, 2002, None),
            row(3, None, "BP"), row(1, 2003, "BP")]
    assert _rows(ontology.annotations_by_year(spark, write_tables(spark, {"go_annotations": rows}))) == [
        (2001, "BP", 2, 1), (2002, "BP", 3, 1), (2002, None, 1, 1), (2003, "BP", 1, 0)]


def test_homologs_with_impossible_identities_are_set_aside(spark, workdir):
    rows = [_h("A", "B", "", 10.0, float("nan")), _h("A", "B", None, 10.0, None), _h("A", "C", "V", 100.1, 5.0), _h("A", "D", "V", 5.0, -1.0)]
    clean = jobs.homologs_clean(spark, write_tables(spark, {"homologs": rows}), workdir).collect()
    assert [(r.hp_ensembl_gene, r.hp_subtype, r.hp_perc_id, r.hp_perc_id_r1) for r in clean] == [("B", None, 10.0, None)]
    assert {r.hp_ensembl_gene for r in spark.read.parquet(f"{workdir}/quarantine").collect()} == {"C", "D"}


@pytest.mark.parametrize("drawn, marked, total", [(1, 1, 1), (5, 0, 9), (4, 6, 10), (8, 7, 10), (30, 40, 100)])
def test_chances_equal_counted_draws(drawn, marked, total):
    for found in range(min(drawn, marked) + 1):
        ways = sum(math.comb(marked, i) * math.comb(total - marked, drawn - i) for i in range(found, drawn + 1))
        assert math.isclose(chance_of_at_least(found, drawn, marked, total), ways / math.comb(total, drawn), rel_tol=1e-9)


def test_terms_of_close_genes_stand_out(spark):
    edges = [{"ontology": "BP", "term": t, "parent": "R", "relation": "is_a"} for t in ("A", "B")]
    annotations = [{"entrez_id": g, "term": t, "ontology": "BP"} for g, t in ((1, "A"), (1, "A"), (2, "A"), (3, "B"), (4, "B"), (9, "A"))]
    folder = write_tables(spark, {"go_edges": edges, "go_annotations": annotations})
    genes = spark.createDataFrame([(1, True), (2, True), (3, False), (4, False), (5, True)], "entrez_id long, close boolean")
    got = term_enrichment(genes, ontology.ancestor_closure(spark, folder), ontology.load_branch_annotations(spark, folder))
    assert [(*r[:5], round(r[5], 9), round(r[6], 9)) for r in _rows(got)] == [
        ("BP", "A", 2, 2, 1.0, round(1 / 6, 9), 0.5), ("BP", "B", 2, 0, 1.0, 1.0, 1.0), ("BP", "R", 4, 2, 2.0, 1.0, 1.0)]

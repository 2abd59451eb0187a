"""Hand-checked cases: a few genes, edges and annotations with every edge case spelled out."""

from __future__ import annotations

import math

import pytest

from genedup.plans import ontology, gene_pairs, similarity
from tests.tables import write_tables

HP = "hsapiens_paralog_"


def _h(src, par, subtype, fwd, rev):
    return {"ensembl_gene_id": src, "external_gene_name": "x", f"{HP}ensembl_gene": par,
            f"{HP}associated_gene_name": "y", f"{HP}chromosome": "1", f"{HP}subtype": subtype,
            f"{HP}orthology_type": "within_species_paralog", f"{HP}perc_id": fwd, f"{HP}perc_id_r1": rev,
            f"{HP}paralogy_confidence": 1}


@pytest.fixture(scope="module")
def pair_tables(spark):
    registry = [{"hgnc_id": f"HGNC:{i}", "symbol": s, "ensembl_gene_id": f"ENSG{i}", "entrez_id": 100 + i}
                for i, s in ((1, "AAA"), (2, "BBB"), (3, "CCC"), (4, "DDD"), (5, "EEE"))]
    registry.append({"hgnc_id": "HGNC:6", "symbol": "FFF", "ensembl_gene_id": None, "entrez_id": None})
    homologs = [
        _h("ENSG1", "ENSG2", "Vertebrata", 50.0, 30.0),       # exactly on thresholds
        _h("ENSG2", "ENSG1", "Vertebrata", 30.0, 50.0),
        _h("ENSG1", "ENSG3", "Vertebrata", 9.9, 60.0),        # just under a threshold
        _h("ENSG3", "ENSG1", "Vertebrata", 60.0, 9.9),
        _h("ENSG1", "ENSG9", "Bilateria", 80.0, 80.0),        # paralog outside the registry
        _h("ENSG9", "ENSG1", "Bilateria", 80.0, 80.0),        # source outside the registry
        _h("ENSG2", "ENSG4", "Homo sapiens", 95.0, None),     # recoded clade, missing reverse identity
        _h("ENSG4", "ENSG2", "Homo sapiens", None, 95.0),     # a group that has no pair at threshold 0
        _h("ENSG3", "ENSG4", "Gnathostomata", 20.0, 10.0),    # clade outside the age scale
        _h("ENSG5", "", "", None, None),                      # no paralog
        _h("ENSG3", "ENSG4", "Gnathostomata", 20.0, 10.0),    # exact repeat: counts once
        _h("ENSG5", None, None, float("nan"), None),          # null paralog key never matches
    ]
    return write_tables(spark, {"registry": registry, "homologs": homologs})


def _profile(df):
    return {(r.hgnc_id, r.ensembl_gene_id, r.hp_subtype_ordinal): tuple(r[f"n_ge_{t}"] for t in (0, 10, 20, 30, 40, 50))
            for r in df.collect()}


def test_one_way_profile(spark, pair_tables):
    got = _profile(gene_pairs.identity_profile_one_way(spark, pair_tables))
    assert got == {
        ("HGNC:1", "ENSG1", "4"): (2, 1, 1, 1, 1, 1),
        ("HGNC:2", "ENSG2", "4"): (1, 1, 1, 1, 0, 0),
        ("HGNC:2", "ENSG2", "21"): (1, 1, 1, 1, 1, 1),
        ("HGNC:3", "ENSG3", "4"): (1, 1, 1, 1, 1, 1),
        ("HGNC:3", "ENSG3", "Gnathostomata"): (1, 1, 1, 0, 0, 0),
        ("HGNC:4", "ENSG4", "0"): (0, 0, 0, 0, 0, 0),
        ("HGNC:5", "ENSG5", "0"): (0, 0, 0, 0, 0, 0),
        ("HGNC:6", "0", "0"): (0, 0, 0, 0, 0, 0),
    }


def test_two_way_profile(spark, pair_tables):
    got = _profile(gene_pairs.identity_profile_two_way(spark, pair_tables))
    assert got == {
        ("HGNC:1", "ENSG1", "4"): (2, 1, 1, 1, 0, 0),
        ("HGNC:2", "ENSG2", "4"): (1, 1, 1, 1, 0, 0),
        ("HGNC:3", "ENSG3", "4"): (1, 0, 0, 0, 0, 0),
        ("HGNC:3", "ENSG3", "Gnathostomata"): (1, 1, 0, 0, 0, 0),
        ("HGNC:4", "ENSG4", "0"): (0, 0, 0, 0, 0, 0),
        ("HGNC:5", "ENSG5", "0"): (0, 0, 0, 0, 0, 0),
        ("HGNC:6", "0", "0"): (0, 0, 0, 0, 0, 0),
    }


def test_coding_pairs_keep_seven_edges(spark, pair_tables):
    rows = gene_pairs.coding_pairs(spark, pair_tables).collect()
    assert len(rows) == 7
    ages = sorted({(r.hp_subtype, r.hp_subtype_ordinal) for r in rows})
    assert ages == [("Gnathostomata", "Gnathostomata"), ("Homo.sapiens", "21"), ("Vertebrata", "4")]


def test_entrez_pairs(spark, pair_tables):
    got = {tuple(r) for r in gene_pairs.entrez_pairs(spark, pair_tables).collect()}
    assert got == {(101, 102), (102, 101), (101, 103), (103, 101), (102, 104), (104, 102), (103, 104)}


@pytest.fixture(scope="module")
def similarity_tables(spark):
    registry = [{"hgnc_id": f"HGNC:{i}", "symbol": "S", "ensembl_gene_id": f"ENSG{i}", "entrez_id": 100 + i}
                for i in (1, 2, 3, 4)]
    homologs = [_h("ENSG1", "ENSG2", "Vertebrata", 50.0, 50.0), _h("ENSG2", "ENSG1", "Vertebrata", 50.0, 50.0),
                _h("ENSG1", "ENSG3", "Vertebrata", 50.0, 50.0), _h("ENSG3", "ENSG1", "Vertebrata", 50.0, 50.0),
                _h("ENSG2", "ENSG4", "Vertebrata", 50.0, 50.0), _h("ENSG4", "ENSG2", "Vertebrata", 50.0, 50.0),
                _h("ENSG3", "ENSG4", "Vertebrata", 50.0, 50.0)]
    edges = [{"ontology": "BP", "term": t, "parent": p, "relation": "is_a"}
             for t, p in (("A", "R"), ("B", "R"), ("C", "A"), ("D", "A"), ("D", "B"), ("E", "B"))]
    annotations = [{"entrez_id": g, "term": t, "evidence": e, "ontology": "BP", "assigned_by": "X"}
                   for g, t, e in ((101, "C", "IDA"), (101, "E", "IMP"), (102, "C", "IDA"), (102, "D", "IEA"),
                                   (103, "C", "IDA"), (103, "D", "IMP"), (103, "B", "TAS"), (104, "E", "IEA"))]
    return write_tables(spark, {"registry": registry, "homologs": homologs, "go_edges": edges,
                                "go_annotations": annotations})


def test_closure_counts_each_ancestor_once(spark, similarity_tables):
    rows = ontology.ancestor_closure(spark, similarity_tables).collect()
    assert len(rows) == 15
    d = {(r.term, r.ancestor): r.distance for r in rows}
    assert d[("D", "R")] == 2 and d[("C", "R")] == 2 and d[("R", "R")] == 0


def test_information_content(spark, similarity_tables):
    got = {r.term: (r.n, r.ic, r.ic_norm) for r in ontology.information_content(spark, similarity_tables).collect()}
    expected = {"R": (8, 0.0, 0.0), "A": (5, 0.470004, 0.339036), "B": (5, 0.470004, 0.339036),
                "C": (3, 0.980829, 0.707519), "D": (2, 1.386294, 1.0), "E": (2, 1.386294, 1.0)}
    assert set(got) == set(expected)
    for term, (n, ic, norm) in expected.items():
        assert got[term][0] == n
        assert math.isclose(got[term][1], ic, abs_tol=1e-6) and math.isclose(got[term][2], norm, abs_tol=1e-6)


def test_term_similarity(spark, similarity_tables):
    got = {(r.term_a, r.term_b): r.sim for r in similarity.resnik_term_similarity(spark, similarity_tables).collect()}
    assert math.isclose(got[("C", "C")], 0.707519, abs_tol=1e-6)
    assert math.isclose(got[("C", "E")], 0.0, abs_tol=1e-12)
    assert math.isclose(got[("C", "D")], 0.339036, abs_tol=1e-6)


def test_pair_similarity(spark, similarity_tables):
    got = {(r.entrez_gene, r.entrez_paralog): (r.sim_bp, r.sim_mf, r.sim_cc)
           for r in similarity.pair_go_similarity(spark, similarity_tables).collect()}
    assert set(got) == {(101, 102), (102, 101), (101, 103), (103, 101), (102, 104), (104, 102), (103, 104)}
    for pair in ((101, 102), (102, 101)):
        assert math.isclose(got[pair][0], 0.471679, abs_tol=1e-6)
    for pair in ((101, 103), (103, 101)):
        assert math.isclose(got[pair][0], 0.486429, abs_tol=1e-6)
    for pair in ((102, 104), (104, 102), (103, 104)):
        assert got[pair][0] is None      # gene 104 has only electronic evidence
    assert all(v[1] is None and v[2] is None for v in got.values())


def test_branch_with_two_roots_and_a_cycle(spark):
    edges = [{"ontology": "MF", "term": t, "parent": p, "relation": "is_a"}
             for t, p in (("A", "R1"), ("B", "R2"), ("C", "A"), ("X", "Y"), ("Y", "X"), ("Z", "X"))]
    annotations = [{"entrez_id": g, "term": t, "evidence": "IDA", "ontology": "MF", "assigned_by": "X"}
                   for g, t in ((101, "C"), (102, "B"), (103, "A"), (103, "C"))]
    registry = [{"hgnc_id": f"HGNC:{i}", "symbol": "S", "ensembl_gene_id": f"ENSG{i}", "entrez_id": 100 + i}
                for i in (1, 2, 3)]
    homologs = [_h("ENSG1", "ENSG2", "Vertebrata", 50.0, 50.0), _h("ENSG1", "ENSG3", "Vertebrata", 50.0, 50.0)]
    folder = write_tables(spark, {"registry": registry, "homologs": homologs, "go_edges": edges,
                                  "go_annotations": annotations})
    depth = {r.term: (r.min_depth, r.max_depth) for r in ontology.go_term_depth(spark, folder).collect()}
    assert depth["C"] == (2, 2) and depth["R1"] == (0, 0)
    assert depth["X"] == (None, None) and depth["Z"] == (None, None)   # reach a cycle and no root
    sims = {(r.entrez_gene, r.entrez_paralog): r.sim_mf for r in similarity.pair_go_similarity(spark, folder).collect()}
    assert sims[(101, 102)] == 0.0          # no shared ancestor across the two roots
    assert 0.0 < sims[(101, 103)] <= 1.0
    issues = {(r.issue, r.term) for r in ontology.ontology_integrity_check(spark, folder).collect()}
    assert ("on_cycle", "X") in issues and ("on_cycle", "Y") in issues and ("on_cycle", "Z") not in issues

"""The tree of duplications, against joining groups of genes one link after the other."""

from __future__ import annotations

import os

import pytest

from genedup.plans import gene_pairs
from tests.conftest import data_root
from tests.tables import write_tables
from tests.test_golden import _h


def plain_history(links: set) -> set:
    group, unions, parts = {}, [], {}
    for age in range(21, 0, -1):
        before = {g: group[g][0] for g in group}
        for a, b, at in links:
            if at == age:
                one, two = group.setdefault(a, [a]), group.setdefault(b, [b])
                if one is not two:
                    joined = sorted(one + two)
                    group.update(dict.fromkeys(joined, joined))
        for genes in {g[0]: g for g in group.values()}.values():
            branches = {before.get(g, g) for g in genes}
            if len(branches) > 1:
                unions.append((age, genes[0], len(genes), len(branches)))
                parts[age, genes[0]] = set(genes)
    rows = set()
    for age, node, n, k in unions:
        older = [u for u in parts if u[0] < age and node in parts[u]]
        rows.add((age, node, n, k, *(max(older) if older else (None, None))))
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_tables_give_the_plain_tree(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    links = {(r[0], r[1], int(r[3])) for r in gene_pairs.coding_pairs(spark, data_dir).collect()
             if r[0] is not None and r[0] != r[1] and r[3] in map(str, range(1, 22))}
    got = [tuple(r) for r in gene_pairs.duplication_history(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_history(links) and got


def test_branches_of_different_ages(spark):
    registry = [{"hgnc_id": f"G{i}", "symbol": f"S{i}", "ensembl_gene_id": f"E{i}"} for i in range(1, 8)]
    homologs = [_h("E3", "E4", "Homo sapiens", 1.0, 1.0), _h("E1", "E2", "Primates", None, None), _h("E2", "E3", "Chordata", 1.0, 1.0),
                _h("E1", "E4", "Bilateria", 1.0, 1.0), _h("E5", "E1", "Bilateria", 1.0, 1.0), _h("E6", "E1", "Elsewhere", 1.0, 1.0),
                _h("E7", "E7", "Bilateria", 1.0, 1.0), _h("E1", "E2", "Bilateria", 1.0, 1.0)]
    got = gene_pairs.duplication_history(spark, write_tables(spark, {"registry": registry, "homologs": homologs * 2}))
    assert set(map(tuple, got.collect())) == {
        (21, "G3", 2, 2, 3, "G1"), (14, "G1", 2, 2, 3, "G1"), (3, "G1", 4, 2, 2, "G1"), (2, "G1", 5, 2, None, None)}


def test_no_pairs(spark):
    assert gene_pairs.duplication_history(spark, write_tables(spark, {})).collect() == []

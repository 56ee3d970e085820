"""Known answers on the 26-node sample tree."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from canopy.operators import measures, paths as P
from canopy.operators.levels import flatten_levels
from canopy.plans.controlling import anchored_paths, cost_center_paths

import sample_tree


@pytest.fixture(scope="module")
def tree(spark):
    rows = sample_tree.nodes(spark)
    return rows, cost_center_paths(rows), sample_tree.facts(spark)


def test_paths_and_depths(tree):
    _, paths, _ = tree
    got = {r["id"]: list(r["hierarchy"]) for r in paths.collect()}
    assert len(got) == 26
    assert got["S02200"] == ["S01000", "S02000", "S02200"]
    assert got["4220"] == ["S01000", "S04000", "S04100", "4220"]
    assert P.max_depth(paths).first()["max_depth"] == 4
    per_depth = {r["depth"]: r["paths"] for r in P.depth_counts(paths).collect()}
    assert per_depth == {1: 1, 2: 4, 3: 10, 4: 11}


def test_subtrees(tree):
    rows, paths, _ = tree
    assert P.subtree(paths, "S02000").count() == 9
    assert P.subtree(paths, "S02000", include_self=False).count() == 8
    assert anchored_paths(rows, "S02000").count() == 9


def test_lookup_and_ancestors(tree):
    _, paths, _ = tree
    assert paths.where(F.col("name") == "Management").count() == 2
    named = paths.where(F.col("name") == "Electricity")
    elems = P.path_elements(named, ["id", "name"]).orderBy("pos").collect()
    assert [r["value"] for r in elems] == ["S01000", "S02000", "S02200", "2210"]
    assert [r["pos"] for r in elems] == [0, 1, 2, 3]
    assert P.ancestor_pairs(paths, id_col="id").count() == 83


def test_totals(tree):
    _, paths, facts = tree
    assert measures.facts_under(facts, paths, "S02000").count() == 8
    assert measures.sum_under(facts, paths, "S02000").first()["total"] == decimal.Decimal("62000.00")
    assert measures.rollup_for_node(facts, paths, "S02000").first()["total"] == decimal.Decimal("62100.00")
    totals = {r["id"]: r["total"] for r in measures.credit_totals(facts, paths).collect()}
    assert totals["S01000"] == decimal.Decimal("102410.00")
    assert totals["S04100"] == decimal.Decimal("33000.00")
    strict = {r["id"]: r["total"] for r in measures.credit_totals(facts, paths, scope="strict").collect()}
    assert strict["S01000"] == decimal.Decimal("102400.00")
    assert "2210" not in strict


def test_breakdown_law(tree):
    _, paths, facts = tree
    for r in measures.node_total_breakdown(facts, paths).collect():
        own = r["own_total"] or 0
        strict = r["strict_total"] or 0
        assert r["inclusive_total"] == own + strict


def test_levels(tree):
    _, paths, _ = tree
    levels = {r["id"]: tuple(r)[1:] for r in flatten_levels(paths).collect()}
    assert levels["S01000"] == ("S01000", None, None, None)
    assert levels["4220"] == ("S01000", "S04000", "S04100", "4220")

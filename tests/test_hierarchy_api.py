"""The high-level API on the 26-node sample tree and on other column names."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from canopy import hierarchy as H

import sample_tree


def test_sample_tree_through_high_level_api(spark):
    nodes = sample_tree.nodes(spark)
    facts = sample_tree.facts(spark)
    paths = H.materialize_paths(nodes)
    assert paths.columns == ["id", "name", "hierarchy"]
    assert H.max_depth(paths).first()[0] == 4
    assert H.descendants(nodes, "S02000").count() == 9
    assert H.lookup(paths, F.col("name") == "Management").count() == 2
    assert [r["value"] for r in H.ancestors(paths, F.col("name") == "Electricity").orderBy("pos").collect()] == [
        "S01000", "S02000", "S02200", "2210"]
    assert H.subtree(paths, "S02000", include_self=False).count() == 8
    assert H.facts_under(facts, paths, "S02000").count() == 8
    assert H.facts_under(facts, paths, "S02000", include_self=True).count() == 9
    assert H.sum_under(facts, paths, "S02000").first()["total"] == decimal.Decimal("62000.00")
    assert H.rollup(facts, paths, "S02000").first()["total"] == decimal.Decimal("62100.00")
    assert H.rollup(facts, paths, "S02000", scope="strict").first()["total"] == decimal.Decimal("62000.00")
    assert H.rollup(facts, paths).count() == 26
    anchored = H.materialize_paths(nodes, "S02200", include_anchor_parent=True)
    assert sorted(tuple(r["hierarchy"]) for r in anchored.collect())[0] == ("S02000", "S02200")
    levels = H.flatten_levels(paths)
    assert levels.columns == ["id", "level1", "level2", "level3", "level4"]


def test_other_column_names(spark):
    rows = spark.createDataFrame([(1, "ceo", None), (2, "vp", 1), (3, "ic", 2)],
                                 "emp_id bigint, name string, manager_id bigint")
    chains = H.materialize_paths(rows, id_col="emp_id", parent_col="manager_id", path_col="chain")
    assert sorted(tuple(r["chain"]) for r in chains.collect()) == [(1,), (1, 2), (1, 2, 3)]
    assert H.descendants(rows, 2, id_col="emp_id", parent_col="manager_id", method="recursive_sql").count() == 2

"""Ranges, distinct counts, load differences, allocation, cut-off branches, periods, suggestions and equal assemblies."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal

import pytest

from canopy.operators.alike import alike_assemblies
from canopy.operators.ranges import in_ranges_of
from canopy.operators.steps import Steps
from canopy.plans import controlling, history, parts, setup_jobs, tree_reports
from canopy.plans.reference_sql import reference_sql
from canopy.sources.tables import BOM_ITEMS, COST_CENTERS, COSTS
from compare import assert_same, duckdb_rows

CASES = [(tree_reports, "subtree_ranges"), (tree_reports, "subtree_snapshot_diff"), (tree_reports, "overhead_allocation"),
         (tree_reports, "cut_off_branches"), (history, "cost_center_periods_from_changes"), (setup_jobs, "cost_center_reference_suggestions")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", CASES, ids=[job for _, job in CASES])
def test_matches_reference(spark, data_root, module, job, folder):
    path = os.path.join(data_root, folder)
    assert_same(getattr(module, job)(spark, path), path, reference_sql(job))


def test_a_subtree_is_read_through_its_range(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    paths = controlling.bootstrap_cost_center_paths(spark, folder)
    numbered = tree_reports.subtree_ranges(spark, folder, paths=paths)
    inside = in_ranges_of(numbered, "D500")
    assert sorted(tuple(r.hierarchy) for r in inside.collect()) == sorted({tuple(r.hierarchy) for r in paths.collect() if "D500" in r.hierarchy})
    plan = inside._jdf.queryExecution().explainString(inside._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "GreaterThanOrEqual(range_start" in plan.split("PushedFilters")[1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_counts_are_close(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    walk = reference_sql("subtree_ranges").split(",\nnumbered")[0]
    exact = duckdb_rows(path, walk + """ SELECT e, count(DISTINCT c.id), count(DISTINCT c.description)
        FROM (SELECT DISTINCT id, unnest(hierarchy) AS e FROM walk) w JOIN costs c ON c.costcenterid = w.id GROUP BY e""")[1]
    found = {r.id: (r.bookings, r.texts) for r in tree_reports.node_distinct_counts(spark, path).collect()}
    assert set(found) == {key for key, *_ in exact}
    for key, *counts in exact:
        assert all(abs(a - b) <= 0.05 * b for a, b in zip(found[key], counts)), (key, found[key], counts)


def test_causes_of_cut_off_branches(spark, scratch):
    # Made up: a loop under another loop, a branch below a missing parent, and an id that is also reached from a root.
    rows = [("R", None), ("a", "R"), ("x", "y"), ("y", "x"), ("y", "p"), ("p", "q"), ("q", "p"), ("z", "x"), ("m", "gone"), ("n", "m"), ("a", "gone"), ("s", "s"), ("s", None)]
    folder = os.path.join(scratch, "cut-off")
    spark.createDataFrame([(key, None, parent) for key, parent in rows], COST_CENTERS).write.parquet(f"{folder}/cost_centers.parquet")
    costs = [(str(k), None, Decimal(10 ** k), key, None) for k, key in enumerate(["z", "p", "n", "a", "n"])]
    spark.createDataFrame(costs, COSTS).write.parquet(f"{folder}/costs.parquet")
    found = {(r.kind, r.cause): (r.ids, r.cut_off, r.amount) for r in tree_reports.cut_off_branches(spark, folder).collect()}
    assert found == {("loop", "x"): (["x", "y"], 3, 1), ("loop", "p"): (["p", "q"], 5, 11), ("missing", "gone"): (["a", "m"], 2, 10100), ("loop", "s"): (["s"], 0, None)}


def test_cut_off_branches_are_searched_without_passing_through_the_driver(spark, scratch, monkeypatch):
    # Made up: a loop between ids with several parents, a plain loop and a missing parent.
    rows = [("R", None), ("a", "R"), ("x", "y"), ("x", "z"), ("y", "x"), ("y", "z"), ("z", "x"), ("p", "q"), ("q", "p"), ("m", "gone"), ("n", "m")]
    folder = os.path.join(scratch, "cut-off-plans")
    spark.createDataFrame([(key, None, parent) for key, parent in rows], COST_CENTERS).write.parquet(f"{folder}/cost_centers.parquet")
    spark.createDataFrame([("1", None, Decimal(7), "n", None)], COSTS).write.parquet(f"{folder}/costs.parquet")
    plans, store = [], Steps.__call__

    def recorded(self, table, *condition):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return store(self, table, *condition)

    monkeypatch.setattr(Steps, "__call__", recorded)
    found = tree_reports.cut_off_branches(spark, folder)
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert len(plans) > 10 and not [plan for plan in plans if "Broadcast" in plan]
    assert {(r.kind, r.cause): (r.ids, r.cut_off, r.amount) for r in found.collect()} == {
        ("loop", "x"): (["x", "y", "z"], 3, None), ("loop", "p"): (["p", "q"], 2, None), ("missing", "gone"): (["m"], 2, 7)}


def plain_groups(items):
    """Assemblies by their whole contents, written out part by part."""
    lists = defaultdict(lambda: defaultdict(int))
    for r in items:
        if r.assembly_id is not None:
            lists[r.assembly_id][r.part_id] += r.quantity

    def contents(key, above):
        if key in above:
            raise RecursionError
        found = defaultdict(int)
        for part, quantity in lists[key].items():
            found[contents(part, {*above, key}) if part in lists else part] += quantity
        return frozenset(found.items())

    alike = defaultdict(list)
    for key in list(lists):
        try:
            alike[contents(key, set())].append(key)
        except RecursionError:
            pass
    return {key: min(keys) for keys in alike.values() for key in keys}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equal_assemblies(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    wanted = plain_groups(spark.read.parquet(f"{path}/bom_items.parquet").collect())
    several = {key: group for key, group in wanted.items() if list(wanted.values()).count(group) > 1}
    assert {r.assembly_id: r.group_id for r in parts.bom_equal_assemblies(spark, path).collect()} == several


def test_alike_subassemblies_quantities_and_loops(spark):
    rows = [("A", "s1", 2), ("A", "p", 1), ("B", "s2", 1), ("B", "s3", 1), ("B", "p", 1), ("C", "s1", 2), ("s1", "q", 1), ("s1", "r", 0), ("s2", "r", 0), ("s2", "q", 1),
            ("s3", "q", "0.5"), ("s3", "q", "0.5"), ("s3", "r", 0), ("s4", "q", 1), ("L", "M", 1), ("M", "L", 1), ("N", "L", 1), (None, "A", 1)]
    items = spark.createDataFrame([(str(k), a, p, Decimal(q)) for k, (a, p, q) in enumerate(rows)], BOM_ITEMS)
    found = {r.assembly_id: r.group_id for r in alike_assemblies(items).collect()}
    assert found == plain_groups(items.collect()) == {"A": "A", "B": "A", "C": "C", "s1": "s1", "s2": "s1", "s3": "s1", "s4": "s4"}


def test_one_typing_error_away(spark, scratch):
    folder = os.path.join(scratch, "typing")
    ids = ["AB12", "ab12", "AB13", "ÄB12", "x", "LONG-NAME"]
    spark.createDataFrame([(key, None, None) for key in ids], COST_CENTERS).write.parquet(f"{folder}/cost_centers.parquet")
    used = ["Ab12 ", "AB1", "A1B2", "äB12", "ÖB12", "", " ", "y", "xy", "long-nam", "LONGNAMES", "x "]
    spark.createDataFrame([("i", None, None, key, None) for key in used], COSTS).write.parquet(f"{folder}/costs.parquet")
    found = {r.reference: r.candidates for r in setup_jobs.cost_center_reference_suggestions(spark, folder).collect()}
    assert found == {"Ab12 ": ["AB12", "AB13", "ab12", "ÄB12"], "AB1": ["AB12", "AB13", "ab12"], "äB12": ["AB12", "ab12", "ÄB12"], "ÖB12": ["AB12", "ab12", "ÄB12"],
                     "": ["x"], " ": ["x"], "y": ["x"], "xy": ["x"], "long-nam": ["LONG-NAME"]}

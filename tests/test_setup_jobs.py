"""Set-up from CSV files, drill-down, reference repair and reports on stored paths."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

import sample_tree
from canopy.operators import traverse
from canopy.plans import controlling, feed_jobs, setup_jobs
from canopy.sources.store import read_stored
from canopy.sources.tables import COST_CENTERS, COSTS, read_csv

import feed_rows


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_csv_text_is_read_exactly(spark, scratch):
    folder = os.path.join(scratch, "csv-exact")
    write(folder, "c.csv", 'any,header,names\n007," a, ""b""\nline two ",\n"","",x\n')
    assert [tuple(r) for r in read_csv(spark, f"{folder}/c.csv", COST_CENTERS).collect()] == [("007", ' a, "b"\nline two ', None), ("", "", "x")]
    write(folder, "bad.csv", "id,date,amount,costcenterid,description\n1,2024-01-01,ten,A,x\n")
    with pytest.raises(Exception):
        read_csv(spark, f"{folder}/bad.csv", COSTS).collect()


def test_set_up_from_csv_then_nightly_refresh(spark, scratch):
    folder = os.path.join(scratch, "csv-setup")
    centers = [(i, sample_tree.NAMES.get(i, "x"), parent) for i, parent, _ in sample_tree.NODES]
    write(folder, "cost_centers.csv", "id,name,parentid\n" + "".join(f"{i},{n},{p or ''}\n" for i, n, p in centers))
    write(folder, "costs.csv", "id,date,amount,costcenterid,description\n" + "".join(f"{i},,{a},{i},\n" for i, _, a in sample_tree.NODES))
    totals = {r.id: r.total for r in setup_jobs.bootstrap_from_csv(spark, folder, folder).collect()}
    assert totals["S02000"] == 62100
    spark.createDataFrame(centers, COST_CENTERS).write.parquet(f"{folder}/cost_centers.parquet")
    feed_rows.feed_frame(spark, [("n.csv", feed_rows.at(1), [feed_rows.HEADER, "N1,2025-06-30,1,S02000,x"])]).write.parquet(f"{folder}/cost_feed.parquet")
    assert {r.id: r.total for r in feed_jobs.nightly(spark, folder).collect()}["S02000"] == 62101


def test_reports_on_stored_paths_walk_nothing(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    stored = controlling.bootstrap_cost_center_paths(spark, folder)
    reports = (controlling.node_inclusive_totals, controlling.subtree_inclusive, controlling.rollup_for_node, controlling.path_strings)
    walked = [sorted(map(str, report(spark, folder).collect())) for report in reports]
    monkeypatch.setattr(traverse, "_materialize", None)
    assert [sorted(map(str, report(spark, folder, paths=stored).collect())) for report in reports] == walked


def test_drilldown_and_repair(spark, scratch):
    paths = spark.createDataFrame([("R", ["R"]), ("A", ["R", "A"]), ("B", ["R", "A", "B"]), ("E", ["R", "E"])], "id string, hierarchy array<string>")
    booked = [("1", None, Decimal(10), "R", None), ("2", None, Decimal(30), "B", None), ("3", None, Decimal(5), " b ", None), ("4", None, None, "?", None)]
    found = {(r.parentid, r.id): (r.total, r.share) for r in setup_jobs.cost_drilldown(paths, spark.createDataFrame(booked, COSTS)).collect()}
    assert found == {(None, "R"): (40, None), ("R", "A"): (30, 0.75), ("A", "B"): (30, 1.0), ("R", "E"): (None, None)}
    folder, target = os.path.join(scratch, "misspelt"), os.path.join(scratch, "repaired")
    spark.createDataFrame([("R", "r", None), ("B", "b", "r "), ("x", "x", "R"), ("X", "x", "R"), ("Y", "y", " X")], COST_CENTERS).write.parquet(f"{folder}/cost_centers.parquet")
    spark.createDataFrame(booked, COSTS).write.parquet(f"{folder}/costs.parquet")
    repairs = {tuple(r) for r in setup_jobs.cost_center_reference_repair(spark, folder, target).collect()}
    assert repairs == {("cost_centers", "r ", "R", 1, None), ("costs", " b ", "B", 1, Decimal(5))}
    assert {r.id: r.costcenterid for r in read_stored(spark, f"{target}/costs").collect()} == {"1": "R", "2": "B", "3": "B", "4": "?"}


def test_ids_are_compared_without_passing_through_the_driver(spark, scratch):
    folder = os.path.join(scratch, "near-misses")
    # Made up: misspelt references, one of them with a clear correction.
    spark.createDataFrame([("AB1", None, None), ("AB2", None, "AB1"), ("CD1", None, "AB")], COST_CENTERS).write.parquet(f"{folder}/cost_centers.parquet")
    spark.createDataFrame([("1", None, None, "AB3", None), ("2", None, None, "cd1", None)], COSTS).write.parquet(f"{folder}/costs.parquet")
    found = setup_jobs.cost_center_reference_suggestions(spark, folder)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(map(str, r)) for r in found.collect()} == {("cost_centers", "AB", "['AB1', 'AB2']", "1"), ("costs", "AB3", "['AB1', 'AB2']", "1")}

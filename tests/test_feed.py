"""Parsing, validation and loading of delivered cost files."""

from __future__ import annotations

import datetime
import decimal
import os

import pytest
from pyspark.sql import functions as F

from canopy.sources import feed
from canopy.sources.store import read_optional

import feed_rows


def test_parsed_fields(spark):
    loaded = {(r["file_name"], r["line_no"]): r for r in feed.loadable_bookings(feed_rows.feed_frame(spark)).collect()}
    assert set(loaded) == feed_rows.EXPECTED_LOADED
    first = loaded[("f1.csv", 2)]
    assert first["description"] == 'Split, see "7"'
    assert first["amount"] == decimal.Decimal("10.50")
    assert first["date"] == datetime.date(2025, 6, 30)
    second = loaded[("f1.csv", 3)]
    assert second["amount"] == decimal.Decimal("-3.00") and second["description"] is None
    third = loaded[("f1.csv", 4)]
    assert third["date"] is None and third["amount"] is None and third["description"] == "plain"


def test_failing_lines(spark):
    bad = feed.malformed_lines(feed_rows.feed_frame(spark)).collect()
    assert {(r["file_name"], r["line_no"]) for r in bad} == feed_rows.EXPECTED_FAILING


def test_redeliveries(spark):
    rows = feed.redeliveries(feed_rows.feed_frame(spark)).collect()
    assert [(r["file_name"], r["deliveries"], r["identical"]) for r in rows] == [("f4.csv", 2, True)]


def test_rerun_loads_nothing_twice(spark, scratch):
    target = os.path.join(scratch, "feed-rerun")
    costs, rejects, registry = (os.path.join(target, n) for n in ("costs", "rejects", "registry"))
    frame = feed_rows.feed_frame(spark)
    first = feed.load_feed(frame, costs, rejects, registry)
    second = feed.load_feed(frame, costs, rejects, registry)
    table = read_optional(spark, costs, feed.LOADED_SCHEMA)
    assert {(r["file_name"], r["line_no"]) for r in table.collect()} == feed_rows.EXPECTED_LOADED
    assert second == []
    assert table.where(F.col("load_id").isin(first)).count() == len(feed_rows.EXPECTED_LOADED)
    rejected = read_optional(spark, rejects, feed.REJECTED_SCHEMA).collect()
    assert {(r["file_name"], r["line_no"]) for r in rejected} == feed_rows.EXPECTED_FAILING


def test_later_copy_of_loaded_file_is_ignored(spark, scratch):
    target = os.path.join(scratch, "feed-later")
    costs, rejects, registry = (os.path.join(target, n) for n in ("costs", "rejects", "registry"))
    early = [d for d in feed_rows.DELIVERIES if d[1] < feed_rows.at(5)]
    late = [("f1.csv", feed_rows.at(20), [feed_rows.HEADER, "N99,2025-07-20,1,A,copy"])]
    feed.load_feed(feed_rows.feed_frame(spark, early), costs, rejects, registry)
    feed.load_feed(feed_rows.feed_frame(spark, late), costs, rejects, registry)
    ids = {r["id"] for r in read_optional(spark, costs, feed.LOADED_SCHEMA).collect()}
    assert "N99" not in ids


class Stopped(Exception):
    """Stands for a run that is killed."""


def stop_at(monkeypatch, call: int):
    """Let the loader's ``call``-th append to its registry tables fail."""
    append, calls = feed.append_table, []

    def failing(df, path):
        calls.append(path)
        if len(calls) == call:
            raise Stopped
        append(df, path)

    monkeypatch.setattr(feed, "append_table", failing)


@pytest.mark.parametrize("call", [1, 2])
def test_stopped_load_is_completed_when_more_has_arrived(spark, scratch, monkeypatch, call):
    target = os.path.join(scratch, f"feed-stopped-{call}")
    costs, rejects, registry = (os.path.join(target, n) for n in ("costs", "rejects", "registry"))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_at(patch, call)
        feed.load_feed(feed_rows.feed_frame(spark), costs, rejects, registry)
    later = [*feed_rows.DELIVERIES, ("f9.csv", feed_rows.at(21), [feed_rows.HEADER, "N90,2025-07-20,1,A,new"])]
    feed.load_feed(feed_rows.feed_frame(spark, later), costs, rejects, registry)
    loaded = sorted((r["file_name"], r["line_no"]) for r in read_optional(spark, costs, feed.LOADED_SCHEMA).collect())
    assert loaded == sorted([*feed_rows.EXPECTED_LOADED, ("f9.csv", 2)])
    rejected = sorted((r["file_name"], r["line_no"]) for r in read_optional(spark, rejects, feed.REJECTED_SCHEMA).collect())
    assert rejected == sorted(feed_rows.EXPECTED_FAILING)
    assert read_optional(spark, registry, feed.REGISTRY_SCHEMA).count() == 8


def test_stopped_load_needs_its_deliveries(spark, scratch, monkeypatch):
    target = os.path.join(scratch, "feed-moved")
    costs, rejects, registry = (os.path.join(target, n) for n in ("costs", "rejects", "registry"))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_at(patch, 2)
        feed.load_feed(feed_rows.feed_frame(spark), costs, rejects, registry)
    with pytest.raises(ValueError, match="stopped"):
        feed.load_feed(feed_rows.feed_frame(spark, feed_rows.DELIVERIES[3:]), costs, rejects, registry)


def test_nightly_refresh_rerun_changes_nothing(spark, scratch):
    from canopy.plans.feed_jobs import nightly_refresh
    from canopy.sources.tables import COST_CENTERS, COSTS

    target = os.path.join(scratch, "nightly")
    costs_path = os.path.join(target, "costs")
    nodes = spark.createDataFrame([("R", "r", None), ("A", "a", "R"), ("B", "b", "R")], COST_CENTERS)
    booked = spark.createDataFrame([("old", None, decimal.Decimal("100.00"), "B", None)], COSTS)
    booked.withColumn("load_id", F.lit("booked")).write.partitionBy("load_id").parquet(costs_path)
    frame = feed_rows.feed_frame(spark)
    first = {r["id"]: r["total"] for r in nightly_refresh(spark, nodes, frame, costs_path, target).collect()}
    rows_after_first = read_optional(spark, costs_path, feed.LOADED_SCHEMA).count()
    second = {r["id"]: r["total"] for r in nightly_refresh(spark, nodes, frame, costs_path, target).collect()}
    assert first == second
    assert read_optional(spark, costs_path, feed.LOADED_SCHEMA).count() == rows_after_first == 5
    assert first["R"] == decimal.Decimal("100.00") + decimal.Decimal("10.50") - 3 + decimal.Decimal("2.25")

"""Streaming ingest and rollup: stops and restarts give the batch result exactly once."""

from __future__ import annotations

import decimal
import os

from canopy.operators.measures import credit_totals
from canopy.plans.controlling import cost_center_paths
from canopy.sources import feed
from canopy.sources.store import read_optional
from canopy.sources.tables import COSTS, COST_CENTERS, COST_FEED
from canopy.streaming import latest_totals, read_feed_stream, start_feed_ingest, start_node_totals

import feed_rows


def _write_deliveries(spark, folder, deliveries):
    for name, ts, lines in deliveries:
        part = f"{name.replace('.', '_')}_{ts:%d%H}"
        feed_rows.feed_frame(spark, [(name, ts, lines)]).coalesce(1).write.parquet(
            os.path.join(folder, f"cost_feed-{part}.parquet"))


def _tables(root):
    return {k: os.path.join(root, k) for k in ("costs", "rejects", "registry", "progress", "totals")}


def test_ingest_survives_restarts(spark, scratch):
    src = os.path.join(scratch, "stream-src")
    t = _tables(os.path.join(scratch, "stream-out"))
    deliveries = feed_rows.DELIVERIES
    for part in (deliveries[:3], deliveries[3:6], deliveries[6:]):
        _write_deliveries(spark, src, part)
        stream = read_feed_stream(spark, os.path.join(src, "cost_feed*.parquet"), files_per_batch=2)
        q = start_feed_ingest(stream, costs_path=t["costs"], rejects_path=t["rejects"],
                              registry_path=t["registry"], checkpoint=t["progress"])
        q.awaitTermination()
    loaded = read_optional(spark, t["costs"], feed.LOADED_SCHEMA).collect()
    keys = [(r["file_name"], r["line_no"]) for r in loaded]
    assert sorted(keys) == sorted(feed_rows.EXPECTED_LOADED)
    rejected = read_optional(spark, t["rejects"], feed.REJECTED_SCHEMA).collect()
    assert {(r["file_name"], r["line_no"]) for r in rejected} == feed_rows.EXPECTED_FAILING


def test_replayed_batch_adds_nothing(spark, scratch):
    t = _tables(os.path.join(scratch, "replay"))
    frame = feed_rows.feed_frame(spark)
    for _ in range(2):
        feed.load_feed_batch(frame, 0, t["costs"], t["rejects"], t["registry"])
    assert read_optional(spark, t["costs"], feed.LOADED_SCHEMA).count() == len(feed_rows.EXPECTED_LOADED)


def test_deliveries_spread_over_batches(spark, scratch):
    """Lines arrive one file row at a time in any order; later lines can still reject a delivery."""
    t = _tables(os.path.join(scratch, "spread"))
    rows = feed_rows.feed_rows()
    for batch_id, part in enumerate((rows[1::3], rows[0::3], rows[2::3])):
        frame = spark.createDataFrame(part, COST_FEED)
        feed.load_feed_batch(frame, batch_id, t["costs"], t["rejects"], t["registry"])
    loaded = [(r["file_name"], r["line_no"]) for r in read_optional(spark, t["costs"], feed.LOADED_SCHEMA).collect()]
    assert sorted(loaded) == sorted(feed_rows.EXPECTED_LOADED)
    rejected = [(r["file_name"], r["line_no"]) for r in read_optional(spark, t["rejects"], feed.REJECTED_SCHEMA).collect()]
    assert sorted(rejected) == sorted(feed_rows.EXPECTED_FAILING)


def test_starting_totals_are_completed_after_a_stop(spark, scratch):
    src = os.path.join(scratch, "base-src")
    t = _tables(os.path.join(scratch, "base-out"))
    _write_deliveries(spark, src, feed_rows.DELIVERIES[:1])
    rows = spark.createDataFrame([("R", "r", None), ("A", "a", "R"), ("B", "b", "R")], COST_CENTERS)
    costs = spark.createDataFrame([("old", None, decimal.Decimal("100.00"), "A", None)], COSTS)
    os.makedirs(os.path.join(t["totals"], "version=-1"))  # what a stop while writing leaves behind
    start_node_totals(read_feed_stream(spark, os.path.join(src, "cost_feed*.parquet")), costs=costs, paths=cost_center_paths(rows),
                      costs_path=t["costs"], rejects_path=t["rejects"], registry_path=t["registry"],
                      totals_path=t["totals"], checkpoint=t["progress"]).awaitTermination()
    assert {r["id"]: r["total"] for r in latest_totals(spark, t["totals"]).collect()}["R"] == decimal.Decimal("107.50")


def test_neighbouring_tables_are_not_streamed(spark, scratch):
    from canopy.plans import streaming_jobs

    folder = os.path.join(scratch, "neighbours")
    feed_rows.feed_frame(spark).write.parquet(os.path.join(folder, "cost_feed.parquet"))
    old = [("old.csv", feed_rows.at(1), [feed_rows.HEADER, "N1,2025-06-30,1,A,old"])]
    feed_rows.feed_frame(spark, old).write.parquet(os.path.join(folder, "cost_feed_old.parquet"))
    found = streaming_jobs.stream_cost_feed_to_costs(spark, folder, os.path.join(scratch, "neighbours-out")).collect()
    assert {(r["file_name"], r["line_no"]) for r in found} == feed_rows.EXPECTED_LOADED


def test_streaming_totals_equal_batch_totals(spark, scratch):
    src = os.path.join(scratch, "totals-src")
    t = _tables(os.path.join(scratch, "totals-out"))
    rows = spark.createDataFrame([("R", "r", None), ("A", "a", "R"), ("B", "b", "R")], COST_CENTERS)
    costs = spark.createDataFrame([("old", None, decimal.Decimal("100.00"), "A", None)], COSTS)
    paths = cost_center_paths(rows)
    half = len(feed_rows.DELIVERIES) // 2
    for part in (feed_rows.DELIVERIES[:half], feed_rows.DELIVERIES[half:]):
        _write_deliveries(spark, src, part)
        stream = read_feed_stream(spark, os.path.join(src, "cost_feed*.parquet"), files_per_batch=1)
        q = start_node_totals(stream, costs=costs, paths=paths, costs_path=t["costs"],
                              rejects_path=t["rejects"], registry_path=t["registry"],
                              totals_path=t["totals"], checkpoint=t["progress"])
        q.awaitTermination()
    streamed = {r["id"]: r["total"] for r in latest_totals(spark, t["totals"]).collect()}
    bookings = costs.unionByName(feed.loadable_bookings(feed_rows.feed_frame(spark)).select(*COSTS.names))
    batch = {r["id"]: r["total"] for r in credit_totals(bookings, paths).collect()}
    assert streamed == batch
    assert batch["R"] == decimal.Decimal("100.00") + decimal.Decimal("10.50") - 3 + decimal.Decimal("2.25")


def test_streaming_job_restarted_on_same_target(spark, data_root, scratch):
    from collections import Counter

    from canopy.plans import streaming_jobs

    folder = os.path.join(data_root, "sf0.001")
    target = os.path.join(scratch, "restart-target")
    first = Counter(tuple(r) for r in streaming_jobs.stream_cost_feed_to_costs(spark, folder, target).collect())
    again = Counter(tuple(r) for r in streaming_jobs.stream_cost_feed_to_costs(spark, folder, target).collect())
    assert first == again and sum(first.values()) > 0
    totals_target = os.path.join(scratch, "restart-totals")
    once = {r["id"]: r["total"] for r in streaming_jobs.stream_node_totals(spark, folder, totals_target).collect()}
    twice = {r["id"]: r["total"] for r in streaming_jobs.stream_node_totals(spark, folder, totals_target).collect()}
    assert once == twice

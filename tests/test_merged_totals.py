"""Merged versions of streamed totals: few to read, and right after late lines and stops."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from canopy.plans.controlling import cost_center_paths
from canopy.sources.tables import COST_CENTERS, COST_FEED, COSTS
from canopy.streaming import latest_totals, merged_totals, read_feed_stream, start_node_totals

import feed_rows

EVERY = 2


def _publish(spark, totals, version, rows):
    spark.createDataFrame([(i, v and Decimal(v)) for i, v in rows], "id string, total decimal(28,2)").write.mode("overwrite").parquet(f"{totals}/version={version}")


def _read(spark, totals):
    return {r["id"]: r["total"] for r in latest_totals(spark, totals, EVERY).collect()}


def _spans(spark, totals):
    return merged_totals.widest(merged_totals.published(spark, totals), EVERY)


def test_readers_open_few_versions():
    every, spans = 4, {(0, -1)}
    for batch in range(300):
        spans.add((0, batch))
        spans |= {(w, batch // every**w) for w in range(1, 6) if (batch + 1) % every**w == 0}
        chosen = merged_totals.widest(spans, every)
        covered = sorted(b for w, n in chosen for b in range(n * every**w, (n + 1) * every**w))
        assert covered == list(range(-1, batch + 1))
        assert len(chosen) <= 1 + (every - 1) * 5


def test_late_changes_and_stops(spark, scratch, monkeypatch):
    totals = os.path.join(scratch, "merged-versions")
    _publish(spark, totals, -1, [("R", "100"), ("N", None)])
    for batch in range(4):
        if batch != 2:  # a batch without bookings publishes nothing
            _publish(spark, totals, batch, [("R", 10**batch), (f"b{batch}", "1")])
        merged_totals.merge_versions(spark, totals, batch, [batch], EVERY)
    assert _spans(spark, totals) == [(0, -1), (2, 0)]
    assert _read(spark, totals) == {"R": 1111, "N": None, "b0": 1, "b1": 1, "b3": 1}

    _publish(spark, totals, 4, [("R", "5")])
    _publish(spark, totals, 0, [("R", "2")])  # late lines of the first batch
    stored = merged_totals.replace_table

    def stop(rows, path):
        if "/2-" in path:
            raise OSError("stopped")
        return stored(rows, path)

    monkeypatch.setattr(merged_totals, "replace_table", stop)
    with pytest.raises(OSError):
        merged_totals.merge_versions(spark, totals, 4, [0, 4], EVERY)
    assert _read(spark, totals)["R"] == 1116  # the old merged version is still whole
    monkeypatch.undo()
    merged_totals.merge_versions(spark, totals, 4, [0, 4], EVERY)
    assert _spans(spark, totals) == [(0, -1), (0, 4), (2, 0)]
    assert _read(spark, totals) == {"R": 1117, "N": None, "b1": 1, "b3": 1}


def test_stream_merges_while_lines_arrive_late(spark, scratch):
    """One delivery, made up for the test, comes line by line between others."""
    folder, out = os.path.join(scratch, "late-src"), os.path.join(scratch, "late-out")
    late = feed_rows.feed_rows([("late.csv", feed_rows.at(1), [feed_rows.HEADER, *(f"L{i},2025-06-30,1,A,late" for i in range(3))])])
    paths = cost_center_paths(spark.createDataFrame([("R", "r", None), ("A", "a", "R")], COST_CENTERS))
    for k, row in enumerate(late):
        other = feed_rows.feed_rows([(f"f{k}.csv", feed_rows.at(2), [feed_rows.HEADER, f"F{k},2025-06-30,10,A,whole"])])
        spark.createDataFrame([row, *other], COST_FEED).coalesce(1).write.parquet(f"{folder}/cost_feed-{k}.parquet")
        start_node_totals(read_feed_stream(spark, f"{folder}/cost_feed*.parquet"), costs=spark.createDataFrame([], COSTS), paths=paths,
                          costs_path=f"{out}/costs", rejects_path=f"{out}/rejects", registry_path=f"{out}/registry",
                          totals_path=f"{out}/totals", checkpoint=f"{out}/progress", merge_every=EVERY).awaitTermination()
    assert _spans(spark, f"{out}/totals") == [(0, -1), (2, 0)]
    assert _read(spark, f"{out}/totals") == {"R": 43, "A": 43}

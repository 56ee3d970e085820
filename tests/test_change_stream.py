"""Paths kept current from a stream of changes, against a full rebuild."""

from __future__ import annotations

import datetime
import os
import random

import pytest

from canopy.operators.traverse import CycleError
from canopy.plans.controlling import cost_center_paths
from canopy.sources.tables import COST_CENTER_CHANGES, COST_CENTERS
from canopy.streaming import change_stream
from compare import normalize

DAY = datetime.datetime(2025, 7, 1)


def change(number, key, parent, name="n", deleted=False):
    return (number, DAY, key, None if deleted else name, None if deleted else parent, deleted)


def made_up_changes(rng, ids, count):
    """Moves below a smaller id, which never form a loop at the end, new names, removals and new cost centers."""
    found = []
    for number in range(count):
        at = rng.randrange(1, len(ids) + 5)
        key = ids[at] if at < len(ids) else f"new{at}"
        parent = rng.choice([None, "gone", *ids[:min(at, len(ids))]]) if rng.random() < 0.9 else None
        found.append(change(number, key, parent, rng.choice(["a", "b", None]), rng.random() < 0.2))
    return found


def stream(spark, start, files, target, source):
    """Deliver the files one by one and stop after each, as a job that is started again and again."""
    os.makedirs(source, exist_ok=True)
    for k, rows in enumerate(files):
        spark.createDataFrame(rows, COST_CENTER_CHANGES).coalesce(1).write.parquet(f"{source}/delivery{k}.parquet")
        changes = spark.readStream.schema(COST_CENTER_CHANGES).parquet(f"{source}/*.parquet")
        change_stream.start_path_updates(changes, start=start, target=target, checkpoint=f"{target}/_progress").awaitTermination()


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_arrival_equals_a_rebuild(spark, scratch, seed):
    rng, ids = random.Random(seed), [f"c{k:02}" for k in range(25)]
    rows = [(key, "old", ids[rng.randrange(k)] if k else None) for k, key in enumerate(ids)]
    rows += [rows[5], (ids[9], "second", ids[2]), ("lost", None, "nowhere")]
    start, changes = spark.createDataFrame(rows, COST_CENTERS), made_up_changes(rng, ids, 40)
    rng.shuffle(changes)
    folder = os.path.join(scratch, f"changes-{seed}")
    stream(spark, start, [changes[:15], changes[15:22], changes[22:]], f"{folder}/table", f"{folder}/source")
    found = change_stream.current_paths(spark, f"{folder}/table")
    wanted = cost_center_paths(change_stream.rows_after(start, spark.createDataFrame(changes, COST_CENTER_CHANGES)))
    assert normalize(found.collect()) == normalize(wanted.collect())

    # The last batch once more, as after a stop before its progress was saved.
    change_stream.apply_changes(start, spark.createDataFrame(changes[22:], COST_CENTER_CHANGES), 2, f"{folder}/table")
    assert normalize(change_stream.current_paths(spark, f"{folder}/table").collect()) == normalize(wanted.collect())


def test_only_moved_branches_are_written(spark, scratch):
    start = spark.createDataFrame([("r", "R", None), ("a", "A", "r"), ("b", "B", "r"), ("a1", "A1", "a"), ("b1", "B1", "b")], COST_CENTERS)
    folder = os.path.join(scratch, "moved-branches")
    stream(spark, start, [[change(1, "a", "b", "moved")], [change(2, "r", None, "renamed")], [change(0, "a", "r", "late")]],
           f"{folder}/table", f"{folder}/source")
    written = {(r.version, *r.hierarchy) for r in spark.read.parquet(f"{folder}/table/paths").where("version >= 0").collect()}
    assert written == {(0, "r", "b", "a"), (0, "r", "b", "a", "a1")}
    assert {(r.name, "/".join(r.hierarchy)) for r in change_stream.current_paths(spark, f"{folder}/table").collect()} == {
        ("renamed", "r"), ("B", "r/b"), ("B1", "r/b/b1"), ("moved", "r/b/a"), ("A1", "r/b/a/a1")}


def test_a_loop_fails_only_while_it_lasts(spark, scratch):
    # a and b swap places, and the changes arrive one by one; before that, the start rows hold a loop below the root.
    rows = [("r", "R", None), ("a", "A", "r"), ("b", "B", "a"), ("x", "X", "r"), ("x", "X", "y"), ("y", "Y", "x")]
    start, folder = spark.createDataFrame(rows, COST_CENTERS), os.path.join(scratch, "loops-in-between")
    stream(spark, start, [[change(1, "a", "b")]], f"{folder}/table", f"{folder}/source")
    with pytest.raises(CycleError):
        change_stream.current_paths(spark, f"{folder}/table")
    stream(spark, start, [[change(2, "b", "r"), change(3, "y", "r")], [change(4, "x", "r")]], f"{folder}/table", f"{folder}/more")
    found = {"/".join(r.hierarchy) for r in change_stream.current_paths(spark, f"{folder}/table").collect()}
    assert found == {"r", "r/b", "r/b/a", "r/x", "r/y"}

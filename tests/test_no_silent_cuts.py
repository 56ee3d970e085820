"""Jobs fail on data they cannot hold, and a failed write leaves the old table in place."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from canopy.functions.paths import path_from_json, require_json_paths
from canopy.operators.levels import flatten_levels
from canopy.sources import store
from canopy.sources.store import append_table, read_optional, read_stored, replace_table


def test_path_longer_than_the_level_table(spark):
    paths = spark.createDataFrame([("c", ["a", "b", "c"]), ("a", ["a"])], "id string, hierarchy array<string>")
    assert flatten_levels(paths, depth=3).count() == 2
    for read in (lambda t: t.count(), lambda t: t.select("id", "level2").collect(), lambda t: t.select("level1").collect()):
        with pytest.raises(Exception, match="path longer than 2 levels"):
            read(flatten_levels(paths, depth=2))


#: Deliberately malformed for the test.
MALFORMED = ['["a"] junk', '["a"]["b"]', '["a"],1', '["a",]', '["a" "b"]', '[1]', '["a",null]', '"a"', '{"a":1}', "", None, '["a', "['a']", '["a\nb"]']


@pytest.mark.parametrize("text", MALFORMED)
def test_malformed_json_paths(spark, text):
    rows = spark.createDataFrame([(text, 1)], "t string, n int")
    with pytest.raises(Exception, match="malformed JSON path"):
        rows.select(path_from_json("t")).collect()
    with pytest.raises(Exception, match="malformed JSON path"):
        require_json_paths(rows, "t").count()


def test_well_formed_json_paths(spark):
    texts = {'[]': [], ' [ "a" , "b c" ] ': ["a", "b c"], r'["\"\u00e9\\", "é"]': ['"é\\', "é"]}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in require_json_paths(rows, "t").select(path_from_json("t")).collect()] == list(texts.values())
    numbers = spark.createDataFrame([("[1, -20]",)], "t string")
    assert numbers.select(path_from_json("t", "bigint")).first()[0] == [1, -20]


def test_failed_replace_keeps_the_old_table(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "kept-table")
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="stop"):
        replace_table(spark.range(5).where(F.when(F.col("id") > 3, F.raise_error("stop").cast("boolean")).otherwise(True)), path)
    assert read_stored(spark, path).count() == 3 and len(os.listdir(path)) == 2
    located = store._located
    with monkeypatch.context() as patch:  # stopped after the last row, before the new version counts
        patch.setattr(store, "_located", lambda spark, place: located(spark, place) if place.endswith(store.MARKS) else (None, None))
        with pytest.raises(AttributeError):
            replace_table(spark.range(7), path)
    old = read_stored(spark, path)
    assert old.count() == 3
    assert replace_table(old.where("id > 0").withColumn("more", F.lit(1)), path).columns == ["id", "more"]
    assert read_stored(spark, path).count() == 2 and old.count() == 3  # readers of the old version are not disturbed
    assert len(store.table_versions(spark, path)) == 2
    assert read_optional(spark, path + "-none", old.schema).count() == 0


def test_a_plain_table_can_be_replaced(spark, scratch):
    path = os.path.join(scratch, "plain-table")
    spark.range(3).write.parquet(path)
    assert read_stored(spark, path).count() == 3
    replace_table(read_stored(spark, path).where("id = 1"), path)
    append_table(spark.range(5, 7), path)
    assert sorted(r.id for r in read_stored(spark, path).collect()) == [1, 5, 6]

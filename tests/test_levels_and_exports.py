"""Level tables and text exports, checked by their laws on the scale-0.01 tables."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from canopy.plans import controlling, org_chart, parts


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _rebuilds(levels, paths, id_col, path_col):
    level_cols = [c for c in levels.columns if c.startswith("level")]
    got = sorted((r[0], tuple(v for v in r[1:] if v is not None)) for r in levels.select(id_col, *level_cols).collect())
    want = sorted((r[0], tuple(r[1])) for r in paths.select(id_col, path_col).collect())
    return got == want, len(level_cols)


def test_export_level_table_rebuilds_paths(spark, folder):
    levels = controlling.export_level_table(spark, folder)
    ok, width = _rebuilds(levels, controlling.bootstrap_cost_center_paths(spark, folder), "id", "hierarchy")
    assert ok
    assert width == controlling.max_depth(spark, folder).first()[0]


def test_fixed_depth_levels(spark, folder):
    levels = controlling.flatten_levels_fixed_depth(spark, folder)
    assert levels.columns == ["id"] + [f"level{i}" for i in range(1, 25)]
    ok, _ = _rebuilds(levels, controlling.bootstrap_cost_center_paths(spark, folder), "id", "hierarchy")
    assert ok


def test_levels_with_totals(spark, folder):
    got = controlling.levels_with_totals(spark, folder)
    totals = {r["id"]: r["total"] for r in controlling.node_inclusive_totals(spark, folder).collect()}
    for r in got.select("id", "total").collect():
        assert r["total"] == totals.get(r["id"])


def test_org_and_bom_levels(spark, folder):
    ok, _ = _rebuilds(org_chart.org_levels(spark, folder), org_chart.org_reporting_paths(spark, folder),
                      "emp_id", "chain")
    assert ok
    levels = parts.bom_levels(spark, folder)
    ok, width = _rebuilds(levels, parts.bom_paths(spark, folder), "part_id", "hierarchy")
    assert ok and width == parts.bom_max_depth(spark, folder).first()[0]
    assert dict(levels.dtypes)["level2"] == "string"


def test_json_text_round_trip(spark, folder):
    text = controlling.paths_as_json_text(spark, folder)
    for r in text.collect():
        assert r["path_json"] == json.dumps(json.loads(r["path_json"]), ensure_ascii=False, separators=(",", ":"))
    assert text.where(F.col("path_json").contains(" ")).count() == 0

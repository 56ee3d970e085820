"""Plan shape: no Python UDFs, no Cartesian products, membership tests without explode, pruned scans."""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout

import pytest

from canopy.plans import controlling


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", ["node_inclusive_totals", "strict_totals_all_nodes", "node_total_breakdown",
                                 "facts_under", "subtree_cost_summary", "totals_by_division_department",
                                 "costs_with_paths", "bookings_on_unknown_cost_centers"])
def test_no_udf_or_cartesian(spark, folder, job):
    text = plan_text(getattr(controlling, job)(spark, folder))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("job", ["subtree_inclusive", "subtree_strict"])
def test_subtree_without_generate(spark, folder, job):
    assert "Generate" not in plan_text(getattr(controlling, job)(spark, folder))


def test_fact_scan_is_pruned(spark, folder):
    text = plan_text(controlling.node_inclusive_totals(spark, folder))
    scan = [line for line in text.splitlines() if "ReadSchema" in line and "costcenterid" in line]
    assert scan and "description" not in scan[0] and "date" not in scan[0]
    assert "isnotnull(costcenterid)" in text.replace("IsNotNull(costcenterid)", "isnotnull(costcenterid)")

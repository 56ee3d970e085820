"""The command-line job list."""

from __future__ import annotations

from canopy.__main__ import jobs


def test_jobs_are_discovered():
    names = jobs()
    for expected in ["node_inclusive_totals", "bootstrap_cost_center_paths", "org_reporting_paths",
                     "bom_paths", "load_cost_feed", "stream_node_totals", "cost_center_defects"]:
        assert expected in names
    assert "cost_center_paths" not in names and "walk_chains" not in names

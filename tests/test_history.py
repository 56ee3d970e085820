"""The time-dependent tree: common days of a chain, swaps and bookings on their own day."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

import pytest

from canopy.operators.traverse import CycleError
from canopy.plans import history
from canopy.sources.tables import COST_CENTER_PERIODS, COSTS

END = datetime.date(9999, 12, 31)


def day(month: int, number: int = 1) -> datetime.date:
    return datetime.date(2024, month, number)


#: A moves from R to S in June; B and C swap places; D's only row ends before it starts.
PERIODS = [("R", "r", None, day(1), END), ("S", "s", None, day(3), END), ("A", "a", "R", day(1), day(5, 31)), ("A", "a", "S", day(6), END),
           ("B", "b", "A", day(1), day(6, 30)), ("C", "c", "B", day(1), day(6, 30)), ("C", "c", "A", day(7), END), ("B", "b", "C", day(7), END),
           ("D", "d", "R", day(9), day(8))]


def folder_with(spark, scratch, name, periods, costs=()):
    folder = os.path.join(scratch, name)
    spark.createDataFrame(periods, COST_CENTER_PERIODS).write.parquet(f"{folder}/cost_center_periods.parquet")
    spark.createDataFrame(list(costs), COSTS).write.parquet(f"{folder}/costs.parquet")
    return folder


def test_history_and_totals(spark, scratch):
    costs = [("1", day(2), Decimal(1), "B", None), ("2", day(6, 15), Decimal(10), "B", None), ("3", day(8), Decimal(100), "B", None), ("4", day(9), Decimal(7), "D", None)]
    folder = folder_with(spark, scratch, "periods", PERIODS, costs)
    found = history.cost_center_path_history(spark, folder)
    assert {("/".join(r.hierarchy), r.valid_from, r.valid_to) for r in found.collect()} == {
        ("R", day(1), END), ("S", day(3), END), ("R/A", day(1), day(5, 31)), ("S/A", day(6), END), ("R/A/B", day(1), day(5, 31)),
        ("S/A/B", day(6), day(6, 30)), ("R/A/B/C", day(1), day(5, 31)), ("S/A/B/C", day(6), day(6, 30)), ("S/A/C", day(7), END), ("S/A/C/B", day(7), END)}
    totals = {r.id: r.total for r in history.historical_node_totals(spark, folder, found).collect()}
    assert totals == {"R": 1, "S": 110, "A": 111, "B": 111, "C": 100}
    moved = {r.id: (r.total_old, r.total_new, r.moved) for r in history.reorganization_impact(spark, folder, day(2), day(8)).collect()}
    assert moved == {"R": (111, None, False), "S": (None, 111, True), "A": (111, 111, True), "B": (111, 111, True), "C": (None, 111, True)}


def test_loop_on_a_common_day_fails(spark, scratch):
    rows = [("R", "r", None, day(1), END), ("A", "a", "R", day(1), END), ("R", "r", "A", day(6), END)]
    with pytest.raises(CycleError):
        history.cost_center_path_history(spark, folder_with(spark, scratch, "looped-periods", rows))

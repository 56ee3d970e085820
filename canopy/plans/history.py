"""Cost-center jobs over a tree that changes with time.

``cost_center_periods`` holds one row per cost center and period, both of whose
ends are included.  A chain of rows counts on the days on which all its rows are valid.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.config import fresh_folder
from canopy.operators.measures import TOTAL_TYPE, credit_totals
from canopy.operators.traverse import walked
from canopy.plans.controlling import COST_CENTER_TREE, cost_center_paths
from canopy.sources.store import replace_table
from canopy.sources.tables import read_table, table_path

PERIOD = ("valid_from", "valid_to")
START, FOREVER = "0001-01-01", "9999-12-31"


def cost_center_path_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store every path with the days on which it held; the tree of a day is then a filter."""
    target = target or f"{fresh_folder(spark, 'history')}/cost_center_path_history"
    with walked(read_table(spark, folder, "cost_center_periods"), period=PERIOD, **COST_CENTER_TREE) as paths:
        return replace_table(paths, target)


def cost_center_periods_from_changes(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Turn the log of changes into validity periods, stored under ``target`` as the table the other jobs here read.

    A change takes over on its day (UTC) unless one with a higher number was made by then, and holds until the
    next one takes over.  Until the first does, an id's ``cost_centers`` rows hold.  A removal leaves a gap.
    """
    target = target or fresh_folder(spark, "periods")
    day = F.date_add(F.lit(datetime.date(1970, 1, 1)), F.floor(F.unix_micros("changed_at") / F.lit(86_400_000_000)).cast("int"))
    daily = read_table(spark, folder, "cost_center_changes").groupBy("id", day.alias("valid_from")).agg(
        F.max(F.struct("change_no", "name", "parentid", "deleted")).alias("last"))  # the one change that can govern after this day
    in_order = Window.partitionBy("id").orderBy("valid_from")
    before = F.max("last.change_no").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    governing = daily.withColumn("_before", before).where("_before is null or last.change_no > _before")
    until = F.date_sub(F.lead("valid_from").over(in_order), 1)
    changed = governing.withColumn("valid_to", F.coalesce(until, F.lit(FOREVER).cast("date")))
    first = changed.groupBy(F.col("id").alias("_id")).agg(F.min("valid_from").alias("_first"))
    start = read_table(spark, folder, "cost_centers").join(first, F.col("id") == F.col("_id"), "left").where(
        F.col("_first").isNull() | (F.col("_first") > F.lit(START).cast("date")))
    periods = start.select("id", "name", "parentid", F.lit(START).cast("date").alias("valid_from"),
                           F.coalesce(F.date_sub("_first", 1), F.lit(FOREVER).cast("date")).alias("valid_to"))
    periods = periods.unionByName(changed.where("not last.deleted").select("id", "last.name", "last.parentid", "valid_from", "valid_to"))
    periods.write.parquet(table_path(target, "cost_center_periods"))
    return read_table(spark, target, "cost_center_periods")


def _paths_on(spark: SparkSession, folder: str, day: datetime.date) -> DataFrame:
    rows = read_table(spark, folder, "cost_center_periods")
    return cost_center_paths(rows.where(F.lit(day).between(F.col("valid_from"), F.col("valid_to"))))


def cost_center_paths_as_of(spark: SparkSession, folder: str, day: datetime.date = datetime.date(2024, 6, 30)) -> DataFrame:
    """Paths of the tree as it stood on ``day``, each with its node's inclusive total of all bookings."""
    paths = _paths_on(spark, folder, day)
    return paths.join(credit_totals(read_table(spark, folder, "costs"), paths), "id", "left").select("id", "name", "hierarchy", "total")


def historical_node_totals(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Inclusive totals in which each booking counts along the tree of its own day.

    ``history`` is the table that ``cost_center_path_history`` stored.  Bookings are
    summed per cost center and day before they meet it.
    """
    history = cost_center_path_history(spark, folder) if history is None else history
    booked = read_table(spark, folder, "costs").groupBy("costcenterid", "date").agg(F.sum("amount").alias("amount"))
    valid = (F.col("costcenterid") == F.col("id")) & F.col("date").between(F.col("valid_from"), F.col("valid_to"))
    credited = booked.join(history, valid).groupBy("hierarchy").agg(F.sum("amount").alias("amount"))
    return credited.select(F.explode("hierarchy").alias("id"), "amount").groupBy("id").agg(
        F.sum("amount").cast(TOTAL_TYPE).alias("total"))


def reorganization_impact(spark: SparkSession, folder: str, old: datetime.date = datetime.date(2023, 12, 31),
                          new: datetime.date = datetime.date(2025, 12, 31)) -> DataFrame:
    """Per cost center: its total along the trees of two days, and whether its place changed.

    A cost center has moved if it ends a path on one of the days that it does not end on the other.
    """
    costs = read_table(spark, folder, "costs")
    before, after = (_paths_on(spark, folder, day) for day in (old, new))
    sides = before.select("id", "hierarchy", F.lit(1).alias("side")).unionByName(after.select("id", "hierarchy", F.lit(2).alias("side")))
    places = sides.groupBy("id", "hierarchy").agg(F.bit_or("side").alias("sides"))
    moved = places.groupBy("id").agg(F.max(F.col("sides") != 3).alias("moved"))
    totals = [credit_totals(costs, paths, total_col=name) for paths, name in ((before, "total_old"), (after, "total_new"))]
    return moved.join(totals[0], "id", "left").join(totals[1], "id", "left").select("id", "total_old", "total_new", "moved")

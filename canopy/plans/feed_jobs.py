"""Jobs on the delivered cost files: load, reject reports, redeliveries and the nightly refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.config import fresh_folder
from canopy.operators.levels import flatten_levels
from canopy.operators.measures import credit_totals
from canopy.plans.controlling import cost_center_paths
from canopy.sources import feed as feed_ops
from canopy.sources.store import read_optional, replace_table
from canopy.sources.tables import read_table

LOADED_COLUMNS = ["id", "date", "amount", "costcenterid", "description", "file_name", "line_no"]


def feed_tables(target: str) -> dict[str, str]:
    """Locations of the tables a feed load maintains under ``target``."""
    return {
        "costs": f"{target}/costs",
        "rejects": f"{target}/rejected_lines",
        "registry": f"{target}/feed_registry",
    }


def load_cost_feed(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the delivered files into the costs table under ``target``.

    Returns the bookings this run appended, with their file name and line
    number.  Running it again on the same target appends nothing.
    """
    target = target or fresh_folder(spark, "feed")
    t = feed_tables(target)
    loads = feed_ops.load_feed(read_table(spark, folder, "cost_feed"), t["costs"], t["rejects"],
                               t["registry"])
    return read_optional(spark, t["costs"], feed_ops.LOADED_SCHEMA).where(
        F.col("load_id").isin(loads)).select(*LOADED_COLUMNS)


def feed_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every failing data line of every delivery, as stored."""
    return feed_ops.malformed_lines(read_table(spark, folder, "cost_feed"))


def feed_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """File names delivered more than once, first and last arrival, and whether all copies agree."""
    return feed_ops.redeliveries(read_table(spark, folder, "cost_feed"))


def nightly_refresh(spark: SparkSession, cost_centers: DataFrame, feed: DataFrame, costs_path: str,
                    target: str) -> DataFrame:
    """Nightly controlling refresh.

    ``costs_path`` is the bookings table the loader maintains: Parquet
    partitioned by ``load_id`` (the loader's own partitions plus any partition
    holding earlier bookings).

    1. Append the new, valid feed deliveries to the costs table at ``costs_path``.
    2. Rebuild the cost-center path table and the level table under ``target``.
    3. Credit all bookings (old and new) up the paths and write the totals table.

    A rerun on the same input loads no file twice and writes the same totals.
    """
    t = feed_tables(target)
    feed_ops.load_feed(feed, costs_path, t["rejects"], t["registry"])
    paths = replace_table(cost_center_paths(cost_centers), f"{target}/cost_center_paths")
    replace_table(flatten_levels(paths), f"{target}/cost_center_levels")
    bookings = read_optional(spark, costs_path, feed_ops.LOADED_SCHEMA).select(
        "id", "date", "amount", "costcenterid", "description")
    return replace_table(credit_totals(bookings, paths), f"{target}/node_totals")


def nightly(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The nightly refresh on the tables that a set-up job stored under ``target``, by default ``folder``."""
    target = target or folder
    return nightly_refresh(spark, read_table(spark, folder, "cost_centers"), read_table(spark, folder, "cost_feed"), f"{target}/costs", target)


def feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings of the feed that a load would accept, without writing anything."""
    return feed_ops.loadable_bookings(read_table(spark, folder, "cost_feed"))

"""Streaming jobs run to completion over the feed table as it stands.

Each job streams the feed's Parquet files with an ``availableNow`` trigger,
which processes everything present and stops; run on a schedule or with a
processing-time trigger, the same query keeps consuming new files.  Output and
progress go to the ``target`` folder, so starting again on the same target
resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.config import fresh_folder
from canopy.plans.controlling import cost_center_paths
from canopy.plans.feed_jobs import LOADED_COLUMNS, feed_tables
from canopy.sources.feed import LOADED_SCHEMA, REJECTED_SCHEMA
from canopy.sources.store import read_optional
from canopy.sources.tables import COST_CENTER_CHANGES, read_table, table_path
from canopy.streaming.change_stream import current_paths, start_path_updates
from canopy.streaming.feed_stream import (
    latest_totals,
    read_feed_stream,
    start_feed_ingest,
    start_node_totals,
)


def _pattern(folder: str, table: str) -> str:
    # A pattern, as the file source asks for one, that matches the table and no neighbour.
    return table_path(folder, table).replace(".parquet", ".parque[t]")


def _ingest(spark: SparkSession, folder: str, target: str) -> dict[str, str]:
    t = feed_tables(target)
    query = start_feed_ingest(read_feed_stream(spark, _pattern(folder, "cost_feed")), costs_path=t["costs"],
                              rejects_path=t["rejects"], registry_path=t["registry"],
                              checkpoint=f"{target}/_progress")
    query.awaitTermination()
    return t


def stream_cost_feed_to_costs(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream the feed into the costs table under ``target``; return every streamed booking."""
    t = _ingest(spark, folder, target or fresh_folder(spark, "feed-stream"))
    return read_optional(spark, t["costs"], LOADED_SCHEMA).where(F.col("file_name").isNotNull()).select(
        *LOADED_COLUMNS)


def stream_feed_quarantine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream the feed and return the quarantined lines of rejected deliveries."""
    t = _ingest(spark, folder, target or fresh_folder(spark, "feed-stream"))
    return read_optional(spark, t["rejects"], REJECTED_SCHEMA).select(
        "file_name", "loaded_at", "line_no", "line")


def stream_node_totals(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream the feed while keeping inclusive totals current; return the latest totals."""
    target = target or fresh_folder(spark, "totals-stream")
    t = feed_tables(target)
    paths = cost_center_paths(read_table(spark, folder, "cost_centers"))
    query = start_node_totals(
        read_feed_stream(spark, _pattern(folder, "cost_feed")),
        costs=read_table(spark, folder, "costs"), paths=paths, costs_path=t["costs"],
        rejects_path=t["rejects"], registry_path=t["registry"], totals_path=f"{target}/node_totals",
        checkpoint=f"{target}/_progress",
    )
    query.awaitTermination()
    return latest_totals(spark, f"{target}/node_totals")


def stream_cost_center_changes(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream the changes of cost centers into the stored path table under ``target``; return the current paths.

    Only branches that a change moves are walked; the rest of the table stays as it is.
    """
    target = target or fresh_folder(spark, "path-stream")
    changes = spark.readStream.schema(COST_CENTER_CHANGES).parquet(_pattern(folder, "cost_center_changes"))
    start_path_updates(changes, start=read_table(spark, folder, "cost_centers"), target=target, checkpoint=f"{target}/_progress").awaitTermination()
    return current_paths(spark, target)

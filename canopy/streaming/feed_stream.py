"""Structured Streaming jobs for the cost feed.

The feed arrives as files of line rows (``file_name, line_no, line,
loaded_at``).  Each micro-batch is handled with ``foreachBatch`` by
:func:`canopy.sources.feed.load_feed_batch`:

* the lines of a delivery may arrive in any number of batches, with stops and
  restarts between them; a delivery is judged over all its lines that have arrived;
* every partition of the tables is written whole, from stored lines, so a batch
  repeated after a stop adds nothing;
* the stream's offsets live in the checkpoint location, so a restart resumes
  after the last committed batch.

Late bookings (old ``date``) are ordinary rows here: nothing is filtered by event time.

The rollup job keeps a table of inclusive-total changes partitioned by
``version``: version -1 holds the totals of the bookings before the stream,
and version ``n`` the credit of the bookings in batch ``n``'s partition of the costs
table, for the ids above them only.  Current totals are the per-id sum over all versions,
of which readers take merged ones where they can (:mod:`canopy.streaming.merged_totals`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canopy.operators.measures import credit_totals
from canopy.sources.feed import LOADED_SCHEMA, load_feed_batch
from canopy.sources.store import read_optional, table_exists
from canopy.sources.tables import COST_FEED
from canopy.streaming.merged_totals import add_up, merge_versions, published, widest

BASE_VERSION = -1
#: Versions that are merged into one; the same for all runs on a totals table.
MERGE_EVERY = 16


def read_feed_stream(spark: SparkSession, pattern: str, *, files_per_batch: int | None = None) -> DataFrame:
    """Stream feed line rows from Parquet files matching ``pattern`` (a path or glob)."""
    reader = spark.readStream.schema(COST_FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def start_feed_ingest(feed_stream: DataFrame, *, costs_path: str, rejects_path: str,
                      registry_path: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Append every valid delivery of the stream to the costs table exactly once.

    Rejected deliveries go to the reject (quarantine) table with their failing
    lines.  Only the earliest delivery of each file name counts.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_feed_batch(batch, batch_id, costs_path, rejects_path, registry_path)

    writer = feed_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now)
    return writer.start()


def latest_totals(spark: SparkSession, totals_path: str, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Current inclusive totals ``(id, total)``: the per-id sum of all published changes.

    NULL changes (only NULL amounts credited) keep a total NULL until a real
    amount arrives, exactly as one sum over all bookings would.
    """
    versions = published(spark, totals_path)
    if not versions:
        raise RuntimeError(f"no totals published under {totals_path}")
    return add_up(spark, [versions[span] for span in widest(versions, merge_every)])


def start_node_totals(feed_stream: DataFrame, *, costs: DataFrame, paths: DataFrame,
                      costs_path: str, rejects_path: str, registry_path: str, totals_path: str,
                      checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep every node's inclusive total current as feed deliveries stream in.

    ``costs`` are the bookings before the feed and ``paths`` the cost-center
    path table.  Version -1 credits ``costs``; each micro-batch loads its
    lines like :func:`start_feed_ingest` and publishes the credit of the
    partitions it wrote, each as a version.  :func:`latest_totals` reads the
    current figures.
    """
    spark = feed_stream.sparkSession
    paths = paths.select("id", "hierarchy")
    base = f"{totals_path}/version={BASE_VERSION}"
    if not table_exists(spark, f"{base}/_SUCCESS"):  # Spark adds this file when all rows are written
        credit_totals(costs, paths).write.mode("overwrite").parquet(base)

    def handle(batch: DataFrame, batch_id: int) -> None:
        written = load_feed_batch(batch, batch_id, costs_path, rejects_path, registry_path)
        for home in written:
            held = read_optional(spark, costs_path, LOADED_SCHEMA).where(F.col("load_id") == f"b{home}")
            credit_totals(held, paths).write.mode("overwrite").parquet(f"{totals_path}/version={home}")
        merge_versions(spark, totals_path, batch_id, written, merge_every)

    writer = feed_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now)
    return writer.start()

"""Parse and validate delivered CSV cost files held as one row per line.

The feed table has one row per delivered line: ``file_name``, ``line_no``,
``line`` and ``loaded_at``.  A *delivery* is the set of rows sharing
``(file_name, loaded_at)``.  Line 1 is the header; every other line must be a
record of exactly five comma-separated fields with double-quote quoting.

Parsing runs entirely in JVM expressions: one anchored regular expression with
possessive quantifiers (linear time, no deep backtracking on long quoted
descriptions) checks the record and captures the five fields.  Deliveries are
checked with aggregates over ``(file_name, loaded_at)`` and the status is
joined back to the lines, so no delivery is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.sources.store import append_table, read_optional
from canopy.sources.tables import COST_FEED

# One CSV field: a quoted run ("" escapes a quote) or an unquoted run without commas or quotes.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
RECORD_PATTERN = rf"^{_FIELD}(?:,{_FIELD}){{4}}\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"

BOOKING_COLUMNS = ["id", "date", "amount", "costcenterid", "description"]

LOADED_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("costcenterid", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("load_id", T.StringType()),
])

REJECTED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("load_id", T.StringType()),
])

REGISTRY_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("load_id", T.StringType()),
])


def _unquote(field: F.Column) -> F.Column:
    quoted = field.startswith('"')
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(F.length(value) > 0, value)


def parse_lines(feed: DataFrame) -> DataFrame:
    """Add typed booking fields and a ``failed`` flag to every feed row.

    One trailing carriage return is removed; header lines (``line_no = 1``) get
    ``failed = false`` and NULL fields.  A data line fails when it is not a
    five-field record, its date is not a real ``yyyy-MM-dd`` calendar date, or
    its amount is not an optional minus, digits and up to two decimals that
    fits ``decimal(18,2)``.  Empty fields are NULL and pass.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    is_data = F.col("line_no") != 1
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",({_FIELD})"), 1)
    fields = {name: _unquote(F.get("_cn_raw", i)) for i, name in enumerate(BOOKING_COLUMNS)}
    date = F.try_to_date(fields["date"], "yyyy-MM-dd")
    amount = F.when(fields["amount"].rlike(AMOUNT_PATTERN),
                    fields["amount"].try_cast(T.DecimalType(18, 2)))
    record_ok = F.col("_cn_raw").isNotNull()
    date_ok = fields["date"].isNull() | (fields["date"].rlike(DATE_PATTERN) & date.isNotNull())
    amount_ok = fields["amount"].isNull() | amount.isNotNull()
    failed = is_data & ~(record_ok & date_ok & amount_ok)
    return feed.withColumn("_cn_raw", F.when(text.rlike(RECORD_PATTERN), raw)).select(
        *feed.columns,
        is_data.alias("is_data"),
        failed.alias("failed"),
        fields["id"].alias("b_id"),
        date.alias("b_date"),
        amount.alias("b_amount"),
        fields["costcenterid"].alias("b_costcenterid"),
        fields["description"].alias("b_description"),
    )


def delivery_status(parsed: DataFrame) -> DataFrame:
    """Per delivery ``(file_name, loaded_at)``: whether it has a failing line and whether it is its file's earliest."""
    per_delivery = parsed.groupBy("file_name", "loaded_at").agg(
        F.max(F.col("failed").cast("int")).alias("_cn_bad")
    )
    first = per_delivery.groupBy("file_name").agg(F.min("loaded_at").alias("_cn_first"))
    return per_delivery.join(first, "file_name").select(
        "file_name",
        "loaded_at",
        (F.col("_cn_bad") == 1).alias("rejected"),
        (F.col("loaded_at") == F.col("_cn_first")).alias("earliest"),
    )


def malformed_lines(feed: DataFrame) -> DataFrame:
    """Every failing data line of every delivery, with the line exactly as stored."""
    return parse_lines(feed).where(F.col("failed")).select("file_name", "loaded_at", "line_no", "line")


def _as_bookings(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("b_id").alias("id"),
        F.col("b_date").alias("date"),
        F.col("b_amount").alias("amount"),
        F.col("b_costcenterid").alias("costcenterid"),
        F.col("b_description").alias("description"),
        "file_name",
        "line_no",
    )


def loadable_bookings(feed: DataFrame) -> DataFrame:
    """Typed records of each file name's earliest delivery, when it has no failing line."""
    parsed = parse_lines(feed)
    good = delivery_status(parsed).where(F.col("earliest") & ~F.col("rejected")).select(
        "file_name", "loaded_at"
    )
    return _as_bookings(parsed.where(F.col("is_data")).join(good, ["file_name", "loaded_at"], "left_semi"))


def _load_id_of(deliveries: DataFrame) -> tuple[int, str]:
    """The number of deliveries a run checks and a load id determined by them.

    No later load can have the same deliveries, so it gets another id.
    """
    row = deliveries.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("file_name", "loaded_at")).alias("h"),
    ).first()
    count = int(row["n"])
    return count, f"r{count}-{(row['h'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def _write_load(feed: DataFrame, deliveries: DataFrame, load_id: str, costs_path: str, rejects_path: str) -> None:
    """Write the bookings and rejected lines of some deliveries as the partition of one load.

    The partition is written whole, so doing it again after a stop adds nothing.
    """
    keys = ["file_name", "loaded_at"]
    parsed = parse_lines(feed)
    records = parsed.where("is_data").join(deliveries.where("accepted").select(keys), keys, "left_semi")
    rejects = parsed.where("failed").join(deliveries.where("not accepted").select(keys), keys, "left_semi")
    _as_bookings(records).write.mode("overwrite").parquet(f"{costs_path}/load_id={load_id}")
    rejects.select("file_name", "loaded_at", "line_no", "line").write.mode("overwrite").parquet(f"{rejects_path}/load_id={load_id}")


def load_feed(feed: DataFrame, costs_path: str, rejects_path: str, registry_path: str) -> list[str]:
    """Append new valid deliveries to the costs table; record rejected ones.

    A file name counts once across all runs: names in the registry are skipped,
    and among the remaining deliveries of a name only the earliest is checked.
    A load first notes down which deliveries it is about to load, then writes
    their bookings and rejected lines as partitions of its own, and registers them
    last.  A later run completes every load that was stopped in between, with the
    same deliveries, before it starts one for what has arrived since; for that
    ``feed`` must still hold them.  Returns the ids of the loads that this run
    finished.
    """
    spark = feed.sparkSession
    notes_path, finished = f"{registry_path}-started", []

    def finish(load_id: str, deliveries: DataFrame) -> None:
        _write_load(feed.join(deliveries.select("file_name", "loaded_at"), ["file_name", "loaded_at"], "left_semi"),
                    deliveries, load_id, costs_path, rejects_path)
        append_table(deliveries.repartition(1), registry_path)  # one file, so it appears whole or not at all
        finished.append(load_id)

    started = read_optional(spark, notes_path, REGISTRY_SCHEMA)
    registered = read_optional(spark, registry_path, REGISTRY_SCHEMA)
    stopped = started.select("load_id").distinct().join(registered.select("load_id"), "load_id", "left_anti").collect()
    for row in stopped:
        deliveries = started.where(F.col("load_id") == row["load_id"])
        if not deliveries.join(feed, ["file_name", "loaded_at"], "left_anti").isEmpty():
            raise ValueError(f"load {row['load_id']} was stopped and can only be completed from a feed that holds its deliveries")
        finish(row["load_id"], deliveries)

    registered = read_optional(spark, registry_path, REGISTRY_SCHEMA).select("file_name")
    statuses = delivery_status(parse_lines(feed.join(registered, "file_name", "left_anti"))).where("earliest").persist()
    try:
        count, load_id = _load_id_of(statuses)
        if count:
            deliveries = statuses.select("file_name", "loaded_at", (~F.col("rejected")).alias("accepted"), F.lit(load_id).alias("load_id"))
            append_table(deliveries.repartition(1), notes_path)
            finish(load_id, deliveries)
    finally:
        statuses.unpersist()
    return finished


LINES_SCHEMA = T.StructType([*COST_FEED, T.StructField("batch", T.LongType())])
FILES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("batch", T.LongType())])


def load_feed_batch(batch: DataFrame, batch_id: int, costs_path: str, rejects_path: str, registry_path: str) -> list[int]:
    """Take one micro-batch of feed lines into the costs table, however deliveries are spread over batches.

    All lines are stored by batch.  A file belongs to the batch that brought its
    first line, and its bookings lie in that batch's partition of the costs table.
    That partition is written again, from all lines stored by then, whenever further
    lines of one of its files arrive; as a rule that is only the new batch's own.  A
    batch that is repeated after a stop writes the same rows.  Returns the batches
    whose partitions were written.
    """
    spark = batch.sparkSession
    lines_path, files_path = f"{registry_path}-lines", f"{registry_path}-files"
    batch.select(COST_FEED.names).write.mode("overwrite").parquet(f"{lines_path}/batch={batch_id}")
    stored = read_optional(spark, lines_path, LINES_SCHEMA)
    new = stored.where(F.col("batch") == batch_id).select("file_name").distinct()
    new.write.mode("overwrite").parquet(f"{files_path}/batch={batch_id}")
    files = read_optional(spark, files_path, FILES_SCHEMA)
    homes = files.groupBy("file_name").agg(F.min("batch").alias("home"))
    written = sorted(r["home"] for r in homes.join(new, "file_name", "left_semi").select("home").distinct().collect())
    for home in written:
        members = homes.where(F.col("home") == home).select("file_name")
        batches = [r["batch"] for r in files.join(members, "file_name", "left_semi").select("batch").distinct().collect()]
        lines = stored.where(F.col("batch").isin(batches)).drop("batch").join(members, "file_name", "left_semi")
        deliveries = delivery_status(parse_lines(lines)).where("earliest").withColumn("accepted", ~F.col("rejected"))
        _write_load(lines, deliveries, f"b{home}", costs_path, rejects_path)
    return written


def redeliveries(feed: DataFrame) -> DataFrame:
    """File names delivered more than once, with first/last arrival and whether all copies agree.

    Copies agree when every ``(line_no, line)`` pair occurs in every delivery of
    the name; a delivery holds at most one line per ``line_no``, so counting the
    deliveries that hold each pair decides it exactly without comparing files
    in one task.
    """
    deliveries = feed.groupBy("file_name").agg(
        F.count_distinct("loaded_at").alias("deliveries"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).where(F.col("deliveries") >= 2)
    pair_counts = feed.groupBy("file_name", "line_no", "line").agg(
        F.count_distinct("loaded_at").alias("_cn_holders")
    )
    agreement = pair_counts.join(deliveries.select("file_name", "deliveries"), "file_name").groupBy(
        "file_name"
    ).agg(F.min(F.col("_cn_holders") == F.col("deliveries")).alias("identical"))
    return deliveries.join(agreement, "file_name").select(
        "file_name", F.col("deliveries").cast("long"), "first_loaded_at", "last_loaded_at", "identical"
    )

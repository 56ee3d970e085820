"""Keeping a stored path table current while cost centers change.

Under ``target`` lie three tables, each with a partition ``version`` per micro-batch (-1 for
the start):

* ``changes``: the change rows that arrived, in any order; of all changes to an id the one
  with the highest number counts;
* ``moved``: the ids whose rows a batch put under another parent, added or removed.  A stored path
  that holds such an id from an earlier version is void;
* ``paths``: the paths through the moved ids, as they run since.  Each starts from a stored
  path that no change has touched, so the walk covers the moved branches only.

Nothing stored is written again, and a new name alone moves nothing: names of changed ids
are looked up when the table is read.  Every partition depends on earlier ones and on its own batch
alone, so a batch that is repeated after a stop writes the same rows once more.

While changes are still missing, the rows may form loops.  Paths end at them, marked; they
fail the reading of the finished table if no later change has made them void.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canopy.operators.traverse import CycleError, extend_chains, walk_folder
from canopy.sources.store import discard, read_optional, table_exists
from canopy.sources.tables import COST_CENTER_CHANGES

START = -1
PATHS = "id string, name string, hierarchy array<string>, looped boolean"


def _store(rows: DataFrame, target: str, table: str, version: int) -> None:
    rows.write.mode("overwrite").parquet(f"{target}/{table}/version={version}")


def _read(spark: SparkSession, target: str, table: str, before: int | None = None) -> DataFrame:
    schemas = {"changes": COST_CENTER_CHANGES.simpleString()[7:-1].replace(":", " "), "moved": "id string", "paths": PATHS}
    rows = read_optional(spark, f"{target}/{table}", spark.createDataFrame([], schemas[table] + ", version int").schema)
    return rows if before is None else rows.where(F.col("version") < before)


def _latest(changes: DataFrame) -> DataFrame:
    """Per changed id its last change: ``_id``, and ``last`` with number, name, parent and whether it was removed."""
    return changes.groupBy(F.col("id").alias("_id")).agg(F.max(F.struct("change_no", "deleted", "parentid", "name")).alias("last"))


def rows_after(start: DataFrame, changes: DataFrame) -> DataFrame:
    """Cost-center rows after all ``changes``: ids with a change have one row from the last of them, or none if it removed them."""
    latest = _latest(changes)
    new = latest.where("not last.deleted").select(F.col("_id").alias("id"), "last.name", "last.parentid")
    return start.select("id", "name", "parentid").join(latest, F.col("id") == F.col("_id"), "left_anti").unionByName(new)


def _moved(start: DataFrame, earlier: DataFrame, batch: DataFrame) -> DataFrame:
    """Ids whose rows a batch of changes puts in another place, adds or removes."""
    new = _latest(batch)
    old = _latest(earlier).select(F.col("_id").alias("_old"), F.col("last").alias("before"))
    first = start.join(new, F.col("id") == F.col("_id"), "left_semi").groupBy(F.col("id").alias("_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("parentid").alias("above"))
    found = new.join(old, F.col("_id") == F.col("_old"), "left").join(first, F.col("_id") == F.col("_start"), "left")
    changed = F.col("before").isNotNull()
    rows = F.when(changed, F.when(F.col("before.deleted"), 0).otherwise(1)).otherwise(F.coalesce("rows", F.lit(0)))
    above = F.when(changed, F.col("before.parentid")).otherwise(F.col("above"))
    stays = F.when(F.col("last.deleted"), rows == 0).otherwise((rows == 1) & above.eqNullSafe(F.col("last.parentid")))
    late = changed & (F.col("before.change_no") > F.col("last.change_no"))
    return found.where(~late & ~stays).select(F.col("_id").alias("id"))


def _standing(paths: DataFrame, moved: DataFrame) -> DataFrame:
    """Stored paths none of whose ids has moved since."""
    last = moved.groupBy(F.col("id").alias("_moved")).agg(F.max("version").alias("_since"))
    steps = paths.select("version", "hierarchy", F.explode("hierarchy").alias("_step"))
    void = steps.join(last, (F.col("_step") == F.col("_moved")) & (F.col("_since") > F.col("version"))).select("version", "hierarchy").distinct()
    return paths.join(void, ["version", "hierarchy"], "left_anti")


def _extended(seeds: DataFrame, rows: DataFrame, target: str, version: int) -> None:
    """Store all chains that begin with the seeds as paths of ``version``."""
    spark, folder = rows.sparkSession, walk_folder(rows.sparkSession)
    try:
        _store(extend_chains(seeds, rows, id_col="id", parent_col="parentid", carry=["name"], folder=folder), target, "paths", version)
    finally:
        discard(spark, folder)


def _roots(rows: DataFrame) -> DataFrame:
    return rows.where("parentid is null").select("id", "name", F.array("id").alias("hierarchy"), F.lit(False).alias("looped"))


def apply_changes(start: DataFrame, batch: DataFrame, version: int, target: str) -> None:
    """Bring the path table under ``target`` up to date with one batch of changes."""
    spark = start.sparkSession
    _store(batch.select(COST_CENTER_CHANGES.names), target, "changes", version)
    changes = _read(spark, target, "changes", version + 1)
    _store(_moved(start, changes.where(F.col("version") < version), changes.where(F.col("version") == version)), target, "moved", version)
    moved = _read(spark, target, "moved", version + 1)
    rows = rows_after(start, changes)

    # The highest moved ids: roots, and those under a path that stands.
    placed = rows.join(moved.where(F.col("version") == version).select("id"), "id", "left_semi")
    parents = placed.where("parentid is not null").select(F.col("parentid").alias("id")).distinct()
    above = _standing(_read(spark, target, "paths", version).join(parents, "id", "left_semi"), moved).where("not looped")
    below = above.select(F.col("id").alias("parentid"), F.col("hierarchy").alias("_above")).join(placed, "parentid").select(
        "id", "name", F.array_append("_above", F.col("id")).alias("hierarchy"), F.array_contains("_above", F.col("id")).alias("looped"))
    _extended(_roots(placed).unionByName(below), rows, target, version)


def start_path_updates(change_stream: DataFrame, *, start: DataFrame, target: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the paths of the ``start`` rows current as changes stream in; :func:`current_paths` reads them."""
    spark = start.sparkSession
    if not table_exists(spark, f"{target}/paths/version={START}/_SUCCESS"):  # Spark adds this file when all rows are written
        _extended(_roots(start), start, target, START)

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_changes(start, batch, batch_id, target)

    writer = change_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=available_now)
    return writer.start()


def current_paths(spark: SparkSession, target: str) -> DataFrame:
    """The path table after all changes so far: ``id``, ``name`` and ``hierarchy``; a loop below a root raises ``CycleError``."""
    paths = _standing(_read(spark, target, "paths"), _read(spark, target, "moved"))
    looped = paths.where("looped").first()
    if looped:
        raise CycleError(f"chain revisits id {looped.id!r}: path {looped.hierarchy!r}")
    latest = _latest(_read(spark, target, "changes"))
    name = F.when(F.col("last").isNotNull(), F.col("last.name")).otherwise(F.col("name"))
    return paths.join(latest, F.col("id") == F.col("_id"), "left").select("id", name.alias("name"), "hierarchy")

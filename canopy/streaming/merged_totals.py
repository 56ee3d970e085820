"""Merging the versions of streamed totals, so that readers open few of them.

Every micro-batch publishes its change of the totals as a version.  After each ``every``
batches their versions are added up into one merged version, after each ``every`` merged
ones these are too, and so on.  Readers take the widest versions that there are, which are
at most ``every - 1`` of each width.

A batch may change an earlier version when late lines arrive; the merged versions over it
are then added up again.  A merged version counts once it is complete, and takes the place
of its predecessor in one step.  Until then readers use what it is made of, so a job may
stop anywhere: the stream repeats the batch and merges again.  Merged versions do not
replace their parts, which late lines may still change.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators.measures import TOTAL_TYPE
from canopy.sources.store import matching_paths, replace_table

#: Spark leaves folders of such names out when it reads the folder above them.
MERGED = "_merged"

#: Width and number of a version: the ``n``-th run of ``every ** width`` batches.
Span = tuple[int, int]


def published(spark: SparkSession, totals_path: str) -> dict[Span, str]:
    """Folders of all complete versions by what they cover; the starting totals are number -1 of width 0."""
    found = {(0, int(path.rsplit("=", 1)[1])): path for path in matching_paths(spark, f"{totals_path}/version=*")}
    for mark in matching_paths(spark, f"{totals_path}/{MERGED}/*/_current/*"):  # in order, so the newest comes last
        table, name = mark.split("/_current/")
        width, number = table.rsplit("/", 1)[1].split("-")
        found[int(width), int(number)] = f"{table}/{name}"
    return found


def widest(spans: Iterable[Span], every: int, inside: Span | None = None) -> list[Span]:
    """The spans that no other covers, of all or only of those that make up ``inside``."""
    spans = set(spans)
    if inside:
        spans = {(w, n) for w, n in spans if w < inside[0] and n // every ** (inside[0] - w) == inside[1]}
    most = max((w for w, _ in spans), default=0)
    return sorted((w, n) for w, n in spans if not any((v, n // every ** (v - w)) in spans for v in range(w + 1, most + 1)))


def add_up(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Totals per id over several versions; NULL where an id has only NULL changes."""
    changes = spark.read.schema("id string, total decimal(28,2)").parquet(*folders)
    return changes.groupBy("id").agg(F.sum("total").cast(TOTAL_TYPE).alias("total"))


def merge_versions(spark: SparkSession, totals_path: str, batch_id: int, changed: Iterable[int], every: int) -> None:
    """Merge what ``batch_id`` completes, and again what holds one of the ``changed`` versions."""
    width, stale = 1, {*changed, batch_id}
    while stale := {n // every for n in stale if (n // every + 1) * every**width <= batch_id + 1}:
        held = published(spark, totals_path)
        for number in sorted(stale):
            parts = widest(held, every, (width, number))
            if parts:
                replace_table(add_up(spark, [held[part] for part in parts]), f"{totals_path}/{MERGED}/{width}-{number}")
        width += 1

"""Numbering a tree depth first, so that every subtree is one unbroken range of numbers.

The number of a path is its place in the sorted table, where a path comes right before
those that continue it; its range ends as many places on as its subtree is large.  Stored in
this order, a subtree is a stretch of the table, and a filter on the number lets a scan
skip all other files and row groups.
"""

from __future__ import annotations

import functools
import operator
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.operators.steps import Steps


def prefixes(path_col: str):
    """All beginnings of a path, from its first element alone to the whole of it."""
    return F.transform(F.sequence(F.lit(1), F.size(path_col)), lambda k: F.slice(path_col, F.lit(1), k))


def number_subtrees(paths: DataFrame, *, id_col: str = "id", path_col: str = "hierarchy") -> DataFrame:
    """One row per distinct path: its last id, the path, ``range_start`` and ``range_end``, sorted by ``range_start``.

    ``paths`` must hold every beginning of each of its paths, as a path table from the roots does.
    """
    store = Steps(paths.sparkSession)
    sizes = paths.select(path_col).distinct().select(F.explode(prefixes(path_col)).alias(path_col)).groupBy(path_col).agg(
        F.count(F.lit(1)).alias("_size"))
    # Each sorted partition notes the places of its rows; the rows of the partitions before it are added afterwards.
    placed, _ = store(sizes.orderBy(path_col).withColumn("_at", F.monotonically_increasing_id()))
    part, before, offsets = F.shiftright("_at", 33), 0, []
    for number, count in sorted(tuple(r) for r in placed.groupBy(part.alias("part")).count().collect()):
        offsets.append((number, before))
        before += count
    starts = F.broadcast(paths.sparkSession.createDataFrame(offsets, "_part long, _before long"))
    place = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return placed.withColumn("_part", part).join(starts, "_part").select(
        F.element_at(path_col, -1).alias(id_col), path_col, place.alias("range_start"), (place + F.col("_size") - 1).alias("range_end")).orderBy("range_start")


def in_ranges_of(numbered: DataFrame, node: Any, *, id_col: str = "id") -> DataFrame:
    """The rows of a numbered table at and below ``node``, read through its ranges, one for each of its paths."""
    own = numbered.where(F.col(id_col) == F.lit(node)).select("range_start", "range_end").collect()
    return numbered.where(functools.reduce(operator.or_, (F.col("range_start").between(*r) for r in own), F.lit(False)))

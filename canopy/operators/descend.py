"""Totals carried down a structure from level to level, without listing its paths.

A parts structure can have far more paths than parts.  Questions about counts,
quantities, depth or reachability need one row per (top, id) and level only: what
reaches an id along all routes of one length is summed before it goes further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from canopy.operators.traverse import CycleError, observed_metrics, walk_folder
from canopy.operators.loops import loop_groups

#: Levels after which the structure is searched for loops; what is reached is compared with them then and at each doubling.
CHECK_LEVELS = 64


def carry_down(rows: DataFrame, *, id_col: str, parent_col: str, start: Column, factor: Column | None = None,
               per_top: bool = True) -> DataFrame:
    """One row per top, id and level: ``top``, ``id``, ``amount`` and ``level`` (tops are at 1).

    A top is an id with a row that matches ``start``.  Each step down multiplies by the
    row's ``factor`` and adds up over all routes; without one, every row counts as 1, the
    start rows included, so that ``amount`` is the number of paths.  With ``per_top`` off,
    all tops are taken together and nothing is counted, as the paths can be more than a number
    holds: ``top`` and ``amount`` are NULL.  A loop reached from a top raises :class:`CycleError`.
    """
    spark, folder = rows.sparkSession, walk_folder(rows.sparkSession)
    one = F.lit(1).cast("long")
    links = rows.where(F.col(parent_col).isNotNull()).groupBy(
        F.col(parent_col).alias("_cn_parent"), F.col(id_col).alias("_cn_child")
    ).agg(F.sum(one if factor is None else factor).alias("_cn_factor"))
    amount = F.count(F.lit(1)) if factor is None else F.lit(1).cast("double")
    if not per_top:
        amount = F.lit(None).cast("long")
    tops = rows.where(start & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(amount.alias("amount"))
    top = F.col("id") if per_top else F.lit(None).cast(rows.schema[id_col].dataType)
    found, level, check_at, loops = tops.select(top.alias("top"), "id", "amount"), 1, CHECK_LEVELS, None
    while True:
        seen = Observation()
        path = f"{folder}/level={level}"
        found.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        found = spark.read.schema(found.schema).parquet(path)
        if not observed_metrics(seen, rows=0)["rows"]:
            schema = found.schema.add("level", "integer")
            return spark.read.schema(schema).parquet(folder)
        if level >= check_at:
            # Whatever a reachable loop feeds is reached again and again, the loop's own ids included.
            if loops is None:
                loops = loop_groups(rows, id_col=id_col, parent_col=parent_col).select(F.col("id").alias("_cn_loop"))
            reached = spark.read.schema(found.schema).parquet(folder)
            looped = loops.join(reached, loops["_cn_loop"] == reached["id"], "left_semi").first()
            if looped:
                raise CycleError(f"chain revisits id {looped[0]!r}")
            check_at *= 2
        found = found.join(links, F.col("id") == F.col("_cn_parent")).groupBy("top", F.col("_cn_child").alias("id")).agg(
            F.sum(F.col("amount") * F.col("_cn_factor")).alias("amount"))
        level += 1

"""Further reports on the cost-center tree: ranges, distinct counts, differences between loads, allocation and cut-off branches.

Each takes a SparkSession and the folder holding the tables; those on paths also take ``paths``, the table
that ``controlling.bootstrap_cost_center_paths`` stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.config import fresh_folder
from canopy.operators.loops import loop_groups
from canopy.operators.measures import TOTAL_TYPE, node_sums
from canopy.operators.ranges import number_subtrees, prefixes
from canopy.operators.steps import Steps
from canopy.plans.controlling import cost_center_paths
from canopy.sources.store import replace_table
from canopy.sources.tables import read_table

#: Binary digits of the number of cells in a distinct-count sketch: an error of 0.8 % is usual, one of 5 % is out of reach.
SKETCH = 14


def _paths(spark: SparkSession, folder: str, stored: DataFrame | None) -> DataFrame:
    return cost_center_paths(read_table(spark, folder, "cost_centers")) if stored is None else stored


def subtree_ranges(spark: SparkSession, folder: str, target: str | None = None, paths: DataFrame | None = None) -> DataFrame:
    """Store the tree numbered depth first and in that order; ``ranges.in_ranges_of`` reads a subtree from it."""
    target = target or f"{fresh_folder(spark, 'ranges')}/cost_center_ranges"
    return replace_table(number_subtrees(_paths(spark, folder, paths)), target)


def node_distinct_counts(spark: SparkSession, folder: str, paths: DataFrame | None = None) -> DataFrame:
    """How many different booking ids and texts lie on each cost center and below it, within 5 %.

    Each booked cost center gets a sketch of fixed size at most; sketches merge up the paths, so a
    value met on several ways counts once.
    """
    costs = read_table(spark, folder, "costs").where("costcenterid is not null")
    sketches = costs.groupBy("costcenterid").agg(*(F.hll_sketch_agg(c, F.lit(SKETCH)).alias(c) for c in ("id", "description")))
    above = _paths(spark, folder, paths).select(F.col("id").alias("costcenterid"), F.explode("hierarchy").alias("node")).distinct()
    merged = above.join(sketches, "costcenterid").groupBy("node").agg(*(F.hll_union_agg(c).alias(c) for c in ("id", "description")))
    return merged.select(F.col("node").alias("id"), F.hll_sketch_estimate("id").alias("bookings"), F.hll_sketch_estimate("description").alias("texts"))


def subtree_snapshot_diff(spark: SparkSession, folder: str, node: str = "D500", paths: DataFrame | None = None) -> DataFrame:
    """Which bookings explain how the total of ``node`` changed from the load ``costs_earlier`` to ``costs``.

    Only bookings in the subtree are summed per id; both loads are then searched for the ids that differ.
    """
    inside = _paths(spark, folder, paths).where(F.array_contains("hierarchy", F.lit(node))).groupBy(F.col("id").alias("costcenterid")).agg(
        F.count(F.lit(1)).alias("_times"))
    loads = {name: read_table(spark, folder, table) for name, table in (("before", "costs_earlier"), ("after", "costs"))}
    zero = F.lit(0).cast(TOTAL_TYPE)
    credited = [rows.join(inside, "costcenterid").select(
        "id", *((F.col("amount") * F.col("_times") if side == name else zero).cast(TOTAL_TYPE).alias(side) for side in loads))
        for name, rows in loads.items()]
    sums = credited[0].unionByName(credited[1]).groupBy("id").agg(
        *(F.coalesce(F.sum(side), zero).cast(TOTAL_TYPE).alias(f"amount_{side}") for side in loads))
    changed, _ = Steps(spark)(sums.where("amount_before <> amount_after"))
    for side, rows in loads.items():
        held = rows.select("id").join(changed.select("id"), "id", "left_semi").distinct().withColumn(side, F.lit(True))
        changed = changed.join(held, "id", "left")
    reason = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return changed.select("id", reason.alias("reason"), "amount_before", "amount_after",
                          (F.col("amount_after") - F.col("amount_before")).cast(TOTAL_TYPE).alias("change"))


def overhead_allocation(spark: SparkSession, folder: str, paths: DataFrame | None = None) -> DataFrame:
    """Full cost of every leaf: its own bookings and an equal share of what is booked on each cost center above it.

    Shares are worked out per path, so a leaf with several paths gets one from each.
    """
    counted = _paths(spark, folder, paths).groupBy("hierarchy").agg(F.count(F.lit(1)).alias("times")).withColumn("id", F.element_at("hierarchy", -1))
    inner = counted.where("size(hierarchy) > 1").select(F.get("hierarchy", F.size("hierarchy") - 2).alias("id")).distinct()
    leaves = counted.join(inner, "id", "left_anti")
    sums = node_sums(read_table(spark, folder, "costs")).select(F.col("_cn_node").alias("id"), F.col("_cn_s").alias("own"))
    ways = leaves.select(F.col("id").alias("leaf"), F.col("times").alias("leaves"), F.explode(prefixes("hierarchy")).alias("hierarchy"))
    under = ways.groupBy("hierarchy").agg(F.sum("leaves").alias("under"))
    shares = counted.join(sums.where("own is not null"), "id").join(under, "hierarchy").select(
        "hierarchy", (F.col("own").cast("double") * F.col("times") / F.col("under")).alias("share"))
    full = ways.join(shares, "hierarchy").groupBy(F.col("leaf").alias("id")).agg(F.sum(F.col("share") * F.col("leaves")).alias("full_total"))
    own = leaves.join(sums, "id", "left").groupBy("id").agg(F.sum(F.col("own") * F.col("times")).cast(TOTAL_TYPE).alias("own_total"))
    return own.join(full, "id", "left").select("id", "own_total", F.coalesce("full_total", F.lit(0.0)).alias("full_total"))


def _all_below(seeds: DataFrame, links: DataFrame, store: Steps) -> DataFrame:
    """The ids of ``seeds`` (kind, cause, id) and everything below them, once per cause, level by level; loops end by themselves.

    The joins sort both sides: by the size of its compressed files, Spark would send all that is found through the driver on every level.
    """
    found, more = store(seeds.distinct())
    newest = found
    while more:
        below = newest.select("kind", "cause", F.col("id").alias("parentid")).join(links.hint("merge"), "parentid").select("kind", "cause", "id").distinct()
        newest, more = store(below.join(found.hint("merge"), ["kind", "cause", "id"], "left_anti"))
        found = found.unionByName(newest)
    return found


def cut_off_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Each missing parent and each loop that cuts cost centers off from the roots, with what it hides; an id counts for each of its causes."""
    rows, store = read_table(spark, folder, "cost_centers"), Steps(spark)
    links = rows.where("parentid is not null").select("id", "parentid").distinct()
    roots = rows.where("parentid is null").select(F.lit("root").alias("kind"), F.lit("").alias("cause"), "id")
    reached = _all_below(roots, links, store).select("id").hint("merge")
    missing = links.join(rows.select(F.col("id").alias("parentid")).distinct().hint("merge"), "parentid", "left_anti").select(
        F.lit("missing").alias("kind"), F.col("parentid").alias("cause"), "id")
    loops = loop_groups(rows, id_col="id", parent_col="parentid").select(F.lit("loop").alias("kind"), F.col("loop").alias("cause"), "id")
    causes, _ = store(missing.unionByName(loops))
    cut_links, _ = store(links.join(reached, "id", "left_anti"))
    found = _all_below(causes.join(reached, "id", "left_anti"), cut_links, store)
    sums = node_sums(read_table(spark, folder, "costs")).select(F.col("_cn_node").alias("id"), F.col("_cn_s").alias("own"))
    hidden = found.join(sums.hint("merge"), "id", "left").groupBy("kind", "cause").agg(F.count(F.lit(1)).alias("cut_off"), F.sum("own").cast(TOTAL_TYPE).alias("amount"))
    listed = causes.groupBy("kind", "cause").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    return listed.join(hidden.hint("merge"), ["kind", "cause"], "left").select("kind", "cause", "ids", F.coalesce("cut_off", F.lit(0)).cast("bigint").alias("cut_off"), "amount")

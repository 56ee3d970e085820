"""Cost-center jobs: paths, subtree reports, rollups, exports and data checks.

Each job takes a SparkSession and the folder holding the ``cost_centers`` and
``costs`` tables and returns a DataFrame.  Reports on paths also take ``paths``, the
table that ``bootstrap_cost_center_paths`` stored, and then follow no parent links again.  Jobs that store tables also take
the target folder; when it is not given they write to a fresh folder under the
session's warehouse root.

The path table ``(id, name, hierarchy)`` is the hub: one row per chain of
adjacency rows from a root (a row with a NULL parent) down to a node, with the
ids from the root to the node.  Everything else reads it instead of
recursing again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.config import fresh_folder
from canopy.functions.paths import (
    path_depth,
    path_element,
    path_from_json,
    path_text,
    path_to_json,
    require_json_paths,
)
from canopy.operators import measures, paths as P, validation
from canopy.operators.descend import carry_down
from canopy.operators.levels import flatten_levels
from canopy.operators.traverse import walk_chains, walked
from canopy.sources.store import replace_table
from canopy.sources.tables import read_table

DIVISION_DEPTH = 2
DEPARTMENT_DEPTH = 3


# ---------------------------------------------------------------- path building

COST_CENTER_TREE = {"id_col": "id", "parent_col": "parentid", "start": "parentid is null", "carry": ["name"], "path_col": "hierarchy"}


def cost_center_paths(rows: DataFrame) -> DataFrame:
    """Root-to-node paths of every chain from a NULL-parent row; fails on a cycle."""
    return walk_chains(rows, **COST_CENTER_TREE)


def anchored_paths(rows: DataFrame, anchor: str, *, with_parent: bool = False) -> DataFrame:
    """Paths of the chains that start at any row of ``anchor``, whatever its parent."""
    return walk_chains(rows, id_col="id", parent_col="parentid", start=F.col("id") == F.lit(anchor),
                       carry=["name"], path_col="hierarchy", prepend_start_parent=with_parent)


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cost_centers")


def _costs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "costs")


def _paths(spark: SparkSession, folder: str, stored: DataFrame | None) -> DataFrame:
    return cost_center_paths(_rows(spark, folder)) if stored is None else stored


def bootstrap_cost_center_paths(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Set-up job: store the path table, then the level table built from it.

    Both tables are replaced under ``target``; the stored path table is returned.
    A cycle reached from a root fails the walk before anything is written.
    """
    return store_paths(_rows(spark, folder), target or fresh_folder(spark, "bootstrap"))


def store_paths(rows: DataFrame, target: str) -> DataFrame:
    """Store the path table of cost-center rows and the level table built from it; return the paths."""
    with walked(rows, **COST_CENTER_TREE) as paths:
        stored = replace_table(paths, f"{target}/cost_center_paths")
    replace_table(flatten_levels(stored), f"{target}/cost_center_levels")
    return stored


def paths_from_anchor(spark: SparkSession, folder: str, anchor: str = "D500") -> DataFrame:
    """Paths of the subtree under ``anchor``, each starting at the anchor (any of its rows)."""
    return anchored_paths(_rows(spark, folder), anchor)


def paths_with_anchor_parent(spark: SparkSession, folder: str, anchor: str = "D500") -> DataFrame:
    """Paths under ``anchor`` led by the anchor row's parent, as interactive analyses show them."""
    return anchored_paths(_rows(spark, folder), anchor, with_parent=True)


def paths_from_named_root(spark: SparkSession, folder: str, root: str = "G000") -> DataFrame:
    """Paths of the tree under one root only (a NULL-parent row with id ``root``)."""
    rows = _rows(spark, folder)
    return walk_chains(rows, id_col="id", parent_col="parentid",
                       start=F.col("parentid").isNull() & (F.col("id") == F.lit(root)),
                       carry=["name"], path_col="hierarchy")


def recursive_subtree_listing(spark: SparkSession, folder: str, node: str = "D500") -> DataFrame:
    """``node`` and everything below it, walked from the raw rows without a path table."""
    return anchored_paths(_rows(spark, folder), node).select("id", "name")


# ---------------------------------------------------------------- path queries

def max_depth(spark: SparkSession, folder: str, paths: DataFrame | None = None) -> DataFrame:
    """One row: the longest root-to-node path, the root counting as 1; NULL without paths."""
    return P.max_depth(_paths(spark, folder, paths))


def cost_center_lookup_by_name(spark: SparkSession, folder: str, name: str = "Management", paths: DataFrame | None = None) -> DataFrame:
    """Stored paths of the cost centers whose name equals ``name`` exactly."""
    return _paths(spark, folder, paths).where(F.col("name") == F.lit(name))


def ancestors_of_named_node(spark: SparkSession, folder: str, name: str = "Electricity", paths: DataFrame | None = None) -> DataFrame:
    """Every element of the paths of cost centers named ``name``, with 0-based positions."""
    named = _paths(spark, folder, paths).where(F.col("name") == F.lit(name))
    return P.path_elements(named, ["id", "name"])


def subtree_inclusive(spark: SparkSession, folder: str, node: str = "D500", paths: DataFrame | None = None) -> DataFrame:
    """``node`` and everything below it, by path membership (no recursion)."""
    return P.subtree(_paths(spark, folder, paths), node).select("id", "name")


def subtree_strict(spark: SparkSession, folder: str, node: str = "D500", paths: DataFrame | None = None) -> DataFrame:
    """Everything below ``node``, without ``node`` itself, by path position."""
    return P.subtree(_paths(spark, folder, paths), node, include_self=False).select("id", "name")


def depth_below_node(spark: SparkSession, folder: str, node: str = "D500", paths: DataFrame | None = None) -> DataFrame:
    """For each path through ``node``: its 0-based position and how far the path's node lies below it."""
    return P.depth_below(_paths(spark, folder, paths), node)


def subtree_sizes(spark: SparkSession, folder: str, paths: DataFrame | None = None) -> DataFrame:
    """For every id on some path: the number of paths through it, its own included."""
    return P.subtree_sizes(_paths(spark, folder, paths))


def ancestor_pairs(spark: SparkSession, folder: str, paths: DataFrame | None = None) -> DataFrame:
    """Closure table: each path's node with every element of its path and both depths."""
    return P.ancestor_pairs(_paths(spark, folder, paths), id_col="id")


def path_strings(spark: SparkSession, folder: str, paths: DataFrame | None = None) -> DataFrame:
    """Paths as readable text, ids from the root down joined by '/'."""
    return _paths(spark, folder, paths).select("id", path_text("hierarchy", "/").alias("path_text"))


def paths_as_json_text(spark: SparkSession, folder: str, paths: DataFrame | None = None) -> DataFrame:
    """Paths as compact JSON array text for tools that exchange paths as text."""
    return _paths(spark, folder, paths).select("id", "name", path_to_json("hierarchy").alias("path_json"))


def paths_from_json_text(spark: SparkSession, folder: str, paths: DataFrame | None = None) -> DataFrame:
    """Parse JSON path text back into arrays; the input is the JSON export of the path table."""
    text = require_json_paths(paths_as_json_text(spark, folder, paths), "path_json")
    return text.select("id", "name", path_from_json("path_json").alias("hierarchy"))


def ancestor_at_levels(spark: SparkSession, folder: str, paths: DataFrame | None = None) -> DataFrame:
    """Each path's depth with its depth-2 (division) and depth-3 (department) ancestors."""
    return _paths(spark, folder, paths).select(
        "id",
        path_depth("hierarchy").alias("depth"),
        path_element("hierarchy", DIVISION_DEPTH).alias("division"),
        path_element("hierarchy", DEPARTMENT_DEPTH).alias("department"),
    )


def nodes_per_depth(spark: SparkSession, folder: str, paths: DataFrame | None = None) -> DataFrame:
    """Number of paths ending at each depth."""
    return P.depth_counts(_paths(spark, folder, paths))


def leaf_cost_centers(spark: SparkSession, folder: str, paths: DataFrame | None = None) -> DataFrame:
    """Paths whose node is no row's parent, with their depth."""
    rows = _rows(spark, folder)
    return P.leaves(_paths(spark, folder, paths), rows).select(
        "id", "name", path_depth("hierarchy").alias("depth")
    )


def export_level_table(spark: SparkSession, folder: str, target: str | None = None, paths: DataFrame | None = None) -> DataFrame:
    """Flatten the paths into level columns and replace the target table with them."""
    target = target or f"{fresh_folder(spark, 'levels')}/cost_center_levels"
    return replace_table(flatten_levels(_paths(spark, folder, paths)), target)


def flatten_levels_fixed_depth(spark: SparkSession, folder: str, depth: int = 24, paths: DataFrame | None = None) -> DataFrame:
    """Level table with exactly ``depth`` level columns; a longer path fails the job."""
    return flatten_levels(_paths(spark, folder, paths), depth=depth)


# ---------------------------------------------------------------- measures

def node_inclusive_totals(spark: SparkSession, folder: str, paths: DataFrame | None = None) -> DataFrame:
    """Entry query: the total booked on each reachable cost center and everything below it."""
    return measures.credit_totals(_costs(spark, folder), _paths(spark, folder, paths))


def monthly_node_totals(spark: SparkSession, folder: str, paths: DataFrame | None = None) -> DataFrame:
    """Inclusive totals per reachable cost center and booking month (first day of the month).

    Bookings are summed per (cost center, month) before they meet the paths,
    so the month split adds groups, not fact rows, to the explode.
    """
    costs = _costs(spark, folder).withColumn("month", F.trunc("date", "month"))
    return measures.credit_totals(costs, _paths(spark, folder, paths), by=["month"])


def strict_totals_all_nodes(spark: SparkSession, folder: str, paths: DataFrame | None = None) -> DataFrame:
    """Per id, the total booked strictly below it (its own bookings left out)."""
    return measures.credit_totals(_costs(spark, folder), _paths(spark, folder, paths), scope="strict")


def node_total_breakdown(spark: SparkSession, folder: str, paths: DataFrame | None = None) -> DataFrame:
    """Own, strict and inclusive totals side by side for every id on some path."""
    return measures.node_total_breakdown(_costs(spark, folder), _paths(spark, folder, paths))


def facts_under(spark: SparkSession, folder: str, node: str = "D500", paths: DataFrame | None = None) -> DataFrame:
    """Bookings made strictly below ``node``, once per path that reaches them."""
    return measures.facts_under(_costs(spark, folder), _paths(spark, folder, paths), node)


def sum_under(spark: SparkSession, folder: str, node: str = "D500", paths: DataFrame | None = None) -> DataFrame:
    """One row: the total booked strictly below ``node``; NULL when nothing is."""
    return measures.sum_under(_costs(spark, folder), _paths(spark, folder, paths), node)


def rollup_for_node(spark: SparkSession, folder: str, node: str = "D500", paths: DataFrame | None = None) -> DataFrame:
    """The inclusive total of ``node``; no row when nothing is credited to it."""
    return measures.rollup_for_node(_costs(spark, folder), _paths(spark, folder, paths), node)


def subtree_cost_summary(spark: SparkSession, folder: str, node: str = "D500", paths: DataFrame | None = None) -> DataFrame:
    """One row for ``node``: paths through it, bookings below it, strict and inclusive totals."""
    return measures.subtree_summary(_costs(spark, folder), _paths(spark, folder, paths), node)


def division_totals(spark: SparkSession, folder: str, paths: DataFrame | None = None) -> DataFrame:
    """Inclusive totals of every depth-2 node, named after its depth-2 path."""
    paths = _paths(spark, folder, paths)
    divisions = paths.select(path_element("hierarchy", DIVISION_DEPTH).alias("id")).where(
        F.col("id").isNotNull()).distinct()
    names = paths.where(path_depth("hierarchy") == DIVISION_DEPTH).groupBy("id").agg(
        F.min("name").alias("name"))
    totals = measures.credit_totals(_costs(spark, folder), paths)
    return divisions.join(names, "id", "left").join(totals, "id", "left").select("id", "name", "total")


def totals_for_named_nodes(spark: SparkSession, folder: str, name: str = "Management", paths: DataFrame | None = None) -> DataFrame:
    """Inclusive totals of the distinct ids whose paths carry ``name``."""
    paths = _paths(spark, folder, paths)
    named = paths.where(F.col("name") == F.lit(name)).select("id").distinct()
    totals = measures.credit_totals(_costs(spark, folder), paths)
    return named.join(totals, "id", "left").select("id", "total")


def costs_with_paths(spark: SparkSession, folder: str, target: str | None = None, paths: DataFrame | None = None) -> DataFrame:
    """BI fact table: bookings with their cost center's path, depth, division and department.

    The enriched table is written to ``target`` and returned as stored.
    """
    target = target or f"{fresh_folder(spark, 'facts')}/costs_with_paths"
    enriched = measures.facts_with_paths(_costs(spark, folder), _paths(spark, folder, paths))
    return replace_table(enriched, target)


def totals_by_division_department(spark: SparkSession, folder: str, paths: DataFrame | None = None) -> DataFrame:
    """Bookings and totals per (division, department) ancestor pair."""
    return measures.totals_by_levels(_costs(spark, folder), _paths(spark, folder, paths))


def levels_with_totals(spark: SparkSession, folder: str, target: str | None = None, paths: DataFrame | None = None) -> DataFrame:
    """Level table with each node's inclusive total; replaces the target table."""
    target = target or f"{fresh_folder(spark, 'levels')}/cost_center_levels_with_totals"
    paths = _paths(spark, folder, paths)
    totals = measures.credit_totals(_costs(spark, folder), paths)
    levels = flatten_levels(paths)
    return replace_table(levels.join(totals, "id", "left"), target)


# ---------------------------------------------------------------- data checks

def unreachable_cost_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Cost-center rows no chain from a root reaches; path reports leave them out."""
    rows = _rows(spark, folder)
    reached = carry_down(rows, id_col="id", parent_col="parentid", start=F.col("parentid").isNull(), per_top=False)
    return validation.unreachable_rows(rows, reached, id_col="id", parent_col="parentid")


def bookings_on_unknown_cost_centers(spark: SparkSession, folder: str, paths: DataFrame | None = None) -> DataFrame:
    """Bookings whose cost center is NULL or ends no path (compared exactly)."""
    known = P.reachable_ids(_paths(spark, folder, paths), out_col="_cn_known")
    costs = _costs(spark, folder)
    return costs.join(known, costs["costcenterid"] == known["_cn_known"], "left_anti")


def cost_center_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Per id: repeated rows, several parents, self parent, dangling parent, loop membership."""
    return validation.adjacency_defects(_rows(spark, folder), id_col="id", parent_col="parentid")


def cost_center_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids whose rows carry different names, NULL counting as a name."""
    return validation.name_conflicts(_rows(spark, folder))


def duplicate_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Booking rows that occur more than once in every column: likely double postings."""
    return validation.repeated_rows(_costs(spark, folder))


def reused_booking_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Booking ids carrying more than one distinct row."""
    return validation.reused_keys(_costs(spark, folder), key_col="id")


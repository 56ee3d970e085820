"""Queries over a stored path table: one row per path, the path as an id array.

None of these recurse.  Subtree questions become array predicates, which run
inside the scan's projection, and ancestor questions become one ``posexplode``.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.paths import (
    ends_at,
    path_contains,
    path_depth,
    path_element,
    path_last,
    path_position,
    strictly_below,
)


def subtree(paths: DataFrame, node: Any, *, path_col: str = "hierarchy",
            include_self: bool = True) -> DataFrame:
    """Paths through ``node``: all of them, or only those strictly below it."""
    if include_self:
        return paths.where(path_contains(path_col, node))
    return paths.where(strictly_below(path_col, node))


def path_elements(paths: DataFrame, keep: list[str], *, path_col: str = "hierarchy",
                  value_col: str = "value", pos_col: str = "pos") -> DataFrame:
    """One row per path element with its 0-based position (0 is the root)."""
    return paths.select(*keep, F.posexplode(path_col).alias(pos_col, value_col)).select(
        *keep, value_col, F.col(pos_col).cast("int").alias(pos_col)
    )


def ancestor_pairs(paths: DataFrame, *, id_col: str, path_col: str = "hierarchy",
                   ancestor_col: str = "ancestor", ancestor_depth_col: str = "ancestor_depth",
                   depth_col: str = "node_depth") -> DataFrame:
    """Closure table: each path's node paired with every element of its path, itself included.

    ``ancestor_depth`` is 1-based (1 is the root) and ``depth`` is the path length,
    so the self pair has equal depths.  The row count is the sum of path lengths.
    """
    return paths.select(
        F.col(id_col),
        F.posexplode(path_col).alias("_pos", ancestor_col),
        path_depth(path_col).alias(depth_col),
    ).select(
        id_col,
        ancestor_col,
        (F.col("_pos") + 1).cast("int").alias(ancestor_depth_col),
        depth_col,
    )


def max_depth(paths: DataFrame, *, path_col: str = "hierarchy") -> DataFrame:
    """One row with the longest path length; NULL when there are no paths."""
    return paths.agg(F.max(path_depth(path_col)).cast("int").alias("max_depth"))


def depth_counts(paths: DataFrame, *, path_col: str = "hierarchy") -> DataFrame:
    """Number of paths ending at each depth."""
    return paths.groupBy(path_depth(path_col).alias("depth")).agg(F.count(F.lit(1)).alias("paths"))


def subtree_sizes(paths: DataFrame, *, id_col: str = "id", path_col: str = "hierarchy",
                  size_col: str = "size") -> DataFrame:
    """For every id on some path, the number of paths through it (itself included).

    An id occurs at most once per path, so counting exploded elements counts paths.
    Partial aggregation keeps the root, which is on every path, from landing in
    one task.
    """
    return (
        paths.select(F.explode(path_col).alias(id_col))
        .groupBy(id_col)
        .agg(F.count(F.lit(1)).alias(size_col))
    )


def depth_below(paths: DataFrame, node: Any, *, id_col: str = "id",
                path_col: str = "hierarchy") -> DataFrame:
    """Paths through ``node`` with ``node``'s 0-based position and the node's distance below it."""
    pos = path_position(path_col, node)
    return paths.where(path_contains(path_col, node)).select(
        id_col,
        pos.alias("x_pos"),
        (path_depth(path_col) - pos - 1).cast("int").alias("levels_below"),
    )


def reachable_ids(paths: DataFrame, *, path_col: str = "hierarchy", out_col: str = "id") -> DataFrame:
    """Distinct ids that end at least one path."""
    return paths.select(path_last(path_col).alias(out_col)).distinct()


def leaves(paths: DataFrame, rows: DataFrame, *, id_col: str = "id", parent_col: str = "parentid",
           path_col: str = "hierarchy") -> DataFrame:
    """Paths whose last id is nobody's parent, compared exactly."""
    parents = rows.where(F.col(parent_col).isNotNull()).select(F.col(parent_col).alias("_cn_p")).distinct()
    return paths.join(parents, paths[id_col] == parents["_cn_p"], "left_anti")


def with_levels_of_interest(paths: DataFrame, *, path_col: str = "hierarchy",
                            depths: dict[str, int] | None = None) -> DataFrame:
    """Add the path length as ``depth`` and selected ancestors by 1-based depth."""
    depths = depths or {"division": 2, "department": 3}
    return paths.select(
        "*",
        path_depth(path_col).alias("depth"),
        *[path_element(path_col, d).alias(name) for name, d in depths.items()],
    )


def ending_at(paths: DataFrame, node: Any, *, path_col: str = "hierarchy") -> DataFrame:
    """Paths that lead to ``node``."""
    return paths.where(ends_at(path_col, node))

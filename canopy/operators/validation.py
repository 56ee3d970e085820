"""Data-quality reports on adjacency and fact tables.

Hierarchy tables arrive without keys or constraints, so path-based reports
silently drop rows on dangling parents, under loops, or booked on unknown
nodes.  These reports make those rows visible.  All comparisons are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.operators.loops import loop_groups


def unreachable_rows(rows: DataFrame, reached: DataFrame, *, id_col: str, parent_col: str) -> DataFrame:
    """Rows that end no chain from a root: their parent is set but ends no chain itself.

    ``reached`` has the column ``id``: every id that ends a chain, repeats allowed.  A
    row extends a chain exactly when its parent ends one, so an anti-join decides
    every row; repeated rows are kept.
    """
    reach = reached.select(F.col("id").alias("_cn_rid")).distinct()
    return rows.where(F.col(parent_col).isNotNull()).join(
        reach, F.col(parent_col) == F.col("_cn_rid"), "left_anti"
    )


def adjacency_defects(rows: DataFrame, *, id_col: str = "id", parent_col: str = "parentid") -> DataFrame:
    """Per id: repeated rows, distinct parents, self parent, dangling parent and loop membership.

    Only ids with at least one defect are returned.
    """
    others = [c for c in rows.columns if c not in (id_col, parent_col)]
    distinct_rows = rows.groupBy(id_col, parent_col, *others).agg(F.count(F.lit(1)).alias("_cn_copies"))
    known = rows.select(F.col(id_col).alias("_cn_known")).distinct()
    flagged = distinct_rows.join(known, F.col(parent_col) == F.col("_cn_known"), "left").select(
        id_col,
        parent_col,
        (F.col("_cn_copies") > 1).alias("_cn_rep"),
        (F.col(parent_col) == F.col(id_col)).alias("_cn_self"),
        (F.col(parent_col).isNotNull() & F.col("_cn_known").isNull()).alias("_cn_dangling"),
    )
    per_id = flagged.groupBy(id_col).agg(
        F.max("_cn_rep").alias("repeated"),
        F.count_distinct(parent_col).cast("long").alias("parent_count"),
        F.coalesce(F.max("_cn_self"), F.lit(False)).alias("self_parent"),
        F.max("_cn_dangling").alias("dangling_parent"),
    )
    loops = loop_groups(rows, id_col=id_col, parent_col=parent_col).select(F.col("id").alias("_cn_loop"))
    out = per_id.join(loops, F.col(id_col) == F.col("_cn_loop"), "left").select(
        id_col, "repeated", "parent_count", "self_parent", "dangling_parent",
        F.col("_cn_loop").isNotNull().alias("in_loop"),
    )
    return out.where(
        F.col("repeated") | (F.col("parent_count") > 1) | F.col("self_parent")
        | F.col("dangling_parent") | F.col("in_loop")
    )


def name_conflicts(rows: DataFrame, *, id_col: str = "id", name_col: str = "name") -> DataFrame:
    """Ids whose rows carry two or more different names (NULL counts as a name)."""
    pairs = rows.select(id_col, name_col).distinct()
    return (
        pairs.groupBy(id_col)
        .agg(
            F.count(F.lit(1)).alias("_cn_variants"),
            F.sort_array(F.collect_list(name_col)).alias("names"),
            F.max(F.col(name_col).isNull()).alias("has_null"),
        )
        .where(F.col("_cn_variants") >= 2)
        .select(id_col, "names", "has_null")
    )


def repeated_rows(rows: DataFrame, *, count_col: str = "copies") -> DataFrame:
    """Distinct rows occurring at least twice, compared on every column (NULL equals NULL)."""
    return (
        rows.groupBy(*rows.columns)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) >= 2)
    )


def reused_keys(rows: DataFrame, *, key_col: str = "id") -> DataFrame:
    """Keys carrying more than one distinct row, with the variant and row counts.

    Two partial-aggregation steps: distinct rows first, then per key.
    """
    return (
        rows.groupBy(*rows.columns)
        .agg(F.count(F.lit(1)).alias("_cn_rows"))
        .groupBy(key_col)
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_cn_rows").cast("long").alias("rows"))
        .where(F.col("variants") >= 2)
    )

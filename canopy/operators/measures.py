"""Roll facts up a hierarchy through stored paths.

A fact booked on node ``n`` is credited to every element of every path that
ends at ``n`` (inclusive totals), or to every element but the last (strict
totals).  The facts table is by far the largest input, so every measure first
sums facts per node: that aggregation combines map-side (a hot node such as a
shared-services cost center sends one partial row per task, not all of its
bookings) and shrinks the fact side to one row per node before any join or
explode.  Exploding then costs nodes x depth rows instead of facts x depth.
Sums and maxima survive this re-association; a distinct count would not.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.config import broadcast_limit
from canopy.functions.paths import path_contains, path_depth, path_last, strictly_below

TOTAL_TYPE = "decimal(28,2)"

_NODE = "_cn_node"
_N = "_cn_n"
_S = "_cn_s"


def node_sums(facts: DataFrame, *, node_col: str = "costcenterid", amount_col: str = "amount",
              by: Sequence[str] = ()) -> DataFrame:
    """Per booked node (and ``by`` values): number of fact rows and the sum of their non-NULL amounts."""
    return (
        facts.where(F.col(node_col).isNotNull())
        .groupBy(F.col(node_col).alias(_NODE), *by)
        .agg(F.count(F.lit(1)).alias(_N), F.sum(amount_col).alias(_S))
    )


def _credited(facts: DataFrame, paths: DataFrame, *, node_col: str, amount_col: str,
              id_col: str, path_col: str, how: str = "inner", by: Sequence[str] = ()) -> DataFrame:
    sums = node_sums(facts, node_col=node_col, amount_col=amount_col, by=by)
    return paths.select(F.col(id_col).alias("_cn_pid"), F.col(path_col).alias("_cn_path")).join(
        sums, F.col("_cn_pid") == F.col(_NODE), how
    )


def credit_totals(facts: DataFrame, paths: DataFrame, *, scope: str = "inclusive",
                  node_col: str = "costcenterid", amount_col: str = "amount",
                  id_col: str = "id", path_col: str = "hierarchy",
                  total_col: str = "total", total_type: str = TOTAL_TYPE,
                  by: Sequence[str] = ()) -> DataFrame:
    """Total per credited id (and per value of the fact columns ``by``, e.g. a month).

    ``scope="inclusive"`` credits a booking to every id on its paths,
    ``"strict"`` to every id above the booked node.  Ids credited only NULL
    amounts get a NULL total; ids credited nothing do not appear.
    """
    credited = _credited(facts, paths, node_col=node_col, amount_col=amount_col,
                         id_col=id_col, path_col=path_col, by=by)
    if scope == "inclusive":
        elements = F.col("_cn_path")
    elif scope == "strict":
        elements = F.slice(F.col("_cn_path"), 1, F.array_size("_cn_path") - 1)
    else:
        raise ValueError(f"unknown scope {scope!r}")
    return (
        credited.select(F.explode(elements).alias(id_col), *by, F.col(_S))
        .groupBy(id_col, *by)
        .agg(F.sum(_S).cast(total_type).alias(total_col))
    )


def node_total_breakdown(facts: DataFrame, paths: DataFrame, *, node_col: str = "costcenterid",
                         amount_col: str = "amount", id_col: str = "id",
                         path_col: str = "hierarchy", total_type: str = TOTAL_TYPE) -> DataFrame:
    """Own, strict and inclusive totals side by side for every id on any path."""
    credited = _credited(facts, paths, node_col=node_col, amount_col=amount_col,
                         id_col=id_col, path_col=path_col, how="left")
    exploded = credited.select(
        F.posexplode("_cn_path").alias("_cn_pos", id_col),
        (F.array_size("_cn_path") - 1).alias("_cn_last"),
        F.col(_S),
    )
    own = F.when(F.col("_cn_pos") == F.col("_cn_last"), F.col(_S))
    strict = F.when(F.col("_cn_pos") < F.col("_cn_last"), F.col(_S))
    return exploded.groupBy(id_col).agg(
        F.sum(own).cast(total_type).alias("own_total"),
        F.sum(strict).cast(total_type).alias("strict_total"),
        F.sum(_S).cast(total_type).alias("inclusive_total"),
    )


def facts_under(facts: DataFrame, paths: DataFrame, node: Any, *, node_col: str = "costcenterid",
                id_col: str = "id", path_col: str = "hierarchy") -> DataFrame:
    """Fact rows booked strictly below ``node``, once per path that reaches them."""
    below = paths.where(strictly_below(path_col, node)).select(F.col(id_col).alias("_cn_pid"))
    return facts.join(below, facts[node_col] == below["_cn_pid"], "inner").select(facts.columns)


def sum_under(facts: DataFrame, paths: DataFrame, node: Any, *, node_col: str = "costcenterid",
              amount_col: str = "amount", id_col: str = "id", path_col: str = "hierarchy",
              total_type: str = TOTAL_TYPE) -> DataFrame:
    """Exactly one row: the strict total of ``node`` (NULL when nothing is below it)."""
    below = paths.where(strictly_below(path_col, node))
    credited = _credited(facts, below, node_col=node_col, amount_col=amount_col,
                         id_col=id_col, path_col=path_col)
    return credited.agg(F.sum(_S).cast(total_type).alias("total"))


def rollup_for_node(facts: DataFrame, paths: DataFrame, node: Any, *,
                    node_col: str = "costcenterid", amount_col: str = "amount",
                    id_col: str = "id", path_col: str = "hierarchy",
                    total_type: str = TOTAL_TYPE) -> DataFrame:
    """The inclusive total of ``node`` as ``(id, total)``; no row when nothing is credited."""
    through = paths.where(path_contains(path_col, node))
    credited = _credited(facts, through, node_col=node_col, amount_col=amount_col,
                         id_col=id_col, path_col=path_col)
    id_type = paths.schema[id_col].dataType
    return credited.groupBy(F.lit(node).cast(id_type).alias(id_col)).agg(
        F.sum(_S).cast(total_type).alias("total")
    )


def subtree_summary(facts: DataFrame, paths: DataFrame, node: Any, *,
                    node_col: str = "costcenterid", amount_col: str = "amount",
                    id_col: str = "id", path_col: str = "hierarchy",
                    total_type: str = TOTAL_TYPE) -> DataFrame:
    """One row: paths through ``node``, bookings strictly below it, strict and inclusive totals."""
    through = paths.where(path_contains(path_col, node))
    credited = _credited(facts, through, node_col=node_col, amount_col=amount_col,
                         id_col=id_col, path_col=path_col, how="left")
    below = path_last("_cn_path") != F.lit(node)
    return credited.agg(
        F.count(F.lit(1)).alias("subtree_rows"),
        F.coalesce(F.sum(F.when(below, F.col(_N))), F.lit(0)).cast("long").alias("strict_rows"),
        F.sum(F.when(below, F.col(_S))).cast(total_type).alias("strict_total"),
        F.sum(_S).cast(total_type).alias("inclusive_total"),
    )


# Fact rows per node above which a node's facts are spread over several join tasks.
DEFAULT_HOT_FACT_ROWS = 5_000_000


def _hot_nodes(facts: DataFrame, node_col: str, hot_rows: int) -> DataFrame | None:
    """Nodes booked more than ``hot_rows`` times, with a bucket count each.

    At most ``facts / hot_rows`` nodes qualify, so the list is bounded by
    construction; the scan reads only the node column and combines map-side.
    """
    counts = (facts.where(F.col(node_col).isNotNull()).groupBy(F.col(node_col).alias("_cn_hot"))
              .count().where(F.col("count") > hot_rows).collect())
    if not counts:
        return None
    spark = facts.sparkSession
    schema = f"_cn_hot {facts.schema[node_col].dataType.simpleString()}, _cn_b int"
    return spark.createDataFrame([(r["_cn_hot"], -(-r["count"] // hot_rows)) for r in counts], schema)


def facts_with_paths(facts: DataFrame, paths: DataFrame, *, node_col: str = "costcenterid",
                     id_col: str = "id", path_col: str = "hierarchy",
                     hot_rows: int = DEFAULT_HOT_FACT_ROWS) -> DataFrame:
    """Each fact joined to every path ending at its node, with depth, division and department.

    This is the one place whole fact rows meet the path table.  The path side
    is usually small enough to broadcast, judged by its measured size.  When it
    is not, a node booked more than ``hot_rows`` times would put all of its
    facts into one join task: such nodes get their facts spread over several
    salt values and their path rows repeated once per salt, so each task gets
    a slice.  Other nodes join unsalted.
    """
    p = paths.select(
        F.col(id_col).alias("_cn_pid"),
        F.col(path_col).alias("hierarchy"),
        path_depth(path_col).alias("depth"),
        F.get(path_col, 1).alias("division"),
        F.get(path_col, 2).alias("department"),
    )
    out = [*[facts[c] for c in facts.columns], "hierarchy", "depth", "division", "department"]
    size = p.agg(F.sum(F.aggregate("hierarchy", F.lit(64), lambda total, x: total + 16 + F.octet_length(x.cast("string"))))).first()[0] or 0
    if size <= broadcast_limit(facts.sparkSession):
        return facts.join(F.broadcast(p), facts[node_col] == p["_cn_pid"], "inner").select(*out)
    hot = _hot_nodes(facts, node_col, hot_rows)
    if hot is None:
        return facts.join(p, facts[node_col] == p["_cn_pid"], "inner").select(*out)
    salted_facts = facts.join(F.broadcast(hot), facts[node_col] == F.col("_cn_hot"), "left").withColumn(
        "_cn_fs", F.coalesce(F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns],
                                               F.monotonically_increasing_id()), F.col("_cn_b")),
                             F.lit(0).cast("long"))).drop("_cn_hot", "_cn_b")
    salted_paths = p.join(F.broadcast(hot), p["_cn_pid"] == F.col("_cn_hot"), "left").withColumn(
        "_cn_ps", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("_cn_b"), F.lit(1)).cast("long") - 1))
    ).drop("_cn_hot", "_cn_b")
    cond = (salted_facts[node_col] == salted_paths["_cn_pid"]) & (F.col("_cn_fs") == F.col("_cn_ps"))
    return salted_facts.join(salted_paths, cond, "inner").select(
        *[salted_facts[c] for c in facts.columns], "hierarchy", "depth", "division", "department")


def totals_by_levels(facts: DataFrame, paths: DataFrame, *, node_col: str = "costcenterid",
                     amount_col: str = "amount", id_col: str = "id", path_col: str = "hierarchy",
                     total_type: str = TOTAL_TYPE) -> DataFrame:
    """Bookings and totals per (division, department) pair, NULL being a group of its own.

    Same groups and figures as grouping the fact-with-path rows, but computed
    from per-node sums so whole fact rows never cross the join.
    """
    credited = _credited(facts, paths, node_col=node_col, amount_col=amount_col,
                         id_col=id_col, path_col=path_col)
    return (
        credited.select(
            F.get("_cn_path", 1).alias("division"),
            F.get("_cn_path", 2).alias("department"),
            F.col(_N),
            F.col(_S),
        )
        .groupBy("division", "department")
        .agg(F.sum(_N).cast("long").alias("bookings"), F.sum(_S).cast(total_type).alias("total"))
    )

"""High-level hierarchy API: the operations a controlling or BI team reaches for.

Every function takes and returns DataFrames.  Column names are keyword
parameters defaulting to ``id`` / ``parentid`` / ``name`` / ``hierarchy`` and
the fact columns ``costcenterid`` / ``amount``, so the same calls work for org
charts (``emp_id`` / ``manager_id``) or parts structures
(``part_id`` / ``assembly_id``).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.paths import path_contains
from canopy.operators import measures
from canopy.operators import paths as P
from canopy.operators.levels import flatten_levels
from canopy.operators.traverse import walk_chains

__all__ = [
    "materialize_paths", "descendants", "max_depth", "lookup", "ancestors", "subtree",
    "facts_under", "sum_under", "rollup", "flatten_levels",
]


def materialize_paths(nodes: DataFrame, roots: Any | Sequence[Any] | None = None, *, id_col: str = "id",
                      parent_col: str = "parentid", carry: Sequence[str] = ("name",),
                      path_col: str = "hierarchy", method: str = "join",
                      include_anchor_parent: bool = False) -> DataFrame:
    """Root-to-node paths ``(id, name, hierarchy)`` of every node reachable from ``roots``.

    Without ``roots`` every row with a NULL parent is a root.  With ``roots``
    the walk starts at every row of those ids, whatever their parent, and the
    paths start there (or one level higher with ``include_anchor_parent``).
    A cycle reached from a root fails the walk.
    """
    if roots is None:
        start = F.col(parent_col).isNull()
    else:
        values = list(roots) if isinstance(roots, (list, tuple, set)) else [roots]
        start = F.col(id_col).isin(values)
    carry = [c for c in carry if c in nodes.columns]
    return walk_chains(nodes, id_col=id_col, parent_col=parent_col, start=start, carry=carry,
                       path_col=path_col, prepend_start_parent=include_anchor_parent, method=method)


def descendants(nodes: DataFrame, node: Any, *, id_col: str = "id", parent_col: str = "parentid",
                carry: Sequence[str] = ("name",), method: str = "join") -> DataFrame:
    """``node`` and everything below it, walked from the adjacency rows (no stored paths)."""
    carry = [c for c in carry if c in nodes.columns]
    walked = materialize_paths(nodes, node, id_col=id_col, parent_col=parent_col, carry=carry,
                               method=method)
    return walked.select(id_col, *carry)


def max_depth(paths: DataFrame, *, path_col: str = "hierarchy") -> DataFrame:
    """One row: the longest path, the root counting as 1 (NULL without paths)."""
    return P.max_depth(paths, path_col=path_col)


def lookup(paths: DataFrame, cond: Column) -> DataFrame:
    """Stored paths whose row matches ``cond``, e.g. ``F.col("name") == "Management"``."""
    return paths.where(cond)


def ancestors(paths: DataFrame, cond: Column | None = None, *, id_col: str = "id",
              keep: Sequence[str] = ("name",), path_col: str = "hierarchy") -> DataFrame:
    """One row per path element of the matching paths: ``value`` and its 0-based ``pos``."""
    chosen = paths if cond is None else paths.where(cond)
    keep = [id_col, *[c for c in keep if c in paths.columns and c != id_col]]
    return P.path_elements(chosen, keep, path_col=path_col)


def subtree(paths: DataFrame, node: Any, *, include_self: bool = True,
            path_col: str = "hierarchy") -> DataFrame:
    """Paths through ``node`` (with ``include_self``) or strictly below it."""
    return P.subtree(paths, node, path_col=path_col, include_self=include_self)


def facts_under(facts: DataFrame, paths: DataFrame, node: Any, *, include_self: bool = False,
                node_col: str = "costcenterid", id_col: str = "id",
                path_col: str = "hierarchy") -> DataFrame:
    """Fact rows booked below ``node`` (and on it with ``include_self``), once per path."""
    if not include_self:
        return measures.facts_under(facts, paths, node, node_col=node_col, id_col=id_col, path_col=path_col)
    through = paths.where(path_contains(path_col, node)).select(F.col(id_col).alias("_cn_pid"))
    return facts.join(through, facts[node_col] == through["_cn_pid"], "inner").select(facts.columns)


def sum_under(facts: DataFrame, paths: DataFrame, node: Any, *, node_col: str = "costcenterid",
              amount_col: str = "amount", id_col: str = "id", path_col: str = "hierarchy") -> DataFrame:
    """Exactly one row: the total of the facts strictly below ``node`` (NULL when none)."""
    return measures.sum_under(facts, paths, node, node_col=node_col, amount_col=amount_col,
                              id_col=id_col, path_col=path_col)


def rollup(facts: DataFrame, paths: DataFrame, node: Any | None = None, *, scope: str = "inclusive",
           node_col: str = "costcenterid", amount_col: str = "amount", id_col: str = "id",
           path_col: str = "hierarchy") -> DataFrame:
    """``(id, total)`` per credited node, or for ``node`` only (no row when nothing is credited)."""
    if node is not None and scope == "inclusive":
        return measures.rollup_for_node(facts, paths, node, node_col=node_col, amount_col=amount_col,
                                        id_col=id_col, path_col=path_col)
    totals = measures.credit_totals(facts, paths, scope=scope, node_col=node_col, amount_col=amount_col,
                                    id_col=id_col, path_col=path_col)
    return totals if node is None else totals.where(F.col(id_col) == F.lit(node))


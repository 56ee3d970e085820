"""Built-in Spark expressions for working with stored paths.

A path is an ``array`` of ids that starts at the root and ends with the node
itself.  Every helper here is a plain column expression, so it stays inside
whole-stage code generation and can be pushed around by Catalyst.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_depth(path: str | Column) -> Column:
    """Number of elements, i.e. the node's depth with the root at 1 (NULL for a NULL path)."""
    return F.array_size(_col(path)).cast("int")


def path_last(path: str | Column) -> Column:
    """The path's last element: the node the path leads to."""
    return F.element_at(_col(path), -1)


def path_element(path: str | Column, depth: int) -> Column:
    """The element at a 1-based depth, NULL past the end (never an index error)."""
    return F.get(_col(path), depth - 1)


def path_position(path: str | Column, value: Any) -> Column:
    """0-based position of ``value`` in the path, NULL when it does not occur.

    Spark's ``array_position`` is 1-based and returns 0 for a missing element.
    """
    pos = F.array_position(_col(path), F.lit(value))
    return F.when(pos > 0, pos - 1).cast("int")


def path_contains(path: str | Column, value: Any) -> Column:
    """True when ``value`` is anywhere on the path, the node itself included."""
    return F.array_contains(_col(path), F.lit(value))


def ends_at(path: str | Column, value: Any) -> Column:
    """True when the path leads to ``value``."""
    return path_last(path) == F.lit(value)


def strictly_below(path: str | Column, value: Any) -> Column:
    """True when ``value`` is on the path but is not its last element.

    Written with ``array_position`` rather than by exploding the path, so the
    filter stays a single projection-free predicate.
    """
    pos = F.array_position(_col(path), F.lit(value))
    return (pos >= 1) & (pos < F.array_size(_col(path)))


def path_text(path: str | Column, sep: str = "/") -> Column:
    """The ids from the root down joined by ``sep``, written unchanged."""
    return F.array_join(_col(path), sep)


def path_to_json(path: str | Column) -> Column:
    """The path as compact JSON array text, e.g. ``["G000","D500"]``."""
    return F.to_json(_col(path))


#: A JSON array of strings or of whole numbers, from the first to the last character.
JSON_PATHS = {
    "string": r"""^\s*+\[\s*+(?:"(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"\s*+(?:,\s*+(?=")|(?=\])))*+\]\s*+\z""",
    "bigint": r"""^\s*+\[\s*+(?:-?(?:0|[1-9][0-9]*+)\s*+(?:,\s*+(?=[-0-9])|(?=\])))*+\]\s*+\z""",
}


def is_json_path(text: str | Column, element_type: str = "string") -> Column:
    """Whether the whole text is one JSON array of ``element_type``; false for NULL.

    The JSON parser itself stops at the end of the first value and ignores what follows.
    """
    return F.coalesce(_col(text).rlike(JSON_PATHS[element_type]), F.lit(False))


def path_from_json(text: str | Column, element_type: str = "string") -> Column:
    """Parse JSON array text into a typed path; malformed text raises when the column is read."""
    parsed = F.from_json(_col(text), f"array<{element_type}>", {"mode": "FAILFAST"})
    return F.when(is_json_path(text, element_type), parsed).otherwise(
        F.raise_error(_malformed(text)).cast(f"array<{element_type}>"))


def require_json_paths(rows: DataFrame, text: str, element_type: str = "string") -> DataFrame:
    """The same rows; the job fails on malformed text whichever columns it reads."""
    fail = F.raise_error(_malformed(text)).cast("boolean")
    return rows.where(F.when(is_json_path(text, element_type), F.lit(True)).otherwise(fail))


def _malformed(text: str | Column) -> Column:
    return F.concat(F.lit("malformed JSON path: "), F.coalesce(_col(text), F.lit("NULL")))

"""Flatten paths into ``level1..levelN`` columns, the layout BI tools expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.paths import path_depth, path_element


def flatten_levels(paths: DataFrame, *, id_col: str = "id", path_col: str = "hierarchy",
                   depth: int | None = None, prefix: str = "level") -> DataFrame:
    """One row per path: ``id_col`` then one column per depth, NULL past the path's end.

    Without ``depth`` the width follows the data: one aggregate returns the
    longest path length (a single number) and the select is generated from it.
    With no paths the result has the columns ``id_col`` and ``level1`` only.

    With ``depth`` the schema is fixed and no job runs up front; a path longer
    than ``depth`` makes the query fail when it runs instead of being truncated.
    """
    element_type = paths.schema[path_col].dataType.elementType
    if depth is None:
        longest = paths.agg(F.max(path_depth(path_col))).first()[0]
        depth = int(longest) if longest else 1
    else:
        # A filter, because Spark keeps filters whichever columns are read later.
        message = F.concat(F.lit(f"path longer than {depth} levels at id "), F.coalesce(F.col(id_col).cast("string"), F.lit("NULL")))
        paths = paths.where(F.when(path_depth(path_col) > depth, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    levels = [path_element(path_col, i).cast(element_type).alias(f"{prefix}{i}") for i in range(1, depth + 1)]
    return paths.select(F.col(id_col), *levels)

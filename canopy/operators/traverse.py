"""Chain walking: turn adjacency rows into one path per chain of rows.

A *chain* is a list of rows ``r1..rk`` where ``r1`` satisfies a start condition
(for example "has no parent", or "is the anchor node") and every later row's
parent column equals the previous row's id.  The walk returns one row per chain:
the id and carried columns of its last row, and the list of ids from the first
row down to the last.  Repeated rows and nodes with several parents therefore
yield one path per route, exactly like ``WITH RECURSIVE ... UNION ALL``.

Execution is a breadth-first loop: each round joins the frontier (the paths
found last) with the adjacency rows and finds the paths one level deeper.

* each round's output is written as Parquet under the session's checkpoint
  folder (``spark.checkpoint.dir``) and read back, so lineage stays one round
  deep, a lost executor costs one round, and the finished path table is one
  file scan with real size statistics for the joins that consume it;
* the write job also observes the round's row count, an estimate of the new
  frontier's size and whether any row closed a cycle;
* the frontier is broadcast only when that measured size is under the session's
  broadcast threshold; otherwise both sides shuffle on the join key and
  adaptive execution splits skewed partitions;
* parents with a very large fan-out are salted: their rows are spread over
  several buckets and the matching frontier rows are replicated per bucket, so
  no single task receives all children of a hot parent.

The loop stops when a round finds no path.  A chain that
would hold an id twice raises :class:`CycleError`; nothing is truncated
silently.
"""

from __future__ import annotations

import contextlib
import math
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from py4j.protocol import Py4JJavaError

from canopy.config import broadcast_limit, ensure_checkpoint_dir
from canopy.sources.store import discard

_ID = "_cn_id"
_PARENT = "_cn_parent"
_KEY = "_cn_key"
_PATH = "_cn_path"
_CYCLE = "_cn_cycle"
_DEPTH = "_cn_depth"
_SALT = "_cn_salt"
_LSALT = "_cn_lsalt"
_BUCKETS = "_cn_buckets"
_HEAD = "_cn_head"
_FROM = "_cn_from"
_TO = "_cn_to"

# Rows per parent above which a parent's children are spread over buckets.
DEFAULT_HOT_FANOUT = 200_000


class CycleError(RuntimeError):
    """A chain reached from a start row would hold one id twice."""


def _carry_name(i: int) -> str:
    return f"_cn_c{i}"


def walk_chains(
    rows: DataFrame,
    *,
    id_col: str,
    parent_col: str,
    start: Column | str,
    carry: Sequence[str] = (),
    path_col: str = "hierarchy",
    prepend_start_parent: bool = False,
    hot_fanout: int = DEFAULT_HOT_FANOUT,
    method: str = "join",
    max_level: int = 10_000,
    folder: str | None = None,
    period: tuple[str, str] | None = None,
) -> DataFrame:
    """Return one row per chain of ``rows`` that begins at a row matching ``start``.

    Output columns are ``id_col``, the ``carry`` columns of the chain's last row,
    and ``path_col``: an array of ids from the chain's first row to its last.
    With ``prepend_start_parent`` the first row's parent (when not NULL) is put
    in front of the path, which shows a subtree one level above its anchor.

    ``period`` names the columns with the first and the last day on which a row is
    valid.  Then only rows that are all valid on some common day form a chain, and the
    output gets the first and last such day in columns of the same names.

    ``method="join"`` (the default) runs the round loop described above; its
    jobs run while it is called and the returned DataFrame reads the stored
    rounds, from a new folder under the checkpoint folder or from ``folder``.  ``method="recursive_sql"`` returns a lazy Spark SQL
    ``WITH RECURSIVE`` query instead (planned as ``UnionLoop``, one level per
    iteration): it needs no checkpoint folder but is bound by the session's
    ``spark.sql.cteRecursionRowLimit`` and by ``max_level`` levels, and a cycle
    fails the query through ``raise_error`` when it runs.
    """
    if method == "recursive_sql" and period is None:
        return _walk_sql(rows, id_col=id_col, parent_col=parent_col, start=start, carry=carry,
                         path_col=path_col, prepend_start_parent=prepend_start_parent, max_level=max_level)
    if method != "join":
        raise ValueError(f"unknown method {method!r}")
    spark = rows.sparkSession
    folder = folder or walk_folder(spark)
    carry = [c for c in carry if c != id_col]
    carried = [F.col(c).alias(_carry_name(i)) for i, c in enumerate(carry)]
    carry_cols = [_carry_name(i) for i in range(len(carry))]

    span = [F.col(c).alias(n) for c, n in zip(period or (), (_FROM, _TO))]
    edges = rows.where(F.col(parent_col).isNotNull()).select(
        F.col(id_col).alias(_ID), F.col(parent_col).alias(_PARENT), *carried, *span
    )
    hot = _hot_parents(edges, hot_fanout)
    if hot is not None:
        edges = edges.join(F.broadcast(hot.withColumnRenamed(_KEY, _PARENT)), _PARENT, "left").withColumn(
            _SALT,
            F.coalesce(
                F.pmod(F.xxhash64(F.col(_ID), F.monotonically_increasing_id()), F.col(_BUCKETS).cast("long")),
                F.lit(0).cast("long"),
            ),
        ).drop(_BUCKETS)

    seed_cols = [F.col(id_col).alias(_ID), *carried, F.array(F.col(id_col)).alias(_PATH),
                 F.lit(False).alias(_CYCLE), *span]
    if prepend_start_parent:
        seed_cols.append(F.col(parent_col).alias(_HEAD))

    id_type = rows.schema[id_col].dataType
    limit = broadcast_limit(spark)
    advance = _Advance(edges, hot, carry_cols, prepend_start_parent, dated=period is not None)
    seed = rows.where(start).select(*seed_cols)
    if period is not None:
        seed = seed.where(F.col(_FROM) <= F.col(_TO))
    schema = _rounds(seed, advance, id_type, folder, limit)

    # All rounds read as one Parquet table: one scan, with real size statistics.
    paths = spark.read.schema(schema).parquet(folder)
    path = F.col(_PATH)
    if prepend_start_parent:
        path = F.when(F.col(_HEAD).isNull(), path).otherwise(F.concat(F.array(F.col(_HEAD)), path))
    return paths.select(
        F.col(_ID).alias(id_col),
        *[F.col(_carry_name(i)).alias(c) for i, c in enumerate(carry)],
        path.alias(path_col),
        *[F.col(n).alias(c) for c, n in zip(period or (), (_FROM, _TO))],
    )


def extend_chains(prefixes: DataFrame, rows: DataFrame, *, id_col: str, parent_col: str, carry: Sequence[str] = (),
                  path_col: str = "hierarchy", loop_col: str = "looped", folder: str | None = None) -> DataFrame:
    """Continue given chains of ``rows`` downwards; return them and all chains that begin with one of them.

    ``prefixes`` has the same columns as the result: ``id_col``, the ``carry`` columns, ``path_col`` and
    ``loop_col``.  A chain that comes back to an id it holds ends there with ``loop_col`` true instead of
    failing, for callers whose rows are still changing.
    """
    spark = rows.sparkSession
    folder = folder or walk_folder(spark)
    carried = [(c, _carry_name(i)) for i, c in enumerate(carry)]
    edges = rows.where(F.col(parent_col).isNotNull()).select(
        F.col(id_col).alias(_ID), F.col(parent_col).alias(_PARENT), *(F.col(c).alias(n) for c, n in carried))
    seed = prefixes.select(F.col(id_col).alias(_ID), *(F.col(c).alias(n) for c, n in carried), F.col(path_col).alias(_PATH), F.col(loop_col).alias(_CYCLE))
    advance = _Advance(edges, None, [n for _, n in carried], False)
    schema = _rounds(seed, advance, rows.schema[id_col].dataType, folder, broadcast_limit(spark), end_loops=True)
    return spark.read.schema(schema).parquet(folder).select(
        F.col(_ID).alias(id_col), *(F.col(n).alias(c) for c, n in carried), F.col(_PATH).alias(path_col), F.col(_CYCLE).alias(loop_col))


def _rounds(seed: DataFrame, advance: _Advance, id_type: T.DataType, folder: str, limit: int, end_loops: bool = False) -> T.StructType:
    """Store the start rows and every further round in ``folder`` until one is empty; return the schema.

    The start rows are stored first, so the first join, like every later one, is planned
    from a measured frontier size.
    """
    depth = 1
    level, stats = _materialize(seed, id_type, depth=depth, path=f"{folder}/round={depth}")
    while stats["rows"]:
        depth += 1
        frontier = level.where(~F.col(_CYCLE)) if end_loops else level
        level, stats = _materialize(advance(frontier, broadcast=0 <= stats["bytes"] <= limit), id_type,
                                    depth=depth, path=f"{folder}/round={depth}")
        if not end_loops:
            _raise_on_cycle(level, stats)
    return level.schema


def walk_folder(spark: SparkSession) -> str:
    """A new folder for the rounds of one walk."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/canopy-walk-{uuid.uuid4().hex}"


@contextlib.contextmanager
def walked(rows: DataFrame, **options) -> Iterator[DataFrame]:
    """The result of :func:`walk_chains`, whose stored rounds are deleted at the end.

    For jobs that store a copy of the paths of their own.
    """
    folder = walk_folder(rows.sparkSession)
    try:
        yield walk_chains(rows, folder=folder, **options)
    finally:
        discard(rows.sparkSession, folder)


def _hot_parents(edges: DataFrame, hot_fanout: int) -> DataFrame | None:
    """Parents whose edge count exceeds ``hot_fanout``, with a bucket count each.

    At most ``edges / hot_fanout`` keys qualify, so the list is bounded by
    construction and safe to bring to the driver and broadcast back.
    """
    counts = edges.groupBy(_PARENT).count().where(F.col("count") > hot_fanout).collect()
    if not counts:
        return None
    spark = edges.sparkSession
    key_type = edges.schema[_PARENT].dataType
    schema = T.StructType([T.StructField(_KEY, key_type), T.StructField(_BUCKETS, T.IntegerType())])
    data = [(r[_PARENT], int(math.ceil(r["count"] / hot_fanout))) for r in counts]
    return spark.createDataFrame(data, schema)


def _store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` and, unlike a checkpointed
    RDD, gives the optimizer file sizes to plan joins with, column pruning and
    pushed-down filters.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def observed_metrics(seen: Observation, **empty: int) -> dict:
    """Observed metrics, or ``empty`` when the optimizer removed the observed plan.

    Spark drops an observed node whose input is provably empty, and then no
    metrics arrive; that only happens for zero rows.
    """
    try:
        return dict(seen.get)
    except Py4JJavaError:
        return dict(empty)


def _materialize(level: DataFrame, id_type: T.DataType, *, depth: int, path: str) -> tuple[DataFrame, dict]:
    """Store one round and observe its row count, cycle flag and size.

    The figures are gathered by an ``Observation`` during the write job
    itself, so a round costs one job.
    """
    if isinstance(id_type, T.StringType):
        payload = F.aggregate(F.col(_PATH), F.lit(0).cast("long"), lambda acc, x: acc + F.octet_length(x))
    else:
        payload = F.lit(0).cast("long")
    seen = Observation(f"canopy-round-{uuid.uuid4().hex}")
    stored = _store(level.observe(
        seen,
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col(_CYCLE).cast("int")).alias("cyc"),
        F.sum(payload).alias("payload"),
    ), path)
    row = observed_metrics(seen, rows=0, cyc=0, payload=0)
    count = int(row["rows"])
    return stored, {"rows": count, "cycle": bool(row["cyc"]), "bytes": int(row["payload"] or 0) + count * (16 * depth + 64)}


def _raise_on_cycle(level: DataFrame, stats: dict) -> None:
    if stats["cycle"]:
        bad = level.where(F.col(_CYCLE)).select(_ID, _PATH).first()
        raise CycleError(f"chain revisits id {bad[0]!r}: path {list(bad[1])!r}")


class _Advance:
    """Builds each round's plan: the frontier joined with the adjacency rows.

    Column expressions are created once per walk and reused by every round,
    which keeps the per-round Python work to a handful of DataFrame calls.
    """

    def __init__(self, edges: DataFrame, hot: DataFrame | None, carry_cols: list[str],
                 prepend_start_parent: bool, dated: bool = False) -> None:
        self.edges = edges
        self.hot = hot
        self.keep = [F.col(_ID).alias(_KEY), F.col(_PATH).alias("_cn_prefix")]
        if prepend_start_parent:
            self.keep.append(F.col(_HEAD))
        self.cond = F.col(_KEY) == F.col(_PARENT)
        if dated:
            self.keep += [F.col(_FROM).alias("_cn_above_from"), F.col(_TO).alias("_cn_above_to")]
            self.cond = self.cond & (F.greatest("_cn_above_from", _FROM) <= F.least("_cn_above_to", _TO))
        if hot is not None:
            self.salt = F.explode(F.sequence(F.lit(0).cast("long"),
                                             F.coalesce(F.col(_BUCKETS), F.lit(1)).cast("long") - 1))
            self.cond = self.cond & (F.col(_LSALT) == F.col(_SALT))
        repeats = F.coalesce(F.array_contains(F.col("_cn_prefix"), F.col(_ID)), F.lit(False))
        self.out = [F.col(_ID), *[F.col(c) for c in carry_cols],
                    F.array_append(F.col("_cn_prefix"), F.col(_ID)).alias(_PATH), repeats.alias(_CYCLE)]
        if dated:
            self.out += [F.greatest("_cn_above_from", _FROM).alias(_FROM), F.least("_cn_above_to", _TO).alias(_TO)]
        if prepend_start_parent:
            self.out.append(F.col(_HEAD))

    def __call__(self, frontier: DataFrame, *, broadcast: bool) -> DataFrame:
        left = frontier.select(*self.keep)
        if self.hot is not None:
            left = left.join(F.broadcast(self.hot), _KEY, "left").withColumn(_LSALT, self.salt).drop(_BUCKETS)
        if broadcast:
            left = F.broadcast(left)
        return left.join(self.edges, self.cond, "inner").select(*self.out)


def _walk_sql(rows: DataFrame, *, id_col: str, parent_col: str, start: Column, carry: Sequence[str],
              path_col: str, prepend_start_parent: bool, max_level: int) -> DataFrame:
    """The same walk as one recursive common table expression."""
    carry = [c for c in carry if c != id_col]
    names = [_ID, *[_carry_name(i) for i in range(len(carry))], _PATH]
    seed_cols = [F.col(id_col).alias(_ID), *[F.col(c).alias(_carry_name(i)) for i, c in enumerate(carry)],
                 F.array(F.col(id_col)).alias(_PATH)]
    if prepend_start_parent:
        seed_cols.append(F.col(parent_col).alias(_HEAD))
        names.append(_HEAD)
    seed = rows.where(start).select(*seed_cols)
    edges = rows.where(F.col(parent_col).isNotNull()).select(
        F.col(id_col).alias(_ID), F.col(parent_col).alias(_PARENT),
        *[F.col(c).alias(_carry_name(i)) for i, c in enumerate(carry)])
    step_cols = [f"e.{_ID}", *[f"e.{_carry_name(i)}" for i in range(len(carry))],
                 f"CASE WHEN array_contains(w.{_PATH}, e.{_ID}) "
                 f"THEN raise_error(concat('chain revisits id ', CAST(e.{_ID} AS STRING))) "
                 f"ELSE array_append(w.{_PATH}, e.{_ID}) END"]
    if prepend_start_parent:
        step_cols.append(f"w.{_HEAD}")
    query = (
        f"WITH RECURSIVE walk({', '.join(names)}) MAX RECURSION LEVEL {int(max_level)} AS ("
        f" SELECT * FROM {{seed}}"
        f" UNION ALL"
        f" SELECT {', '.join(step_cols)} FROM walk w JOIN {{edges}} e ON e.{_PARENT} = w.{_ID}"
        f") SELECT * FROM walk"
    )
    paths = rows.sparkSession.sql(query, seed=seed, edges=edges)
    path = F.col(_PATH)
    if prepend_start_parent:
        path = F.when(F.col(_HEAD).isNull(), path).otherwise(F.concat(F.array(F.col(_HEAD)), path))
    return paths.select(
        F.col(_ID).alias(id_col),
        *[F.col(_carry_name(i)).alias(c) for i, c in enumerate(carry)],
        path.alias(path_col),
    )

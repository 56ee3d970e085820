"""Session settings the library reads: where to checkpoint and where to write tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.canopy.warehouse"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, wiring ``spark.checkpoint.dir`` in if needed.

    Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which needs a
    folder every executor can reach.  The folder is taken from the session;
    without one it lies in the folder for job output.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(_conf(spark, CHECKPOINT_CONF) or f"{warehouse_root(spark)}/checkpoints")
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when the caller names none."""
    root = _conf(spark, WAREHOUSE_CONF) or _conf(spark, "spark.sql.warehouse.dir")
    if not root:
        raise RuntimeError(f"set {WAREHOUSE_CONF} to a shared folder for job output")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, never used folder for one run of a job, under the warehouse root."""
    return f"{warehouse_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def broadcast_limit(spark: SparkSession) -> int:
    """Largest estimated size in bytes the library broadcasts; -1 disables broadcasting."""
    raw = _conf(spark, "spark.sql.autoBroadcastJoinThreshold") or "10485760"
    raw = raw.strip().lower()
    scale = 1
    for suffix, factor in (("kb", 1 << 10), ("mb", 1 << 20), ("gb", 1 << 30), ("k", 1 << 10),
                           ("m", 1 << 20), ("g", 1 << 30), ("b", 1)):
        if raw.endswith(suffix):
            raw, scale = raw[: -len(suffix)], factor
            break
    return int(float(raw) * scale)

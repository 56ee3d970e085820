"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from canopy.config import ensure_checkpoint_dir


def staging_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one intermediate result under ``spark.checkpoint.dir``."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Store ``rows`` once and read them back, which also cuts their lineage."""
    folder = staging_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)

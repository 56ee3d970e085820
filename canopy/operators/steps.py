"""Intermediate tables of jobs that work in steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from canopy.operators.traverse import observed_metrics, walk_folder


class Steps:
    """Stores intermediate tables in a new shared folder, which cuts their lineage, and counts their rows in the same job."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.folder, self.number = spark, walk_folder(spark), 0

    def __call__(self, rows: DataFrame, condition: str = "true") -> tuple[DataFrame, int]:
        """The stored rows, and how many of them meet ``condition``."""
        self.number += 1
        seen, path = Observation(), f"{self.folder}/step={self.number}"
        rows.observe(seen, F.count_if(F.expr(condition)).alias("n")).write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path), observed_metrics(seen, n=0)["n"]

"""Writing and reading result tables.

``replace_table`` swaps a table's rows and schema for a new result, the way a
set-up job rebuilds its derived tables; ``append_table`` adds rows; ``read_stored`` reads
what is current.

A table that is replaced keeps each version in a folder of its own.  An empty file in
``_current``, created once all rows are stored, makes a version the current one.  A job
that stops at any point thus leaves the table as it was, readers that have begun keep
their files, and rows are written once.  Old versions stay until the storage's
own retention removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKS = "_current"


def _located(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    files, place = _located(spark, path)
    return files.exists(place)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders whose paths match ``pattern``, in order."""
    files, place = _located(spark, pattern)
    return sorted(status.getPath().toString() for status in files.globStatus(place) or [])


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made for itself."""
    files, place = _located(spark, path)
    files.delete(place, True)


def table_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete versions of a replaced table, the current one last."""
    files, marks = _located(spark, f"{path.rstrip('/')}/{MARKS}")
    if not files.exists(marks):
        return []
    return [f"{path.rstrip('/')}/{name}" for name in sorted(status.getPath().getName() for status in files.listStatus(marks))]


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds the table's current files: its last version, or ``path`` where it was never replaced."""
    return (table_versions(spark, path) or [path])[-1]


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the current version of the table at ``path``; return the stored table.

    ``df`` may read the table that it replaces.  Of two jobs that replace a table at the same
    time, one wins whole.
    """
    spark, versions = df.sparkSession, table_versions(df.sparkSession, path)
    number = int(versions[-1].rsplit("/", 1)[1].split("-")[0]) + 1 if versions else 1
    name = f"{number:08d}-{uuid.uuid4().hex}"
    folder = f"{path.rstrip('/')}/{name}"
    try:
        df.write.parquet(folder)
    except BaseException:
        discard(spark, folder)
        raise
    files, mark = _located(spark, f"{path.rstrip('/')}/{MARKS}/{name}")
    files.create(mark, False).close()
    return spark.read.parquet(folder)


def append_table(df: DataFrame, path: str) -> None:
    """Append the rows of ``df`` to the table at ``path``, creating it if needed."""
    df.write.mode("append").parquet(current_folder(df.sparkSession, path))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of the table at ``path``."""
    return spark.read.parquet(current_folder(spark, path))


def read_optional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` when it does not exist yet."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(current_folder(spark, path))

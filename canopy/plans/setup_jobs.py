"""Set-up from exported files, drill-down from stored paths, and repair of misspelt references.

Joins with all cost-center ids carry the hint ``merge``.  Spark would judge them by their size in
compressed files and could send far larger tables through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.config import fresh_folder
from canopy.operators.measures import TOTAL_TYPE, credit_totals, node_sums
from canopy.plans.controlling import store_paths
from canopy.sources.store import replace_table
from canopy.sources.tables import COST_CENTERS, COSTS, read_csv, read_table


def bootstrap_from_csv(spark: SparkSession, folder: str, target: str | None = None, line_breaks: bool = True) -> DataFrame:
    """Set up all tables from ``cost_centers.csv`` and ``costs.csv``; return the inclusive totals.

    Paths, levels and bookings are stored under ``target``, where the nightly refresh
    can keep them current.  State with ``line_breaks`` off that no text holds line breaks; many tasks then
    share a file.  A set-up that was stopped is run again.
    """
    target = target or fresh_folder(spark, "bootstrap-csv")
    paths = store_paths(read_csv(spark, f"{folder}/cost_centers.csv", COST_CENTERS, line_breaks), target)
    booked = f"{target}/costs/load_id=booked"  # one partition of the table that feed loads add to
    read_csv(spark, f"{folder}/costs.csv", COSTS, line_breaks).write.mode("overwrite").parquet(booked)
    return credit_totals(spark.read.schema(COSTS).parquet(booked), paths)


def cost_drilldown(paths: DataFrame, costs: DataFrame) -> DataFrame:
    """What each cost center contributes to the total of the one above it, from stored paths.

    One row per pair of ids that follow each other on some path; a path's first id has no parent.
    """
    credited = paths.select("id", "hierarchy").join(node_sums(costs), F.col("id") == F.col("_cn_node"), "left")
    steps = credited.select(F.posexplode("hierarchy").alias("_at", "id"), "hierarchy", "_cn_s")
    steps = steps.select(F.when(F.col("_at") > 0, F.get("hierarchy", F.col("_at") - 1)).alias("parentid"), "id", "_cn_s")
    pairs = steps.groupBy("parentid", "id").agg(F.sum("_cn_s").cast(TOTAL_TYPE).alias("total"))
    above = pairs.groupBy(F.col("id").alias("parentid")).agg(F.sum("total").alias("_above"))
    share = F.when(F.col("_above") != 0, F.col("total").cast("double") / F.col("_above").cast("double"))
    return pairs.join(above, "parentid", "left").select("parentid", "id", "total", share.alias("share"))


def _loosely(reference: Column) -> Column:
    """A reference without outer spaces and with A to Z in lower case."""
    return F.translate(F.trim(reference), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _broken_references(centers: DataFrame, costs: DataFrame) -> DataFrame:
    """References that name no cost center, per table: ``source``, ``reference``, ``rows`` and the ``amount`` booked on it."""
    none = F.lit(None).cast(TOTAL_TYPE)
    found = centers.groupBy(F.col("parentid").alias("reference")).agg(F.count(F.lit(1)).alias("rows"), F.first(none).alias("amount")).select(
        F.lit("cost_centers").alias("source"), "*")
    found = found.unionByName(costs.groupBy(F.col("costcenterid").alias("reference")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").cast(TOTAL_TYPE).alias("amount")).select(F.lit("costs").alias("source"), "*"))
    return found.where("reference is not null").join(
        centers.select("id").distinct().hint("merge"), F.col("reference") == F.col("id"), "left_anti")


def _clear_matches(centers: DataFrame) -> DataFrame:
    """Loose forms that belong to a single cost center, as ``_key``, with its id."""
    return centers.select("id").distinct().groupBy(_loosely(F.col("id")).alias("_key")).agg(
        F.min("id").alias("corrected_id"), F.count(F.lit(1)).alias("_n")).where("_n = 1").hint("merge")


def cost_center_reference_repair(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """References that name no cost center but match exactly one loosely; corrected tables go to ``target``.

    A match ignores outer spaces and the case of A to Z.
    """
    target = target or fresh_folder(spark, "repaired")
    centers, costs = read_table(spark, folder, "cost_centers"), read_table(spark, folder, "costs")
    repairs = _broken_references(centers, costs).join(_clear_matches(centers), _loosely(F.col("reference")) == F.col("_key")).select(
        "source", "reference", "corrected_id", "rows", "amount")
    repairs = replace_table(repairs, f"{target}/repairs")
    for name, table, column in (("cost_centers", centers, "parentid"), ("costs", costs, "costcenterid")):
        own = repairs.where(F.col("source") == name).select(F.col("reference").alias("_broken"), "corrected_id")
        fixed = table.join(own, F.col(column) == F.col("_broken"), "left").withColumn(column, F.coalesce("corrected_id", column))
        replace_table(fixed.select(table.columns), f"{target}/{name}")
    return repairs


def _nearby(text: Column) -> Column:
    """Hashes of a text and of all it becomes by leaving out one character; texts one typing error apart share one."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda k: F.xxhash64(F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.length(text)))))
    return F.array_distinct(F.array_append(F.when(F.length(text) > 0, shorter).otherwise(F.array().cast("array<bigint>")), F.xxhash64(text)))


def cost_center_reference_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For each broken reference without a clear correction, the cost centers at most one typing error away.

    Outer spaces and the case of A to Z don't count.  Only texts that share a shortened form are compared.
    """
    centers, costs = read_table(spark, folder, "cost_centers"), read_table(spark, folder, "costs")
    broken = _broken_references(centers, costs).withColumn("_loose", _loosely(F.col("reference")))
    open_ones = broken.join(_clear_matches(centers), F.col("_loose") == F.col("_key"), "left_anti")
    texts = open_ones.select("_loose").distinct().select("_loose", F.explode(_nearby(F.col("_loose"))).alias("_form"))
    ids = centers.select("id").distinct().select("id", _loosely(F.col("id")).alias("_id_loose"))
    ids = ids.select("id", "_id_loose", F.explode(_nearby(F.col("_id_loose"))).alias("_form"))
    near = texts.join(ids.hint("merge"), "_form").where(F.levenshtein("_loose", "_id_loose", 1).between(0, 1)).groupBy("_loose").agg(
        F.array_sort(F.collect_set("id")).alias("candidates"))
    return open_ones.join(near.hint("merge"), "_loose").select("source", "reference", "candidates", "rows")

"""Counts and quantities carried down a structure without listing its paths."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from canopy.operators import descend
from canopy.operators.traverse import CycleError
from canopy.plans import org_chart, parts
from canopy.sources.tables import EMPLOYEES, PART_LINKS


def test_millions_of_paths_but_few_parts(spark, scratch):
    layers, width = 9, 7
    rows = [("P", "p", None)] + [(f"0-{i}", "n", "P") for i in range(width)]
    rows += [(f"{d}-{i}", "n", f"{d - 1}-{j}") for d in range(1, layers) for i in range(width) for j in range(width)]
    folder = os.path.join(scratch, "layered")
    spark.createDataFrame(rows, PART_LINKS).write.parquet(f"{folder}/part_links.parquet")
    uses = {r.part_id: (r.uses, r.products) for r in parts.bom_usage_counts(spark, folder).collect()}
    assert uses[f"{layers - 1}-0"] == (width ** (layers - 1), 1) and len(uses) == 1 + layers * width
    assert parts.bom_max_depth(spark, folder).first()[0] == layers + 1
    assert parts.bom_unreachable_parts(spark, folder).count() == 0


def test_more_paths_than_a_number_holds(spark, scratch):
    # Eleven levels below the top, every row listed 100 times: 100^11 paths.
    staff = [(1, "top", None, "t")] + [(k, "n", k - 1, "t") for k in range(2, 13) for _ in range(100)] + [(50, "cut off", 99, "t")]
    folder = os.path.join(scratch, "many-chains")
    spark.createDataFrame(staff, EMPLOYEES).write.parquet(f"{folder}/employees.parquet")
    spark.createDataFrame([(f"P{e}", n, m and f"P{m}") for e, n, m, _ in staff], PART_LINKS).write.parquet(f"{folder}/part_links.parquet")
    assert [tuple(r) for r in org_chart.org_unreachable_employees(spark, folder).collect()] == [(50, "cut off", 99, "t")]
    assert [tuple(r) for r in parts.bom_unreachable_parts(spark, folder).collect()] == [("P50", "cut off", "P99")]
    assert parts.bom_max_depth(spark, folder).first()[0] == 12


def test_quantities_multiply_and_add_up(spark):
    rows = spark.createDataFrame([("P", None, 5.0), ("P", None, 5.0), ("A", "P", 2.0), ("A", "P", 1.0), ("B", "A", 0.5), ("B", "P", 4.0), ("Z", "B", 0.0)],
                                 "part string, above string, quantity double")
    found = descend.carry_down(rows, id_col="part", parent_col="above", start=F.col("above").isNull(), factor=F.col("quantity"))
    assert {r.id: r.q for r in found.where("level > 1").groupBy("id").agg(F.sum("amount").alias("q")).collect()} == {"A": 3.0, "B": 5.5, "Z": 0.0}


def test_reachable_loop_fails_and_others_are_ignored(spark, monkeypatch):
    monkeypatch.setattr(descend, "CHECK_LEVELS", 3)
    options = {"id_col": "part", "parent_col": "above", "start": F.col("above").isNull()}
    away = [("P", None), ("A", "P"), ("B", "A"), ("C", "B"), ("X", "Y"), ("Y", "X")]
    assert descend.carry_down(spark.createDataFrame(away, "part string, above string"), **options).count() == 4
    with pytest.raises(CycleError):
        descend.carry_down(spark.createDataFrame([*away, ("X", "A")], "part string, above string"), **options)


def test_a_loop_below_the_first_check_fails_too(spark, scratch, monkeypatch):
    monkeypatch.setattr(descend, "CHECK_LEVELS", 3)
    chain = [("i0", None, "p0", 1)] + [(f"i{k}", f"p{k - 1}", f"p{k}", 2) for k in range(1, 9)] + [("i9", "p8", "p7", 1)]
    folder = os.path.join(scratch, "late-loop")
    items = spark.createDataFrame(chain, "item_id string, assembly_id string, part_id string, quantity int")
    items.withColumn("quantity", F.col("quantity").cast("decimal(12,3)")).write.parquet(f"{folder}/bom_items.parquet")
    with pytest.raises(CycleError):
        parts.bom_quantity_explosion(spark, folder).count()

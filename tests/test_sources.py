"""CSV loading and table replace/append."""

from __future__ import annotations

import datetime
import decimal
import os

import pytest
from pyspark.sql import types as T

from canopy.sources.store import append_table, read_optional, replace_table
from canopy.sources.tables import COST_CENTERS, read_csv

COSTS_CSV = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("costcenterid", T.StringType()),
    T.StructField("description", T.StringType()),
])


def _write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_csv_with_bom_crlf_and_empty_parent(spark, scratch):
    # A small cost-center export made up for the test: BOM, CRLF line ends, no final newline.
    path = _write(os.path.join(scratch, "csv-ok"), "nodes.csv",
                  "﻿id,name,parentid\r\nS01000,Group,\r\nS01100,Management,S01000\r\n0042,Zeros,S01000")
    rows = {r["id"]: r for r in read_csv(spark, path, COST_CENTERS).collect()}
    assert set(rows) == {"S01000", "S01100", "0042"}
    assert rows["S01000"]["parentid"] is None
    assert rows["0042"]["name"] == "Zeros"


def test_csv_typed_costs(spark, scratch):
    path = _write(os.path.join(scratch, "csv-costs"), "costs.csv",
                  "id,date,amount,costcenterid,description\r\n1,2021-02-01,10,S01000,Rent\r\n"
                  "2,2021-02-02,-1.50,S01100,Credit")
    rows = sorted(read_csv(spark, path, COSTS_CSV).collect())
    assert rows[0]["date"] == datetime.date(2021, 2, 1)
    assert rows[1]["amount"] == decimal.Decimal("-1.50")


def test_csv_malformed_date_fails(spark, scratch):
    path = _write(os.path.join(scratch, "csv-bad"), "costs.csv",
                  "id,date,amount,costcenterid,description\n1,31.02.2021,10,S01000,x\n")
    with pytest.raises(Exception):
        read_csv(spark, path, COSTS_CSV).collect()


def test_many_tasks_share_a_csv_file_without_line_breaks(spark, scratch):
    # Made up for the test, with quotes, commas and empty fields.
    lines = ["id,name,parentid", *(f'{k},"N ""{k}"", é",' if k % 3 else f'{k},"",{k - 1}' for k in range(5000))]
    path = _write(os.path.join(scratch, "csv-split"), "nodes.csv", "\r\n".join(lines))
    whole = read_csv(spark, path, COST_CENTERS)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
        split = read_csv(spark, path, COST_CENTERS, line_breaks=False)
        assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 8
        assert sorted(split.collect(), key=str) == sorted(whole.collect(), key=str)
        # Corrupted on purpose: a text that goes on in the next line, a missing field.
        for name, record in (("open", '1,"two\nlines","x'), ("short", "1,x")):
            bad = _write(os.path.join(scratch, "csv-split-bad"), f"{name}.csv", "\n".join(["id,name,parentid", record, "2,y,1"]))
            with pytest.raises(Exception):
                read_csv(spark, bad, COST_CENTERS, line_breaks=False).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_replace_and_append(spark, scratch):
    path = os.path.join(scratch, "tables", "t")
    first = spark.createDataFrame([("a", "A", None)], COST_CENTERS)
    assert replace_table(first, path).count() == 1
    second = spark.createDataFrame([("b", "B", "a"), ("c", "C", "a")], COST_CENTERS)
    assert sorted(r["id"] for r in replace_table(second, path).collect()) == ["b", "c"]
    append_table(first, path)
    assert sorted(r["id"] for r in read_optional(spark, path, COST_CENTERS).collect()) == ["a", "b", "c"]
    assert read_optional(spark, os.path.join(scratch, "tables", "missing"), COST_CENTERS).count() == 0

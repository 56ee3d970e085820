"""The 26-node cost-center sample and one booking per node, built in memory for tests."""

from __future__ import annotations

import datetime
import decimal

from pyspark.sql import DataFrame, SparkSession

from canopy.sources.tables import COST_CENTERS, COSTS

# (id, parent, own amount) of the sample tree; ragged, leaves at depth 3 and 4.
NODES = [
    ("S01000", None, 10),
    ("S01100", "S01000", 100), ("S02000", "S01000", 100), ("S03000", "S01000", 100), ("S04000", "S01000", 100),
    ("S02200", "S02000", 1000), ("S02300", "S02000", 1000), ("S04100", "S04000", 1000), ("1100", "S01100", 1000),
    ("3100", "S03000", 1000), ("3200", "S03000", 1000), ("3300", "S03000", 1000),
    ("3400", "S03000", 1000), ("3500", "S03000", 1000), ("3600", "S03000", 1000),
    ("2210", "S02200", 10000), ("2220", "S02200", 10000), ("2230", "S02200", 10000),
    ("2310", "S02300", 10000), ("2320", "S02300", 10000), ("2330", "S02300", 10000),
    ("4110", "S04100", 10000), ("4120", "S04100", 10000), ("4130", "S04100", 10000),
    ("4210", "S04100", 1000), ("4220", "S04100", 1000),
]
NAMES = {"2210": "Electricity", "S01100": "Management", "1100": "Management"}


def nodes(spark: SparkSession) -> DataFrame:
    rows = [(i, NAMES.get(i, f"Cost center {i}"), p) for i, p, _ in NODES]
    return spark.createDataFrame(rows, COST_CENTERS)


def facts(spark: SparkSession) -> DataFrame:
    rows = [(str(n + 1), datetime.date(2021, 2, 1 + n % 28), decimal.Decimal(a), i, f"booking {n + 1}")
            for n, (i, _, a) in enumerate(NODES)]
    return spark.createDataFrame(rows, COSTS)

"""Table schemas and readers for the controlling data model.

Every reader takes a folder argument and reads ``<folder>/<table>.parquet``
with Spark's vectorized Parquet reader, so filters and column selections made
later reach the scan (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COST_CENTERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("parentid", T.StringType()),
])

COSTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("costcenterid", T.StringType()),
    T.StructField("description", T.StringType()),
])

COST_FEED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

EMPLOYEES = T.StructType([
    T.StructField("emp_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("manager_id", T.LongType()),
    T.StructField("title", T.StringType()),
])

PART_LINKS = T.StructType([
    T.StructField("part_id", T.StringType()),
    T.StructField("part_name", T.StringType()),
    T.StructField("assembly_id", T.StringType()),
])

COST_CENTER_PERIODS = T.StructType([
    *COST_CENTERS,
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])

COST_CENTER_CHANGES = T.StructType([
    T.StructField("change_no", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    *COST_CENTERS,
    T.StructField("deleted", T.BooleanType()),
])

BOM_ITEMS = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("assembly_id", T.StringType()),
    T.StructField("part_id", T.StringType()),
    T.StructField("quantity", T.DecimalType(12, 3)),
])

SCHEMAS = {
    "cost_centers": COST_CENTERS,
    "costs": COSTS,
    "cost_feed": COST_FEED,
    "employees": EMPLOYEES,
    "part_links": PART_LINKS,
    "costs_earlier": COSTS,
    "cost_center_periods": COST_CENTER_PERIODS,
    "cost_center_changes": COST_CENTER_CHANGES,
    "bom_items": BOM_ITEMS,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the data model from ``folder`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """Load comma-separated text with one header line into a typed table.

    Columns count by position, and the schema is explicit (never inferred).  An empty
    field is NULL, a pair of double quotes an empty text.  Quoted text may hold commas,
    line breaks and doubled quotes.  Nothing is trimmed, and a malformed record fails
    the read instead of turning into NULL.

    Text with line breaks forces one task to read a whole file.  With ``line_breaks`` off, every
    line is a record and many tasks share a file; a quote that is still open at the end of a line then fails the read.
    """
    # The null value is one that no field holds: Spark would otherwise read "" as NULL too.
    rows = spark.read.csv(path, schema=schema, sep=",", header=True, mode="FAILFAST", encoding="UTF-8", multiLine=line_breaks,
                          quote='"', escape='"', nullValue="\x00NULL", dateFormat="yyyy-MM-dd",
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    if line_breaks:
        return rows
    # Spark would take the text up to the line's end, so the lines are checked beside the read; none is kept.
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    broken = F.when(quotes % 2 != 0, F.raise_error(F.concat(F.lit("quote left open in line: "), F.substring("value", 1, 200))).cast("boolean"))
    checked = spark.read.text(path).where(F.coalesce(broken, F.lit(False)))
    return rows.unionByName(checked.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)))

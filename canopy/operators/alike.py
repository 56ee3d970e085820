"""Finding assemblies with the same contents, down to the last part.

The structure is worked through from the bottom up.  An assembly is judged once all assemblies in it are: each
of them then goes by the smallest id of those alike to it, so equal contents are equal lists of
ids and quantities.  A list is compared by a fingerprint that doesn't depend on its order: the number of its entries
and the sums of two 60-bit slices of their SHA-256 hashes.  It is summed like any total, so no
parts list is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.operators.steps import Steps


def alike_assemblies(items: DataFrame, *, assembly_col: str = "assembly_id", part_col: str = "part_id", quantity_col: str = "quantity") -> DataFrame:
    """Every assembly that is in no loop and holds none: ``assembly_id`` and ``group_id``, the smallest id of those alike to it."""
    store = Steps(items.sparkSession)
    items = items.where(F.col(assembly_col).isNotNull()).groupBy(F.col(assembly_col).alias("assembly_id"), F.col(part_col).alias("part")).agg(
        F.sum(quantity_col).alias("quantity"))
    assemblies = items.select(F.col("assembly_id").alias("part"), F.lit(True).alias("open")).distinct()
    left, size = store(items.join(assemblies, "part", "left").select("assembly_id", "part", "quantity", F.coalesce("open", F.lit(False)).alias("open")))
    rounds = []
    while size:
        entries = left.groupBy("assembly_id", "part").agg(F.sum("quantity").alias("quantity"), F.max("open").alias("open"))
        entry = F.sha2(F.concat_ws("\0", F.octet_length("part").cast("string"), F.col("part").cast("string"), F.col("quantity").cast("string")), 256)
        slices = [F.conv(F.substring(entry, at, 15), 16, 10).cast("decimal(20,0)") for at in (1, 16)]
        lists = entries.groupBy("assembly_id").agg(F.max("open").alias("open"), F.struct(
            F.count(F.lit(1)).alias("entries"), F.sum(slices[0]).alias("a"), F.sum(slices[1]).alias("b")).alias("contents"))
        ready, found = store(lists.where("not open").select("assembly_id", "contents"))
        if not found:
            break  # what is left is in a loop or holds one
        names = ready.groupBy("contents").agg(F.min("assembly_id").alias("group_id"))
        judged, _ = store(ready.join(names, "contents").select("assembly_id", "group_id"))
        rounds.append(judged)
        named = judged.select(F.col("assembly_id").alias("part"), "group_id")
        left, size = store(left.join(judged, "assembly_id", "left_anti").join(named, "part", "left").select(
            "assembly_id", F.coalesce("group_id", "part").alias("part"), "quantity", (F.col("open") & F.col("group_id").isNull()).alias("open")))
    none = items.select("assembly_id", F.col("assembly_id").alias("group_id")).limit(0)
    for judged in rounds:
        none = none.unionByName(judged)
    return none

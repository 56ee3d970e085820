"""Parts-structure jobs over ``part_links(part_id, part_name, assembly_id)``.

A part used in several assemblies has one link row per use, so the structure
is a DAG: a chain of link rows from a finished product (NULL assembly) down to
a part is one *use* of that part, and a standard part may have thousands of
them.  Paths are stored per use; explosion and where-used reports read them, and take
the table that ``bom_paths`` stored as ``paths`` so as not to follow the links again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.config import fresh_folder
from canopy.functions.paths import path_depth, path_text
from canopy.operators import paths as P, validation
from canopy.operators.alike import alike_assemblies
from canopy.operators.descend import carry_down
from canopy.operators.levels import flatten_levels
from canopy.operators.traverse import walk_chains
from canopy.sources.store import replace_table
from canopy.sources.tables import read_table

PRODUCT = "FG00-000000"
STANDARD_PART = "STD-0001"


def structure_paths(rows: DataFrame, *, anchor: str | None = None) -> DataFrame:
    """One row per use: ``(part_id, part_name, hierarchy)`` from the product down."""
    start = F.col("assembly_id").isNull() if anchor is None else F.col("part_id") == F.lit(anchor)
    return walk_chains(rows, id_col="part_id", parent_col="assembly_id", start=start,
                       carry=["part_name"], path_col="hierarchy")


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "part_links")


def _paths(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    return structure_paths(_rows(spark, folder)) if stored is None else stored


def bom_paths(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store every product-to-part path; replaces the stored path table."""
    target = target or f"{fresh_folder(spark, 'bom')}/part_paths"
    return replace_table(_paths(spark, folder), target)


def _reached(rows: DataFrame) -> DataFrame:
    return carry_down(rows, id_col="part_id", parent_col="assembly_id", start=F.col("assembly_id").isNull(), per_top=False)


def bom_max_depth(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the deepest product structure or lot genealogy."""
    return _reached(_rows(spark, folder)).agg(F.max("level").alias("max_depth"))


def bom_explosion(spark: SparkSession, folder: str, product: str = PRODUCT, paths: DataFrame | None = None) -> DataFrame:
    """Every use of every part within ``product``, the product included, with its depth."""
    return P.subtree(_paths(spark, folder, paths), product).select(
        "part_id", "part_name", path_depth("hierarchy").alias("depth"))


def bom_components_strict(spark: SparkSession, folder: str, product: str = PRODUCT, paths: DataFrame | None = None) -> DataFrame:
    """Every use of a part strictly inside ``product``."""
    return P.subtree(_paths(spark, folder, paths), product, include_self=False).select("part_id", "part_name")


def bom_recursive_explosion(spark: SparkSession, folder: str, product: str = PRODUCT) -> DataFrame:
    """Every use inside ``product``, walked from the raw link rows without stored paths."""
    return structure_paths(_rows(spark, folder), anchor=product).select("part_id", "part_name")


def bom_where_used(spark: SparkSession, folder: str, part: str = STANDARD_PART, paths: DataFrame | None = None) -> DataFrame:
    """Each use of ``part`` with every assembly and product above it."""
    uses = P.ending_at(_paths(spark, folder, paths), part).select(
        path_text("hierarchy", "/").alias("path_id"), "hierarchy")
    return uses.select("path_id", F.posexplode("hierarchy").alias("pos", "used_in")).select(
        "path_id", "used_in", F.col("pos").cast("int").alias("pos"))


def bom_usage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Uses and distinct products per part of some product structure.

    Uses are counted per (product, part) from level to level, so the work follows
    the number of parts, not that of paths.
    """
    counted = carry_down(_rows(spark, folder), id_col="part_id", parent_col="assembly_id", start=F.col("assembly_id").isNull())
    per_product = counted.groupBy(F.col("id").alias("part_id"), "top").agg(F.sum("amount").alias("_cn_uses"))
    return per_product.groupBy("part_id").agg(
        F.sum("_cn_uses").cast("long").alias("uses"), F.count(F.lit(1)).alias("products"))


def bom_quantity_explosion(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each part one unit of each product takes, over all its uses.

    A product's own rows only name it, and a part that is listed twice in an assembly adds up.
    """
    taken = carry_down(read_table(spark, folder, "bom_items"), id_col="part_id", parent_col="assembly_id",
                       start=F.col("assembly_id").isNull(), factor=F.col("quantity").cast("double"))
    return taken.where("level > 1").groupBy(F.col("top").alias("product_id"), F.col("id").alias("part_id")).agg(
        F.sum("amount").alias("quantity"))


def bom_levels(spark: SparkSession, folder: str, target: str | None = None, paths: DataFrame | None = None) -> DataFrame:
    """Level table of the parts structure; replaces the target table."""
    target = target or f"{fresh_folder(spark, 'bom')}/part_levels"
    return replace_table(flatten_levels(_paths(spark, folder, paths), id_col="part_id"), target)


def bom_unreachable_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Link rows no product structure reaches (unknown assemblies, loops and below)."""
    rows = _rows(spark, folder)
    return validation.unreachable_rows(rows, _reached(rows), id_col="part_id", parent_col="assembly_id")


def bom_ancestor_pairs(spark: SparkSession, folder: str, paths: DataFrame | None = None) -> DataFrame:
    """Closure table: each use of a part with every assembly above it and itself."""
    return P.ancestor_pairs(_paths(spark, folder, paths), id_col="part_id", depth_col="depth")


def bom_equal_assemblies(spark: SparkSession, folder: str) -> DataFrame:
    """Assemblies that exist more than once under different ids, each with the smallest id of its group."""
    alike = alike_assemblies(read_table(spark, folder, "bom_items"))
    several = alike.groupBy("group_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return alike.join(several, "group_id").select("assembly_id", "group_id")

"""Org-chart jobs over ``employees(emp_id, name, manager_id, title)``.

A reporting chain runs from a row without a manager (the top) down through
rows whose ``manager_id`` is the previous row's ``emp_id``.  Chains are stored
as ``array<bigint>`` paths and every report below reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.config import fresh_folder
from canopy.operators import paths as P, validation
from canopy.operators.descend import carry_down
from canopy.operators.levels import flatten_levels
from canopy.operators.loops import loop_groups
from canopy.operators.traverse import walk_chains
from canopy.sources.store import replace_table
from canopy.sources.tables import read_table

EXECUTIVE = 5


def reporting_chains(rows: DataFrame, *, anchor: int | None = None) -> DataFrame:
    """One row per reporting chain: ``(emp_id, name, chain)``.

    Chains start at rows without a manager, or at any row of ``anchor``.
    """
    start = F.col("manager_id").isNull() if anchor is None else F.col("emp_id") == F.lit(anchor)
    return walk_chains(rows, id_col="emp_id", parent_col="manager_id", start=start,
                       carry=["name"], path_col="chain")


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employees")


def _chains(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    return reporting_chains(_rows(spark, folder)) if stored is None else stored


def org_reporting_paths(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store every employee's reporting line from the top down; replaces the stored table."""
    target = target or f"{fresh_folder(spark, 'org')}/reporting_paths"
    return replace_table(_chains(spark, folder), target)


def org_reporting_paths_from_executive(spark: SparkSession, folder: str,
                                       anchor: int = EXECUTIVE) -> DataFrame:
    """Reporting chains inside ``anchor``'s organization, starting at ``anchor``."""
    return reporting_chains(_rows(spark, folder), anchor=anchor)


def org_max_depth(spark: SparkSession, folder: str, paths: DataFrame | None = None) -> DataFrame:
    """One row: the number of management levels (longest chain, the top counting as 1)."""
    return P.max_depth(_chains(spark, folder, paths), path_col="chain")


def org_team_inclusive(spark: SparkSession, folder: str, manager: int = EXECUTIVE, paths: DataFrame | None = None) -> DataFrame:
    """``manager`` and everyone reporting to them directly or indirectly, through stored chains."""
    return P.subtree(_chains(spark, folder, paths), manager, path_col="chain").select("emp_id", "name")


def org_team_strict(spark: SparkSession, folder: str, manager: int = EXECUTIVE, paths: DataFrame | None = None) -> DataFrame:
    """Everyone below ``manager`` in the stored chains, without ``manager``."""
    return P.subtree(_chains(spark, folder, paths), manager, path_col="chain",
                     include_self=False).select("emp_id", "name")


def org_recursive_reports(spark: SparkSession, folder: str, manager: int = EXECUTIVE) -> DataFrame:
    """``manager`` and all reports, walked from the manager links without stored chains."""
    return reporting_chains(_rows(spark, folder), anchor=manager).select("emp_id", "name")


def org_headcount_per_manager(spark: SparkSession, folder: str, paths: DataFrame | None = None) -> DataFrame:
    """Chains below each manager and chains in which the manager is the direct superior."""
    chains = _chains(spark, folder, paths)
    above = chains.select(
        F.posexplode(F.slice("chain", 1, F.array_size("chain") - 1)).alias("_cn_pos", "emp_id"),
        (F.array_size("chain") - 2).alias("_cn_direct"),
    )
    return above.groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count(F.when(F.col("_cn_pos") == F.col("_cn_direct"), 1)).alias("direct_reports"),
    )


def org_levels(spark: SparkSession, folder: str, target: str | None = None, paths: DataFrame | None = None) -> DataFrame:
    """Level table of the org chart (``level1`` is the top); replaces the target table."""
    target = target or f"{fresh_folder(spark, 'org')}/org_levels"
    return replace_table(flatten_levels(_chains(spark, folder, paths), id_col="emp_id", path_col="chain"), target)


def org_unreachable_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Employee rows whose manager links never reach the top."""
    rows = _rows(spark, folder)
    reached = carry_down(rows, id_col="emp_id", parent_col="manager_id", start=F.col("manager_id").isNull(), per_top=False)
    return validation.unreachable_rows(rows, reached, id_col="emp_id", parent_col="manager_id")


def org_manager_loops(spark: SparkSession, folder: str) -> DataFrame:
    """Employees who can reach themselves through manager links, with a self-managed flag."""
    rows = _rows(spark, folder)
    loops = loop_groups(rows, id_col="emp_id", parent_col="manager_id").select(F.col("id").alias("emp_id"))
    self_managed = rows.groupBy("emp_id").agg(
        F.coalesce(F.max(F.col("manager_id") == F.col("emp_id")), F.lit(False)).alias("self_managed")
    )
    return loops.join(self_managed, "emp_id", "inner").select("emp_id", "self_managed")


def org_chain_of_command(spark: SparkSession, folder: str, paths: DataFrame | None = None) -> DataFrame:
    """Closure table: each employee with every manager above them and themself, with levels."""
    return P.ancestor_pairs(_chains(spark, folder, paths), id_col="emp_id", path_col="chain",
                            ancestor_col="manager", ancestor_depth_col="manager_depth",
                            depth_col="depth")


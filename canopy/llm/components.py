"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.staging import staged


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every ``node`` with links: ``component``, the smallest node it reaches.

    ``links`` has the columns ``a`` and ``b``, in any order and with repeats.  Each round
    hangs the larger neighbours of a node, then the smaller ones, below its smallest
    neighbour, until every node hangs below the root of its component.  That takes a
    number of rounds that grows with the logarithm of the longest chain.
    """
    tree = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = tree.unionByName(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
        tree = staged(smaller.unionByName(least.withColumnRenamed("root", "b")).distinct(), "links")
        if tree.join(tree.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            unique = tree.groupBy("a").agg(F.min("b").alias("component"), F.count(F.lit(1)).alias("n"))
            if unique.where("n > 1").isEmpty():
                roots = tree.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
                return unique.select(F.col("a").alias("node"), "component").unionByName(roots)

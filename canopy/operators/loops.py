"""Finding loops in parent links: the largest groups of ids each of which leads to all of its group.

Almost every id of a hierarchy has one parent.  From such an id there is one way up, which is followed in
doubling steps: after k passes every id knows the id 2^k parents above it and the smallest id in
between.  A way ends at a dead end, at an id with several parents (a junction), or runs in
a loop of its own; as many passes as a loop's size has binary digits tell, however long the way is.

What is left are the links between junctions, which are few.  Their groups are found by spreading
the smallest id that leads to each junction, then going back from that id among those it leads to.

Tables that grow with the hierarchy are joined with the hint ``merge``.  Spark would judge them by their
size in compressed files and send them through the driver, again in every pass.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.operators.steps import Steps


def _inner(links: DataFrame) -> DataFrame:
    """Links that have a link before and after them; only these can be part of a loop."""
    ends = links.select(F.col("above").alias("id")).distinct().join(links.select("id").distinct().hint("merge"), "id", "left_semi")
    return links.join(ends.hint("merge"), "id", "left_semi").join(
        ends.select(F.col("id").alias("above")).hint("merge"), "above", "left_semi").select("id", "above")


def _junction_groups(links: DataFrame, store: Steps) -> DataFrame | None:
    """Groups among few ids with any number of links: ``id`` and ``loop``, which names the group; None without any."""
    found, (links, size) = [], store(links)
    while size:
        before = None
        while size and size != before:
            before, (links, size) = size, store(_inner(links))
        if not size:
            break
        labels, changed = store(links.select("id", F.col("id").alias("loop")).distinct())
        while changed:  # until each id has the smallest id that leads to it
            spread = links.join(labels.hint("merge"), "id").groupBy(F.col("above").alias("id")).agg(F.min("loop").alias("_least"))
            least = F.least("loop", "_least")
            labels, changed = store(labels.join(spread.hint("merge"), "id", "left").select("id", least.alias("loop"), (least < F.col("loop")).alias("_new")), "_new")
            labels = labels.select("id", "loop")
        same = links.join(labels.hint("merge"), "id").join(
            labels.select(F.col("id").alias("above"), F.col("loop").alias("_above")).hint("merge"), "above").where("loop = _above")
        same, _ = store(same.select("id", "above", "loop"))
        group, size = store(labels.where("id = loop"))
        before = None
        while size != before:  # back from that id, among those it leads to
            back = same.join(group.select(F.col("id").alias("above")).hint("merge"), "above", "left_semi").select("id", "loop")
            before, (group, size) = size, store(group.unionByName(back).distinct())
        inside = group.select(F.col("id").alias("above")).hint("merge")
        own = same.join(group.hint("merge"), ["id", "loop"], "left_semi").join(inside, "above", "left_semi")
        found.append(own.select("id", "loop").distinct())  # an id alone counts only if it leads to itself
        links, size = store(links.join(group.hint("merge"), "id", "left_anti").join(inside, "above", "left_anti"))
    return functools.reduce(DataFrame.unionByName, found) if found else None


def loop_groups(rows: DataFrame, *, id_col: str, parent_col: str) -> DataFrame:
    """Every id that can return to itself over parent links: ``id``, and ``loop``, the smallest id of its group."""
    store = Steps(rows.sparkSession)
    links = rows.where(F.col(id_col).isNotNull() & F.col(parent_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(parent_col).alias("above")).distinct()
    links, _ = store(_inner(links))
    several = F.col("_parents") > 1
    ways = links.groupBy("id").agg(F.count(F.lit(1)).alias("_parents"), F.min("above").alias("_above")).select(
        "id", F.when(several, F.col("id")).otherwise(F.col("_above")).alias("to"), F.col("id").alias("least"), several.alias("done"))
    ways, going = store(ways, "not done")
    passes, reach = [ways], 1
    while reach < going:
        ahead = ways.select(F.col("id").alias("to"), F.col("to").alias("_to"), F.col("least").alias("_least"), F.col("done").alias("_done"))
        # Ways that are not found again end at an id without a parent.
        further = ways.where("not done").join(ahead.hint("merge"), "to").select("id", F.col("_to").alias("to"), F.least("least", "_least").alias("least"), F.col("_done").alias("done"))
        ways, going = store(further.unionByName(ways.where("done")), "not done")
        passes.append(ways)
        reach *= 2

    circling = ways.where("not done")
    simple = circling.join(circling.select(F.col("to").alias("id")).distinct().hint("merge"), "id", "left_semi").select("id", F.col("least").alias("loop"))
    junctions = ways.where("done and id = to").select("id")
    ends = ways.where("done").select(F.col("id").alias("above"), "to")
    between, some = store(links.join(junctions.hint("merge"), "id", "left_semi").join(ends.hint("merge"), "above").select("id", "above", "to"))
    groups = _junction_groups(between.select("id", F.col("to").alias("above")).distinct(), store) if some else None
    if groups is None:
        return simple
    # The ids on the way from one junction of a group to the next belong to it as well.
    groups, _ = store(groups)
    inside = between.join(groups.hint("merge"), "id").join(
        groups.select(F.col("id").alias("to"), F.col("loop").alias("_to_loop")).hint("merge"), "to").where("loop = _to_loop")
    members, _ = store(inside.select(F.col("above").alias("id"), "loop").unionByName(groups).distinct())
    for ways in passes:
        higher = members.join(ways.where("not done").hint("merge"), "id").select(F.col("to").alias("id"), "loop")
        members, _ = store(members.unionByName(higher).distinct())
    names = members.groupBy("loop").agg(F.min("id").alias("_name"))
    return members.join(names.hint("merge"), "loop").select("id", F.col("_name").alias("loop")).unionByName(simple)

"""Edge cases of the walk, the path queries and the measures on small hand-made tables."""

from __future__ import annotations

import decimal
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from canopy.functions.paths import path_from_json, path_to_json
from canopy.operators import measures, paths as P
from canopy.operators.levels import flatten_levels
from canopy.operators.traverse import CycleError, walk_chains, walked
from canopy.sources.tables import COST_CENTERS, COSTS


def nodes(spark, rows):
    return spark.createDataFrame(rows, COST_CENTERS)


def walk(rows, **kw):
    kw.setdefault("start", F.col("parentid").isNull())
    return walk_chains(rows, id_col="id", parent_col="parentid", carry=["name"], **kw)


def as_paths(df):
    return Counter(tuple(r["hierarchy"]) for r in df.collect())


def test_empty_table(spark):
    paths = walk(nodes(spark, []))
    assert paths.count() == 0
    assert P.max_depth(paths).first()["max_depth"] is None
    levels = flatten_levels(paths)
    assert levels.columns == ["id", "level1"] and levels.count() == 0


def test_single_root_and_two_roots(spark):
    rows = nodes(spark, [("A", "a", None), ("B", "b", None), ("B1", "b1", "B")])
    assert as_paths(walk(rows)) == Counter({("A",): 1, ("B",): 1, ("B", "B1"): 1})
    only_b = walk(rows, start=F.col("parentid").isNull() & (F.col("id") == "B"))
    assert as_paths(only_b) == Counter({("B",): 1, ("B", "B1"): 1})
    assert P.subtree(walk(rows), "A", include_self=False).count() == 0


def test_anchor_below_root_with_and_without_parent(spark):
    rows = nodes(spark, [("R", "r", None), ("X", "x", "R"), ("Y", "y", "X")])
    plain = walk(rows, start=F.col("id") == "X")
    assert as_paths(plain) == Counter({("X",): 1, ("X", "Y"): 1})
    led = walk(rows, start=F.col("id") == "X", prepend_start_parent=True)
    assert as_paths(led) == Counter({("R", "X"): 1, ("R", "X", "Y"): 1})


def test_orphans_and_padded_parents_are_left_out(spark):
    rows = nodes(spark, [("R", "r", None), ("A", "a", "R"), ("B", "b", "missing"), ("C", "c", " R"),
                         ("D", "d", "r")])
    assert as_paths(walk(rows)) == Counter({("R",): 1, ("R", "A"): 1})


def test_cycle_reached_from_start_fails(spark):
    rows = nodes(spark, [("R", "r", None), ("A", "a", "R"), ("B", "b", "A"), ("A", "a2", "B")])
    with pytest.raises(CycleError):
        walk(rows).count()
    selfloop = nodes(spark, [("R", "r", None), ("R", "r", "R")])
    with pytest.raises(CycleError):
        walk(selfloop)


def test_loop_away_from_roots_is_ignored(spark):
    rows = nodes(spark, [("R", "r", None), ("P", "p", "Q"), ("Q", "q", "P"), ("S", "s", "S")])
    assert as_paths(walk(rows)) == Counter({("R",): 1})


def test_repeated_rows_and_two_parents_multiply_paths(spark):
    rows = nodes(spark, [("R", "r", None), ("A", "a", "R"), ("B", "b", "R"), ("C", "c", "A"),
                         ("C", "c", "B"), ("D", "d", "C"), ("D", "d", "C")])
    got = as_paths(walk(rows))
    assert got[("R", "A", "C", "D")] == 2 and got[("R", "B", "C", "D")] == 2
    facts = spark.createDataFrame([("f1", None, decimal.Decimal("5.00"), "D", None)], COSTS)
    totals = {r["id"]: r["total"] for r in measures.credit_totals(facts, walk(rows)).collect()}
    assert totals["R"] == decimal.Decimal("20.00")  # four paths end at D
    assert totals["A"] == decimal.Decimal("10.00")


def test_long_chain(spark):
    chain = [("n0", "n0", None)] + [(f"n{i}", f"n{i}", f"n{i - 1}") for i in range(1, 23)]
    rows = nodes(spark, chain)
    paths = walk(rows)
    assert paths.count() == 23
    assert P.max_depth(paths).first()["max_depth"] == 23


def test_salted_hot_parent_gives_same_paths(spark):
    data = [("R", "r", None)] + [(f"c{i}", "c", "R") for i in range(40)] + [(f"g{i}", "g", f"c{i % 3}")
                                                                              for i in range(30)]
    rows = nodes(spark, data)
    assert as_paths(walk(rows, hot_fanout=5)) == as_paths(walk(rows))


def test_odd_ids_survive_and_json_round_trips(spark):
    odd = ['he said "x"', "a,b", "back\\slash", "0042", "ünï", "tab\tin"]
    data = [("root", "r", None)] + [(i, i, "root") for i in odd]
    paths = walk(nodes(spark, data))
    assert set(r["id"] for r in paths.collect()) == {"root", *odd}
    back = paths.select("hierarchy", path_from_json(path_to_json("hierarchy")).alias("again"))
    assert all(list(r["hierarchy"]) == list(r["again"]) for r in back.collect())
    assert paths.select(path_to_json("hierarchy").alias("j")).where(F.col("j") == '["root","0042"]').count() == 1


@pytest.mark.parametrize("text", ['["a",1]', "nope", '{"a":"b"}', '["a",null]', "[\"a\""])
def test_malformed_json_fails(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    with pytest.raises(Exception):
        df.select(path_from_json("t")).collect()


def test_unknown_node_measures(spark):
    rows = nodes(spark, [("R", "r", None), ("A", "a", "R")])
    facts = spark.createDataFrame([("f1", None, decimal.Decimal("1.00"), "A", None),
                                   ("f2", None, None, None, None),
                                   ("f3", None, decimal.Decimal("2.00"), "nowhere", None)], COSTS)
    paths = walk(rows)
    assert measures.sum_under(facts, paths, "zzz").collect()[0]["total"] is None
    assert measures.rollup_for_node(facts, paths, "zzz").count() == 0
    assert measures.facts_under(facts, paths, "zzz").count() == 0
    assert measures.sum_under(facts, paths, "A").collect()[0]["total"] is None
    assert measures.rollup_for_node(facts, paths, "R").first()["total"] == decimal.Decimal("1.00")


def test_fixed_width_levels_fail_when_too_deep(spark):
    rows = nodes(spark, [("R", "r", None), ("A", "a", "R"), ("B", "b", "A")])
    paths = walk(rows)
    ok = flatten_levels(paths, depth=4)
    assert ok.columns == ["id", "level1", "level2", "level3", "level4"]
    assert ok.where(F.col("id") == "B").first()["level4"] is None
    with pytest.raises(Exception):
        flatten_levels(paths, depth=2).collect()


def test_null_amounts_give_null_totals(spark):
    rows = nodes(spark, [("R", "r", None), ("A", "a", "R")])
    facts = spark.createDataFrame([("f1", None, None, "A", None)], COSTS)
    totals = {r["id"]: r["total"] for r in measures.credit_totals(facts, walk(rows)).collect()}
    assert totals == {"R": None, "A": None}


@pytest.mark.parametrize("folder,table,id_col,parent_col,carry", [
    ("sf0.01", "cost_centers", "id", "parentid", "name"),
    ("odd", "employees", "emp_id", "manager_id", "name"),
    ("sf0.01", "part_links", "part_id", "assembly_id", "part_name"),
])
def test_both_traversal_methods_agree(spark, data_root, folder, table, id_col, parent_col, carry):
    import os

    from canopy.sources.tables import read_table

    rows = read_table(spark, os.path.join(data_root, folder), table)
    kw = dict(id_col=id_col, parent_col=parent_col, start=F.col(parent_col).isNull(), carry=[carry],
              path_col="p")
    by_join = Counter(tuple(r) for r in walk_chains(rows, **kw).select(id_col, carry, F.array_join("p", "|")).collect())
    by_sql = Counter(tuple(r) for r in walk_chains(rows, method="recursive_sql", **kw)
                     .select(id_col, carry, F.array_join("p", "|")).collect())
    assert by_join == by_sql


def test_recursive_sql_cycle_and_anchor_parent(spark):
    rows = nodes(spark, [("R", "r", None), ("X", "x", "R"), ("Y", "y", "X")])
    led = walk(rows, start=F.col("id") == "X", prepend_start_parent=True, method="recursive_sql")
    assert as_paths(led) == Counter({("R", "X"): 1, ("R", "X", "Y"): 1})
    looped = nodes(spark, [("R", "r", None), ("A", "a", "R"), ("R", "r", "A")])
    with pytest.raises(Exception):
        walk(looped, method="recursive_sql").collect()


def stored_rows(spark, folder):
    return spark.read.parquet(folder).count()


def test_walk_stores_no_more_than_its_answer(spark, scratch):
    bushy = nodes(spark, [("R", "r", None)] + [(f"{k}", "n", "R" if k < 8 else f"{k // 8 - 1}") for k in range(1000)])
    folder = os.path.join(scratch, "bushy-walk")
    assert walk(bushy, folder=folder).count() == stored_rows(spark, folder) == 1001
    # Parts that sit in every assembly of the next layer up: many routes, few of them below one start.
    layers = nodes(spark, [(f"L{d}-{i}", "p", f"L{d - 1}-{j}") for d in range(1, 5) for i in range(12) for j in range(12)]
                   + [("L0-0", "p", None), ("tiny", "t", "one"), ("leaf", "l", "tiny")])
    folder = os.path.join(scratch, "tiny-walk")
    assert walk(layers, start=F.col("id") == "tiny", folder=folder).count() == stored_rows(spark, folder) == 2


def test_walked_deletes_its_rounds(spark):
    rows = nodes(spark, [("R", "r", None), ("A", "a", "R")])
    with walked(rows, id_col="id", parent_col="parentid", start=F.col("parentid").isNull()) as paths:
        files = paths.inputFiles()
        assert paths.count() == 2
    assert files and not any(os.path.exists(f.removeprefix("file://")) for f in files)


def test_anchor_with_two_parent_rows_and_unreachable_anchor(spark):
    rows = nodes(spark, [("R", "r", None), ("P1", "p", "R"), ("P2", "p", "R"), ("X", "x", "P1"),
                         ("X", "x", "P2"), ("Y", "y", "X"), ("Z", "z", "gone"), ("Z1", "z1", "Z")])
    led = walk(rows, start=F.col("id") == "X", prepend_start_parent=True)
    assert as_paths(led) == Counter({("P1", "X"): 1, ("P2", "X"): 1, ("P1", "X", "Y"): 1, ("P2", "X", "Y"): 1})
    plain = walk(rows, start=F.col("id") == "X")
    assert as_paths(plain) == Counter({("X",): 2, ("X", "Y"): 2})
    # An anchor no root reaches still has its subtree.
    assert as_paths(walk(rows, start=F.col("id") == "Z")) == Counter({("Z",): 1, ("Z", "Z1"): 1})
    # An anchor inside a loop is an error.
    looped = nodes(spark, [("A", "a", "B"), ("B", "b", "A")])
    with pytest.raises(CycleError):
        walk(looped, start=F.col("id") == "A")


def test_salted_fact_join_gives_same_rows(spark):
    rows = nodes(spark, [("R", "r", None), ("A", "a", "R"), ("B", "b", "R"), ("B", "b", "A")])
    facts = spark.createDataFrame(
        [(f"f{i}", None, decimal.Decimal(i), "A" if i % 4 else "B", None) for i in range(40)]
        + [("n", None, None, None, None), ("u", None, decimal.Decimal(1), "unknown", None)], COSTS)
    paths = walk(rows)
    def bag(df):
        return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())

    plain = bag(measures.facts_with_paths(facts, paths))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a path table too large to broadcast
    try:
        salted = bag(measures.facts_with_paths(facts, paths, hot_rows=3))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert salted == plain and sum(plain.values()) == 30 + 10 * 2

"""Groups of ids that lead to each other, against a plain search, and the reports that use them."""

from __future__ import annotations

import os
import random
import time

from canopy.operators.loops import loop_groups
from canopy.plans import controlling
from canopy.sources.tables import COST_CENTERS


def plain_groups(links):
    above = {}
    for key, parent in links:
        if parent is not None:
            above.setdefault(key, set()).add(parent)

    def reached(key):
        todo, seen = list(above.get(key, ())), set()
        while todo:
            at = todo.pop()
            if at not in seen:
                seen.add(at)
                todo.extend(above.get(at, ()))
        return seen

    reach = {key: reached(key) for key in above}
    return {key: min(k for k in seen if key in reach.get(k, ())) for key, seen in reach.items() if key in seen}


def found_groups(spark, links):
    rows = spark.createDataFrame(links, "emp_id string, manager_id string")
    rows = loop_groups(rows, id_col="emp_id", parent_col="manager_id").collect()
    assert len(rows) == len({r.id for r in rows})
    return {r.id: r.loop for r in rows}


def test_tails_self_parents_and_joined_loops(spark):
    # A tree, a loop of three with a tail, a self parent, two loops joined by a way, a dangling parent.
    links = [("R", None), ("A", "R"), ("B", "A"), ("C", "A"), ("L1", "L3"), ("L2", "L1"), ("L3", "L2"), ("T", "L1"), ("S", "S"), ("P", "Q"),
             ("Q", "P"), ("M", "Q"), ("N", "M"), ("U", "N"), ("N", "U"), ("D", "missing"), ("A", "C"), ("C", "A")]
    assert found_groups(spark, links) == plain_groups(links)


def test_random_links(spark):
    rng, links = random.Random(8), []
    for part in range(25):  # small separate graphs, from trees to tangles, looked at together
        ids = [f"{part:02}-{k}" for k in range(12)]
        links += [(rng.choice(ids), rng.choice(ids)) for _ in range(rng.randint(8, 20))]
    assert found_groups(spark, links) == plain_groups(links)


def test_long_loop_and_long_chain(spark):
    ring = [(f"r{k:04}", f"r{(k + 1) % 2000:04}") for k in range(2000)]
    chain = [(f"c{k:04}", f"c{k + 1:04}") for k in range(2000)]
    long_way = [(f"w{k:04}", f"w{(k + 1) % 2000:04}") for k in range(2000)] + [("w0000", "r0000"), ("w1000", "c0000")]
    begun = time.monotonic()
    groups = found_groups(spark, ring + chain + long_way)
    assert groups == {key: f"{key[0]}0000" for key, _ in ring + long_way}
    assert time.monotonic() - begun < 60


def test_defects_of_each_kind(spark, scratch):
    rows = [("R", "r", None), ("ok", "o", "R"), ("twice", "t", "R"), ("twice", "t", "R"), ("two", "a", "R"), ("two", "b", "ok"), ("named", "a", "R"),
            ("named", "b", "R"), ("self", "s", "self"), ("lost", "l", "r"), ("x", "x", "y"), ("y", "y", "x"), ("tail", "z", "x")]
    folder = os.path.join(scratch, "defects")
    spark.createDataFrame(rows, COST_CENTERS).write.parquet(f"{folder}/cost_centers.parquet")
    found = {r.id: tuple(r)[1:] for r in controlling.cost_center_defects(spark, folder).collect()}
    assert found == {"twice": (True, 1, False, False, False), "two": (False, 2, False, False, False), "self": (False, 1, True, False, True),
                     "lost": (False, 1, False, True, False), "x": (False, 1, False, False, True), "y": (False, 1, False, False, True)}

"""Seeded random adjacency tables checked against brute-force enumeration in Python."""

from __future__ import annotations

import decimal
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from canopy.operators import measures, paths as P
from canopy.operators.levels import flatten_levels
from canopy.operators.traverse import walk_chains
from canopy.sources.tables import COST_CENTERS, COSTS


def random_rows(seed: int):
    rng = random.Random(seed)
    ids = [f"n{i}" for i in range(60)]
    rows = [(ids[0], "root", None), (ids[1], "second root", None)]
    for i in range(2, len(ids)):
        parent = ids[rng.randrange(0, i)]          # parents come earlier: no loops among these rows
        rows.append((ids[i], f"name{i % 5}", parent))
        if rng.random() < 0.15:
            rows.append((ids[i], f"name{i % 5}", ids[rng.randrange(0, i)]))   # a second parent
        if rng.random() < 0.1:
            rows.append(rows[-1])                                              # an exact repeat
    rows += [("x1", "dangling", "missing"), ("x2", "loop", "x3"), ("x3", "loop", "x2"), ("x4", "self", "x4")]
    return rows


def brute_paths(rows):
    children = {}
    for r in rows:
        if r[2] is not None:
            children.setdefault(r[2], []).append(r)
    out = []

    def down(row, path):
        out.append((row[0], tuple(path)))
        for child in children.get(row[0], []):
            down(child, path + [child[0]])

    for r in rows:
        if r[2] is None:
            down(r, [r[0]])
    return out


def random_facts(seed: int, rows):
    rng = random.Random(seed + 1000)
    ids = sorted({r[0] for r in rows}) + ["unknown", None]
    facts = []
    for k in range(150):
        amount = None if rng.random() < 0.05 else decimal.Decimal(rng.randrange(-500, 5000)) / 100
        facts.append((f"f{k}", None, amount, rng.choice(ids), None))
    return facts


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_walk_and_measures_match_brute_force(spark, seed):
    rows = random_rows(seed)
    facts_rows = random_facts(seed, rows)
    df = spark.createDataFrame(rows, COST_CENTERS)
    facts = spark.createDataFrame(facts_rows, COSTS)
    expected = brute_paths(rows)

    paths = walk_chains(df, id_col="id", parent_col="parentid", start=F.col("parentid").isNull(),
                        carry=["name"], path_col="hierarchy")
    got = Counter((r["id"], tuple(r["hierarchy"])) for r in paths.collect())
    assert got == Counter(expected)

    by_sql = walk_chains(df, id_col="id", parent_col="parentid", start=F.col("parentid").isNull(),
                         carry=["name"], path_col="hierarchy", method="recursive_sql")
    assert Counter((r["id"], tuple(r["hierarchy"])) for r in by_sql.collect()) == got

    # Inclusive totals: every booking credited to every id on every path ending at its node.
    want = {}
    for node, path in expected:
        for f in facts_rows:
            if f[3] == node:
                for anc in path:
                    cur = want.setdefault(anc, None)
                    if f[2] is not None:
                        want[anc] = (cur or 0) + f[2]
    totals = {r["id"]: r["total"] for r in measures.credit_totals(facts, paths).collect()}
    assert totals == want

    # Subtree laws for a few nodes.
    for x in ["n3", "n7", "n12", "nope"]:
        inclusive = P.subtree(paths, x).count()
        strict = P.subtree(paths, x, include_self=False).count()
        assert inclusive == sum(1 for _, p in expected if x in p)
        assert inclusive == strict + sum(1 for n, _ in expected if n == x)
        anchored = walk_chains(df, id_col="id", parent_col="parentid", start=F.col("id") == x,
                               carry=["name"], path_col="hierarchy")
        if all(sum(1 for r in rows if r[0] == a) == 1 for _, p in expected if p[-1] == x for a in p):
            assert anchored.count() == inclusive

    # Breakdown law and level rebuild.
    for r in measures.node_total_breakdown(facts, paths).collect():
        if r["inclusive_total"] is None:
            assert r["own_total"] is None and r["strict_total"] is None
        else:
            assert r["inclusive_total"] == (r["own_total"] or 0) + (r["strict_total"] or 0)
    levels = flatten_levels(paths)
    rebuilt = Counter((r[0], tuple(v for v in r[1:] if v is not None)) for r in levels.collect())
    assert rebuilt == Counter(expected)

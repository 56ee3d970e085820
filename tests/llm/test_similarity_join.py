"""Components of near copies against a comparison of all pairs."""

import random
from collections import Counter
from itertools import combinations
from threading import Timer

import pytest
from pyspark.sql import functions as F
from rows import as_dict, documents, made_up_texts

from canopy.llm import similarity_join
from canopy.llm.components import smallest_reachable
from canopy.llm.similarity_join import in_blocks, join_similar


def sets(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(texts, size, percent):
    found = [sets(text, size) for text in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(found):
            for b, other in enumerate(found):
                if one and other and 100 * len(one & other) >= percent * len(one | other):
                    least[a] = min(least[a], least[b])
    return [(len(s), c) for s, c in zip(found, least)]


@pytest.mark.parametrize("seed, size, percent, group_rows", [(1, 4, 85, 5000), (2, 2, 60, 5000), (3, 1, 50, 4), (4, 2, 60, 3), (5, 1, 70, 2)])
def test_components_equal_brute_force(spark, seed, size, percent, group_rows):
    texts = made_up_texts(seed, 60, "abcd" if size == 1 else "abcdefgh", 25)
    found = as_dict(join_similar(documents(spark, texts, id="x", component="y"), size=size, percent=percent, group_rows=group_rows))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == expected(texts, size, percent)


def filled_in(template, words):
    """The template with these words spread over it."""
    step = len(template) // (len(words) + 1)
    return " ".join(words[i // step - 1] if i % step == 0 and 0 < i // step <= len(words) else word for i, word in enumerate(template))


def test_pages_of_one_template_end_in_time(spark):
    template = [f"t{i}" for i in range(103)]
    pages = [filled_in(template, [f"a{k}", f"b{k}", f"c{k}"]) for k in range(2000)]
    stop = Timer(60, spark.sparkContext.cancelAllJobs)
    stop.start()
    try:
        found = as_dict(join_similar(documents(spark, pages), group_rows=50))
    finally:
        stop.cancel()
    assert all((row.n_shingles, row.component_id) == (100, k) for k, row in found.items()) and len(found) == len(pages)


def test_pages_that_share_some_words(spark):
    rng, template = random.Random(6), [f"t{i}" for i in range(43)]
    pages = [filled_in(template, [f"{slot}{rng.randrange(6)}" for slot in "abc"]) for _ in range(90)]
    found = as_dict(join_similar(documents(spark, pages), percent=75, group_rows=8))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(pages))] == expected(pages, 4, 75)


def test_texts_meet_once_and_in_two_blocks_at_most(spark):
    texts = spark.range(60).selectExpr("id % 2 as name", "id", "id % 6 < 2 as near")
    tasks = {}
    for row in in_blocks(texts, 5).collect():
        tasks.setdefault((row.name, row.low, row.high), []).append(row)
    assert all({row.block for row in rows} <= {low, high} for (_, low, high), rows in tasks.items())
    met = Counter(tuple(sorted((a.id, b.id))) for (_, low, high), rows in tasks.items() for a, b in combinations(rows, 2) if low == high or a.block != b.block)
    assert met == {(a, b): 1 for a, b in combinations(range(60), 2) if a % 2 == b % 2 and not (a % 6 < 2 and b % 6 < 2)}


def test_long_texts_count_as_several(spark, monkeypatch):
    texts = spark.range(12).selectExpr("0 as name", "id", "false as near", "if(id < 2, 10, 1) as size")
    last = {weight: in_blocks(texts, 6, weight and F.col(weight)).agg(F.max("high")).first()[0] for weight in (None, "size")}
    assert last == {None: 1, "size": 4}
    monkeypatch.setattr(similarity_join, "USUAL_SIZE", 3)
    pages = made_up_texts(7, 60, "abcdefgh", 25)
    found = as_dict(join_similar(documents(spark, pages), size=2, percent=60, group_rows=12))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(pages))] == expected(pages, 2, 60)


def test_null_and_repeated_keys(spark):
    rows = spark.createDataFrame([(None, "a b c d e"), (7, "a b c d e"), (7, None), (9, "x y z x y"), (None, None)], "doc_id long, text string")
    found = sorted(map(tuple, join_similar(rows).collect()), key=str)
    assert found == sorted([(None, 2, 7), (7, 2, 7), (7, 0, 7), (9, 2, 9), (None, 0, None)], key=str)
    assert join_similar(rows.limit(0)).count() == 0


def test_long_chains_and_hubs(spark):
    chain = [(k, k + 1) for k in range(100, 160)] + [(5, k) for k in range(6, 40)] + [(39, 3), (200, 200)]
    found = as_dict(smallest_reachable(spark.createDataFrame(chain, "a long, b long")), "node")
    assert {row.component for k, row in found.items() if k >= 100} == {100}
    assert {row.component for k, row in found.items() if k < 100} == {3} and len(found) == 61 + 36

"""Verbatim benchmark matches against a search that tries every place."""

import re

import pytest
from pyspark.sql import functions as F
from rows import as_dict, documents, made_up_texts

from canopy.llm import decontaminate
from canopy.llm.decontaminate import find_matches, hit_words


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    own, hit, named = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        for a in range(len(item) - size + 1 if size else 0):
            for b in range(len(own) - size + 1):
                if own[b:b + size] == item[a:a + size]:
                    hit.update(range(b, b + size))
                    named.add(str(name))
    return len(own), len(hit), sorted(named)


@pytest.mark.parametrize("block_bytes", [8_000_000, 20])
def test_hits_equal_brute_force(spark, block_bytes, monkeypatch):
    monkeypatch.setattr(decontaminate, "PASSES", 2)
    texts = made_up_texts(1, 40, "ab", 30)
    items = [(1, "aa ab ba bb aa"), (2, None), (3, ""), (4, "Ab"), (5, texts[9]), (5, "ab, ab; ab"), (6, "aa ab ba bb aa")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = as_dict(find_matches(documents(spark, texts, n_words="x", lang="en"), benchmark, window=4, block_bytes=block_bytes)
                    .withColumn("hit", hit_words()).withColumn("items", F.array_sort(F.array_distinct("matches.item_id"))))
    for i, text in enumerate(texts):
        assert (found[i].n_words, found[i].hit, found[i]["items"]) == expected(text, items, 4)
        assert found[i].lang == "en"
        for match in found[i].matches:
            assert any(words(text)[match.start:match.start + match.words] == words(item)[match.item_start:match.item_start + match.words]
                       for name, item in items if str(name) == match.item_id)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    found = as_dict(find_matches(documents(spark, ["a b", None]), none))
    assert [found[0].n_words, found[1].n_words, found[0].matches] == [2, 0, []]
    assert find_matches(documents(spark, ["a"]).limit(0), none).count() == 0

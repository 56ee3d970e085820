"""Removed words against a count of every window."""

from collections import Counter

import pytest
from rows import as_dict, documents, made_up_texts

from canopy.llm.repeats import remove_repeats


@pytest.mark.parametrize("seed, window", [(1, 5), (2, 8), (3, 1), (4, 2)])
def test_kept_words_equal_brute_force(spark, seed, window):
    texts = [*made_up_texts(seed, 60), "x " * 50, "Aa bb cc dd ee ff Aa bb cc dd ee"]
    words = [(text or "").encode().split() for text in texts]
    counts = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    found = as_dict(remove_repeats(documents(spark, texts, n_words="x", source="s"), window=window))
    for i, own in enumerate(words):
        gone = {k for at in range(len(own) - window + 1) if counts[tuple(own[at:at + window])] > 1 for k in range(at, at + window)}
        assert (found[i].n_words, found[i].n_removed, found[i].source) == (len(own), len(gone), "s")
        assert found[i].kept_text == b" ".join(w for k, w in enumerate(own) if k not in gone).decode()


def test_null_keys_and_no_rows(spark):
    rows = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, None), (1, "a b d")], "doc_id long, text string")
    assert sorted(r.kept_text for r in remove_repeats(rows, window=2).collect()) == ["", "", "", "d"]
    assert remove_repeats(rows.limit(0)).count() == 0

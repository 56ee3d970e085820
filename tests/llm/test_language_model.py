"""Token counts against plain counting, and probabilities that sum to one."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import as_dict, documents, made_up_texts

from canopy.llm import language_model


def tokens(text):
    return (text or "").encode().lower().split() + [b"end of text"]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_figures(spark, order):
    texts = made_up_texts(2, 60)
    found = as_dict(language_model.score_texts(documents(spark, texts, score="x"), F.col("doc_id") % 4 != 1, order=order))
    counts = Counter(t for i, text in enumerate(texts) if i % 4 != 1 for t in tokens(text))
    total, types = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        own = tokens(text)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (types + 1))) for t in own))
        assert found[i].score < 0 and math.isfinite(found[i].score)


def test_copied_text_is_likelier_than_new_text(spark):
    text = " ".join(f"w{k % 50}" for k in range(300))
    other = " ".join(f"w{k * 7 % 50}" for k in range(300))
    found = as_dict(language_model.score_texts(documents(spark, [text] * 12 + [text, other]), F.col("doc_id") < 12))
    assert found[12].score > found[13].score + 50


def test_weights_follow_held_out_counts():
    level = language_model.LEVELS
    seen = lambda count, ratio: int((3 * level + language_model._class(np.array([count]))[0]) * level + language_model._class(np.array([ratio]))[0])
    weights = language_model.learn_weights(np.array([seen(10, 0.5), seen(10, 0.0)]), np.array([900.0, 100.0]), 2, 10_000, 500)
    assert weights[3].sum() == pytest.approx(1) and weights[3, 2] > 0.8


def test_nothing_to_learn_from(spark):
    found = as_dict(language_model.score_texts(documents(spark, ["a b", None]), F.lit(False)))
    assert found[1].n_tokens == 1 and math.isfinite(found[0].score)
    assert language_model.score_texts(documents(spark, ["a"]).limit(0), F.lit(True)).count() == 0

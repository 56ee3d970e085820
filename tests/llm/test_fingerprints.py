"""Estimated likeness against the true share of common shingles."""

import random

import numpy as np
from rows import as_dict, documents

from canopy.llm.fingerprints import Fingerprinter, add_fingerprints, likeness


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_is_unbiased():
    rng, fingerprint, errors = random.Random(5), Fingerprinter(), []
    for _ in range(300):
        words = [str(rng.random()) for _ in range(rng.choice([20, 100, 900]))]
        other = words[: rng.randrange(5, len(words))] + [str(rng.random()) for _ in range(rng.randrange(10, 50))]
        one, two = " ".join(words), " ".join(other)
        errors.append(likeness(fingerprint(one.encode()), fingerprint(two.encode())) - len(shingles(one) & shingles(two)) / len(shingles(one) | shingles(two)))
    assert abs(np.mean(errors)) < 0.01 and np.abs(errors).max() < 0.15


def test_columns_and_odd_texts(spark):
    rows = documents(spark, ["a b c d e f g", None, "", "a b c d e f g", "x"], fingerprint="clash", lang="en")
    found = as_dict(add_fingerprints(rows, {"fingerprint": "text"}, {"self": ("fingerprint", "fingerprint")}))
    assert found[0].fingerprint == found[3].fingerprint != found[4].fingerprint
    assert found[1].fingerprint == found[2].fingerprint
    assert {r.self for r in found.values()} == {1.0} and found[0].lang == "en"
    assert likeness(found[0].fingerprint.encode(), found[4].fingerprint.encode()) < 0.2
    assert add_fingerprints(rows.limit(0), {"fingerprint": "text"}).count() == 0

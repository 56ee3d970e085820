"""Held-out accuracy of the toxicity classifier on texts made up for the test."""

import random

from pyspark.sql import functions as F
from rows import as_dict

from canopy.llm import toxicity

#: Made up for the test: stand-ins for insults, one with changing endings.
RUDE = ["grumblefish", "snarkel"]


def made_up(seed, count):
    rng, rows = random.Random(seed), []
    for i in range(count):
        words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(3, 120))]
        toxic = int(rng.random() < 0.2)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(RUDE) + rng.choice(["", "!", "ing", "est", "ara"]))
        rows.append((i, " ".join(words), rng.choice(["en", "de"]), toxic))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up(3, 900)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").repartition(4)
    labels = docs.where("doc_id % 3 > 0").select("doc_id", "toxic")
    model = toxicity.fit(toxicity.labelled_sample(docs.drop("toxic"), labels))
    found = as_dict(toxicity.score(docs.withColumn("toxicity", F.lit("clash")), model))
    held = [(found[i].toxicity >= toxicity.CUT, toxic == 1) for i, _, _, toxic in rows if i % 3 == 0]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "a b", "en"), (None, "a", None)], "doc_id long, text string, lang string")
    for labels in ([], [(1, 1), (3, None)], [(2, 0), (3, 0)]):
        model = toxicity.fit(toxicity.labelled_sample(docs, spark.createDataFrame(labels, "doc_id long, toxic int")))
        found = toxicity.score(docs, model).collect()
        assert len(found) == 4 and all(0 <= r.toxicity <= 1 for r in found)
        assert len({r.toxicity for r in found if not r.text}) == 1
    assert toxicity.score(docs.limit(0), model).count() == 0

"""The corpus pipeline drops what it should and leaves clean documents alone."""

import random

import corpus_pipeline
import pytest

from canopy.llm.staging import staging_folder


@pytest.fixture(scope="module")
def corpus(spark):
    """Made up for the test: 100 clean documents, then some of each unwanted kind."""
    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choice("aeioulnrst") for _ in range(6)) for _ in range(n))
    clean = [text(rng.randint(10, 120)) for _ in range(100)]
    toxic = [f"{text(20)} grumblefish {text(5)}" for _ in range(40)]
    copy, near, passage, item = clean[0], clean[1] + " more", text(50), text(30)
    rest = [copy, near, f"{text(9)} {passage}", f"{passage} {text(8)}", f"{text(20)} {item}", None, ""]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(clean + toxic + rest)]
    folder = staging_folder(spark, "corpus")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i >= 100)) for i in range(130)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, dict(enumerate(clean))


def test_stages(spark, corpus):
    folder, clean = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        docs = corpus_pipeline.staged(kept, "stage")
    found = {r.doc_id: r for r in docs.collect()}
    assert {i: found[i].text for i in clean} == clean
    assert set(found) - set(clean) == {142, 143, 145, 146}
    assert all(len(found[i].text.split()) < 10 and found[i].n_chars == len(found[i].text) for i in (142, 143))


def test_one_copy_stays_of_rows_with_equal_or_no_ids(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(5, one), (5, one), (None, one), (None, two), (None, two), (6, three), (6, four), (7, four), (None, None), (None, None), (8, ""), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(5, one), (None, two), (6, three), (6, four), *rows[-4:]], key=str)


def test_run_packs_what_is_left(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus[0])
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {*corpus[1], 142, 143, 145, 146}

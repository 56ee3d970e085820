"""Importance resampling against a plain computation with a full sort."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from rows import documents, made_up_texts

from canopy.llm import importance


def buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [crc32(run.encode()) % 10000 for run in runs]


def expected(texts, target, percent, min_words):
    """Features, weight, score and rank by id, for texts by id."""
    source = Counter(b for text in texts.values() for b in buckets(text)[1])
    wanted = Counter(b for text in target for b in buckets(text)[1])
    s_all, t_all, rows, fit = source.total() + 10000, wanted.total() + 10000, {}, []
    for key, text in texts.items():
        n_words, found = buckets(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows[key] = [len(found), weight, score, None]
        if n_words >= min_words:
            fit.append((-score, key))
    for rank, (_, key) in enumerate(sorted(fit)[: percent * len(fit) // 100], 1):
        rows[key][3] = rank
    return rows


def test_draw_equals_a_full_sort(spark):
    texts, target = [*made_up_texts(3, 300), "Wörter " * 5000], ["ab cd ef", None, "aa bb cc dd aa bb"]
    gain = importance.gains(importance.feature_counts(documents(spark, texts)), importance.feature_counts(documents(spark, target)))
    for percent, least in ((25, 20), (100, 1), (1, 20)):
        found = importance.draw(importance.score_texts(documents(spark, texts, score="clash", rank="clash"), gain), percent, least)
        rows = {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found.collect()}
        assert rows == expected(dict(enumerate(texts)), target, percent, least)


def test_every_cutoff_among_equal_scores_ids_and_rows(spark):
    rows = [(k % 3, None if k % 7 == 0 else k % 5, k) for k in range(41)]
    order = sorted((lost, -1 if key is None else key, row) for lost, key, row in rows)
    places = spark.createDataFrame([(a, -1 if b is None else b, c) for a, b, c in rows], "lost long, id long, row long").repartition(5)
    assert [importance.cutoff(places, rank) for rank in (1, 2, 13, 20, 40, 41)] == [order[rank - 1] for rank in (1, 2, 13, 20, 40, 41)]


def test_repeated_rows_and_missing_ids_are_drawn_once_each(spark):
    scored = spark.createDataFrame([(key, 30, 59, 5, 5) for key in (1, 1, 1, None, None, 2)], "doc_id long, n_words long, n_features long, weight long, score long")
    found = sorted((r["rank"] or 99, r.doc_id or 0) for r in importance.draw(scored, percent=50).collect())
    assert found == [(1, 0), (2, 0), (3, 1), (99, 1), (99, 1), (99, 2)]


def test_no_documents_and_no_target(spark):
    none = documents(spark, ["a"]).limit(0)
    gain = importance.gains(importance.feature_counts(none), importance.feature_counts(none))
    assert importance.draw(importance.score_texts(none, gain)).count() == 0
    assert set(gain.tolist()) == {0}

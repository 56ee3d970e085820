"""Drawing documents that resemble a target corpus, by importance resampling.

A text's features are its runs of one and two consecutive words, hashed into buckets.  A
bucket's gain says how much more frequent it is in the target than in the documents, and
a document's weight is the mean gain of its features.  With noise added to each weight
(the Gumbel trick), the highest scores are a draw without replacement in which a document's
chance follows its weight.

The score that just makes the draw is found exactly and without a sort of all documents:
every partition reports the median of the scores still in question, and the median of
those medians, weighted by how many scores each stands for, leaves at least a quarter of them
behind in each round.  Only the winners are sorted.

Defined results for odd input: null and empty texts have no features and weight 0; repeated
rows and equal scores are each drawn once, smaller ids first and null ids before all
others; very long texts are read whole; with an empty target or no documents, all
counts are smoothed; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.staging import staged
from canopy.llm.words import plain_words, utf8

BUCKETS = 10_000
#: What decides a document's place in the draw, the best first.
PLACE = ("lost", "id", "row")


class WordStarts(dict):
    """Checksum of each word and the space after it, from which that of a pair of words goes on."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 400_000:
            self.clear()
        value = self[word] = crc32(word + b" ")
        return value


def features(words: list[bytes], starts: WordStarts) -> np.ndarray:
    """Bucket of every run of one or two consecutive words."""
    if not words:
        return np.empty(0, np.int64)
    single = np.fromiter(map(crc32, words), np.int64, len(words))
    pairs = np.fromiter(map(crc32, words[1:], map(starts.__getitem__, words)), np.int64, len(words) - 1)
    return np.concatenate([single, pairs]) % BUCKETS


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``text`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, counts = WordStarts(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in utf8(batch.column(0)):
                counts += np.bincount(features(plain_words(text), starts), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "n"])

    sums = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in sums.collect():  # never more rows than buckets
        counts[row.bucket] = row.n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's smoothed share in target and source, floored."""
    total_s, total_t = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * total_s / ((s + 1) * total_t))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandfold Gumbel noise that depends on the id and the seed alone."""
    drawn = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def score_texts(documents: DataFrame, gain: np.ndarray, seed: int = 7) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = WordStarts()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                words = plain_words(text)
                found = features(words, starts)
                weight = int(gain[found].sum()) // len(found) if len(found) else 0
                rows.append((doc_id, len(words), len(found), weight, weight + noise(doc_id, seed)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "n_words", "n_features", "weight", "score"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long, score long")


def _middle(places: np.ndarray) -> tuple[int, ...]:
    """The median row of a table of places, in the order of its columns."""
    return tuple(places[np.lexsort(places.T[::-1])[(len(places) - 1) // 2]].tolist())


def _before(places: np.ndarray, pivot: tuple[int, ...]) -> np.ndarray:
    """Which places come before ``pivot``."""
    lost, key, row = places.T
    return (lost < pivot[0]) | (lost == pivot[0]) & ((key < pivot[1]) | (key == pivot[1]) & (row < pivot[2]))


def _reports(places: DataFrame, low: tuple | None, pivot: tuple | None, high: tuple | None) -> list:
    """Per partition, the number and the median of the places between ``low`` and ``pivot``, and of those up to ``high``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides: tuple[list, list] = ([], [])
        for batch in batches:
            found = np.stack([column.to_numpy() for column in batch.columns], axis=1)
            if low is not None:
                found = found[~_before(found, low) & (found != low).any(axis=1)]
            if high is not None:
                found = found[_before(found, high)]
            first = _before(found, pivot) if pivot else np.ones(len(found), bool)
            sides[0].append(found[first])
            rest = found[~first]
            sides[1].append(rest[(rest != pivot).any(axis=1)] if pivot else rest)
        rows = [(side, len(found), *_middle(found)) for side, parts in enumerate(sides) if parts and len(found := np.concatenate(parts))]
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["side", "n", *PLACE])

    kept = places
    if low is not None:  # lets the scan leave out what is settled
        kept = kept.where(F.col("lost") >= low[0])
    if high is not None:
        kept = kept.where(F.col("lost") <= high[0])
    return kept.mapInArrow(run, "side long, n long, lost long, id long, row long").collect()


def _pivot(reports: list) -> tuple[int, ...]:
    """The median of the partitions' medians, each weighted by the places it stands for."""
    reports, seen, total = sorted(reports, key=lambda r: tuple(r[2:])), 0, sum(r.n for r in reports)
    for report in reports:
        seen += report.n
        if 2 * seen >= total:
            return tuple(report[2:])
    raise ValueError("no places left")


def cutoff(places: DataFrame, rank: int) -> tuple[int, ...]:
    """The ``rank``-th place (from 1) of a stored table of different places, found by weighted medians of medians."""
    low = high = None
    left = _reports(places, None, None, None)
    while True:
        pivot = _pivot(left)
        sides = _reports(places, low, pivot, high)
        first = [r for r in sides if r.side == 0]
        ahead = sum(r.n for r in first)
        if rank == ahead + 1:
            return pivot
        if rank <= ahead:
            high, left = pivot, first
        else:
            low, left, rank = pivot, [r for r in sides if r.side == 1], rank - ahead - 1


def draw(scored: DataFrame, percent: int = 25, min_words: int = 20) -> DataFrame:
    """Add ``rank``: 1, 2, 3 ... for the ``percent`` of long enough documents with the highest scores, else null."""
    scored = staged(scored.withColumn("_row", F.monotonically_increasing_id()), "scored")
    fit = F.col("n_words") >= min_words
    lowest = F.lit(-(1 << 63)).cast("long")
    places = scored.where(fit).select((-F.col("score")).alias("lost"), F.coalesce("doc_id", lowest).alias("id"), F.col("_row").alias("row"))
    rank = percent * places.count() // 100
    none = F.lit(None).cast("long")
    if not rank:
        return scored.drop("_row").withColumn("rank", none)
    lost, key, row = cutoff(places, rank)
    own = F.struct((-F.col("score")).alias("lost"), F.coalesce("doc_id", lowest).alias("id"), F.col("_row").alias("row"))
    wins = fit & (own <= F.struct(F.lit(lost).cast("long").alias("lost"), F.lit(key).cast("long").alias("id"), F.lit(row).cast("long").alias("row")))
    # Sorted partitions are stored with the place of each row in its partition, to which the rows of those before are added.
    winners = scored.where(wins).orderBy(F.desc("score"), F.asc_nulls_first("doc_id"), "_row")
    winners = staged(winners.drop("_row").withColumn("_at", F.monotonically_increasing_id()), "winners")
    part, offsets, before = F.shiftright("_at", 33), [], 0
    for found in sorted(winners.groupBy(part.alias("part")).count().collect()):
        offsets.append((found[0], before))
        before += found[1]
    starts = winners.sparkSession.createDataFrame(offsets, "_part long, _start long")
    ranked = winners.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn(
        "rank", F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1).drop("_part", "_start", "_at")
    return ranked.unionByName(scored.where(~wins).drop("_row").withColumn("rank", none))

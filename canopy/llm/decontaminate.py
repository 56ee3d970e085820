"""Benchmark decontamination with suffix arrays over the training texts.

Each task builds a suffix array over the documents it holds, shard by shard, and
looks every suffix of every benchmark item up in it by binary search.  That yields
the longest verbatim match of an item in a document, with both places, and every
word that lies inside an occurrence of a window of the item.  Documents are read
once and never shuffled.

Words that occur in no item end a match, so the suffix array leaves them out; a
suffix is compared no further than the longest item reaches.

Defined results for odd input: a null or empty text has no words and no match; a
null or empty item matches nothing; items that share an id count as one; an item
without an id goes by the empty string; an item shorter than a window must occur
whole; very long texts are read whole; repeated rows give repeated results; an empty
table on either side gives no matches.  Result columns replace input columns that
share their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.llm.staging import staged
from canopy.llm.words import plain_words, utf8

RESULT = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))),
    T.StructField("matches", T.ArrayType(T.StructType([
        T.StructField("item_id", T.StringType()), T.StructField("words", T.LongType()),
        T.StructField("start", T.LongType()), T.StructField("item_start", T.LongType())]))),
])
#: Documents of a task share a suffix array until they hold this many bytes.
SHARD_BYTES = 16_000_000
#: Blocks of the benchmark that a task looks up before the result is stored.
PASSES = 4


class Items:
    """A block of benchmark items as word numbers, each item followed by a 0."""

    def __init__(self, rows: list[tuple[str, bytes | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.names = [name for name, _ in rows]
        words, owner, at, size = [], [], [], []
        for k, (_, text) in enumerate(rows):
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in plain_words(text)]
            words += [*numbers, 0]
            owner += [k] * (len(numbers) + 1)
            at += range(len(numbers) + 1)
            size += [min(window, len(numbers))] * (len(numbers) + 1)
        self.words = np.array(words, np.int64)
        self.owner, self.at, self.size = np.array(owner, np.int64), np.array(at, np.int64), np.array(size, np.int64)
        self.shortest = int(self.size[self.size > 0].min(initial=window))
        self.longest = int(self.at.max(initial=0))


def _runs(words: np.ndarray) -> np.ndarray:
    """How many words follow from each place up to the next 0, the place included."""
    stops = np.flatnonzero(words == 0)
    places = np.arange(len(words))
    return stops[np.searchsorted(stops, places)] - places


class SuffixRanks:
    """Order of all suffixes of a word sequence by their first 1, 2, 4, ... words.

    Two places have the same rank at a level if their next 2**level words agree; a
    suffix ends at the next 0.
    """

    def __init__(self, words: np.ndarray, longest: int):
        self.runs = _runs(words)
        self.levels = [words]
        while 1 << len(self.levels) < 2 * longest:
            rank, step = self.levels[-1], 1 << (len(self.levels) - 1)
            after = np.zeros_like(rank)
            after[:-step] = rank[step:]
            after[self.runs <= step] = 0
            self.levels.append(np.unique(rank * (rank.max() + 1) + after, return_inverse=True)[1])

    def by(self, size: int, places: np.ndarray) -> np.ndarray:
        """A number per place that orders it by its next ``size`` words."""
        level = size.bit_length() - 1
        rank = self.levels[level]
        return rank[places] * (rank.max() + 1) + rank[places + size - (1 << level)]

    def shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many words each pair of places has in common."""
        total = np.zeros(len(left), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            size, a, b = 1 << level, left + total, right + total
            same = (self.levels[level][a] == self.levels[level][b]) & (np.minimum(self.runs[a], self.runs[b]) >= size)
            total += same * size
        return total


def search(texts: list[bytes | None], items: Items) -> list[tuple[int, list[tuple[int, int]], list[tuple[str, int, int, int]]]]:
    """Per text: its number of words, the spans of words hit, and the longest match per item."""
    numbers = [np.fromiter(map(items.vocabulary.get, words, repeat(0)), np.int64, len(words)) for words in map(plain_words, texts)]
    lengths = np.array([len(n) for n in numbers], np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    found: list = [(int(n), [], []) for n in lengths]
    text = np.concatenate([part for n in numbers for part in (n, np.zeros(1, np.int64))]) if numbers else np.zeros(0, np.int64)
    if not len(text) or not items.vocabulary:
        return found

    # Keep the stretches that are long enough to hold a window, each with the 0 after it.
    runs = _runs(text)
    opens = np.flatnonzero((text != 0) & (np.append(0, text[:-1]) == 0) & (runs >= items.shortest))
    if not len(opens):
        return found
    sizes = runs[opens] + 1
    places = np.repeat(opens - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    joined = np.concatenate([text[places], items.words])
    ranks = SuffixRanks(joined, items.longest)
    suffixes = np.flatnonzero(ranks.runs[: len(places)] >= items.shortest)
    suffixes = suffixes[np.argsort(ranks.levels[-1][suffixes], kind="stable")]

    hits, owners = [], []
    for size in np.unique(items.size[items.size > 0]):
        asked = np.flatnonzero((items.size == size) & (ranks.runs[len(places):] >= size))
        held = suffixes[ranks.runs[suffixes] >= size]
        order, wanted = ranks.by(int(size), held), ranks.by(int(size), asked + len(places))
        low, high = np.searchsorted(order, wanted, "left"), np.searchsorted(order, wanted, "right")
        count = high - low
        hits.append(held[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())])
        owners.append(np.repeat(asked, count))
    hit, asked = np.concatenate(hits), np.concatenate(owners)
    if not len(hit):
        return found

    at = places[hit]
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + items.size[asked], -1)
    covered = np.diff(np.concatenate([[0], (np.cumsum(change) > 0).astype(np.int8)]))
    document = np.searchsorted(starts, at, "right") - 1
    for start, stop in zip(np.flatnonzero(covered == 1), np.flatnonzero(covered == -1)):
        k = int(np.searchsorted(starts, start, "right")) - 1
        found[k][1].append((int(start - starts[k]), int(stop - starts[k])))
    words = ranks.shared(hit, asked + len(places))
    order = np.lexsort((at, -words, items.owner[asked], document))
    first = np.ones(len(order), bool)
    first[1:] = (np.diff(document[order]) != 0) | (np.diff(items.owner[asked][order]) != 0)
    for i in order[first]:
        k = int(document[i])
        found[k][2].append((items.names[items.owner[asked[i]]], int(words[i]), int(at[i] - starts[k]), int(items.at[asked[i]])))
    return found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((start, stop))
    return out


def item_blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[Items]:
    """The benchmark in blocks of about ``block_bytes``, each small enough to broadcast."""
    rows, held, given = [], 0, False
    named = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("binary"))
    for name, text in named.toLocalIterator():
        rows.append((name, bytes(text) if text is not None else None))
        held += len(rows[-1][1] or b"")
        if held >= block_bytes:
            yield Items(rows, window)
            rows, held, given = [], 0, True
    if rows or not given:
        yield Items(rows, window)


def find_matches(documents: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 8_000_000) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``matches`` (longest match per item) to every document.

    Every block of the benchmark is a further pass over the rows within the same stage.
    After ``PASSES`` of them the result is stored and their blocks are released, so no task
    holds more of the benchmark than that.
    """
    kept = [f for f in documents.schema if f.name not in RESULT.names]
    names = [f.name for f in kept]
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in RESULT]
    result = documents.select(*[F.col(f"`{n}`") for n in names], *empty)
    held = []
    for block in item_blocks(benchmark, window, block_bytes):
        if len(held) == PASSES:
            result = staged(result, "matches")
            while held:
                held.pop().destroy()
        held.append(documents.sparkSession.sparkContext.broadcast(block))
        result = result.mapInArrow(_pass(held[-1], names), T.StructType([*kept, *RESULT]))
    return result.withColumn("n_words", F.coalesce("n_words", F.lit(0))).withColumns(
        {n: F.coalesce(n, F.array().cast(RESULT[n].dataType)) for n in ("hit_spans", "matches")})


def _pass(shared, names: list[str]):
    result = pa.schema([("n_words", pa.int64()),
                        ("hit_spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                        ("matches", pa.list_(pa.struct([("item_id", pa.string()), ("words", pa.int64()), ("start", pa.int64()), ("item_start", pa.int64())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            found, shard, held = [], [], 0
            for text in utf8(batch.column("text")):
                shard.append(text)
                held += len(text or b"")
                if held >= SHARD_BYTES:
                    found += search(shard, items)
                    shard, held = [], 0
            found += search(shard, items)
            spans = [[(s["start"], s["stop"]) for s in before or ()] for before in batch.column("hit_spans").to_pylist()]
            matches = [[tuple(m.values()) for m in before or ()] for before in batch.column("matches").to_pylist()]
            spans = [_merged(before + new[1]) for before, new in zip(spans, found)]
            columns = [
                pa.array([n for n, _, _ in found], result.field("n_words").type),
                pa.array([[{"start": a, "stop": b} for a, b in row] for row in spans], result.field("hit_spans").type),
                pa.array([[dict(zip(("item_id", "words", "start", "item_start"), m)) for m in before + new[2]]
                          for before, new in zip(matches, found)], result.field("matches").type)]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + columns, names=[*names, *result.names])

    return run


def hit_words() -> F.Column:
    """Number of a document's words inside some occurrence, from ``hit_spans``."""
    return F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda total, span: total + span["stop"] - span["start"])

"""Scoring texts with a language model smoothed by deleted interpolation.

The probability of a token mixes the maximum-likelihood estimates of all n-gram orders
and a uniform share.  The mixture weights depend on how often the context occurred, in
buckets of doubling frequency, and are learned by expectation-maximisation on held-out
counts: the training corpus is split into chunks, and each chunk's tokens are judged by
the counts of all other chunks.

Counts cover the whole training part.  They are gathered through ``exchange`` and stored
per token, so texts are scored in a pass of their own once the weights are known.

Defined results for odd input: a null or empty text is just its end token; without any
training text every token has the same probability; very long texts are scored whole;
repeated rows count each time; an empty table gives an empty table.  ``key`` may be null
or repeat.  Result columns replace input columns that share their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.llm import exchange as X
from canopy.llm.staging import staging_folder
from canopy.llm.words import HashCache, spaced_words, utf8, window_hashes

RESULT = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()), T.StructField("train_tokens", T.LongType()),
                       T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])
#: Tokens that no word can equal, since they hold a space.
END, START = b" end", b" start %d"
#: Counts and ratios are held in this many classes per doubling while the weights are learned.
FINE = 4
LEVELS = 256
TOKENS, TYPES = -1, -2
#: Stretches into which the hashes of a slot are divided while their counts are added up.
STRETCHES = 8


def planes(values: np.ndarray) -> bytes:
    """Whole numbers as byte planes, which compress well when most are small."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.int64)


def _class(values: np.ndarray) -> np.ndarray:
    """Class of positive numbers on a logarithmic scale; 0 stays 0."""
    with np.errstate(divide="ignore"):
        scaled = np.round(FINE * np.log2(values)) + LEVELS * 3 // 4
    return np.where(values > 0, np.clip(np.nan_to_num(scaled, neginf=1), 1, LEVELS - 1), 0).astype(np.int64)


def _value(classes: np.ndarray) -> np.ndarray:
    return np.where(classes > 0, 2.0 ** ((classes - LEVELS * 3 // 4) / FINE), 0)


def bucket(contexts: np.ndarray) -> np.ndarray:
    """Bucket of a context by how often it occurred: never, once, 2-3, 4-7, ..."""
    return np.where(contexts > 0, np.frexp(np.maximum(contexts, 1))[1], 0).astype(np.int64)


def learn_weights(cells: np.ndarray, counts: np.ndarray, order: int, tokens: int, types: int, rounds: int = 60) -> np.ndarray:
    """Mixture weights (bucket, order + 1), uniform share first, by expectation-maximisation.

    A cell holds a bucket and the classes of the count and the higher-order estimates of
    ``counts`` held-out tokens.
    """
    parts = np.empty((len(cells), order + 1))
    rest = cells
    for k in range(order, 0, -1):
        parts[:, k] = _value(rest % LEVELS)
        rest = rest // LEVELS
    parts[:, 0] = 1 / (types + 1)
    parts[:, 1] = np.minimum(1, parts[:, 1] / max(tokens, 1))
    weights = np.full((65, order + 1), 1 / (order + 1))
    groups = [(slice(None), np.arange(len(cells)))] + [(b, np.flatnonzero(rest == b)) for b in np.unique(rest)]
    for b, own in groups:  # all together first: the start for each bucket, and the answer for unseen ones
        now = weights[b].reshape(-1, order + 1)[0]
        for _ in range(rounds if len(own) else 0):
            share = parts[own] * now
            share *= (counts[own] / share.sum(axis=1))[:, None]
            now = share.sum(axis=0) + 1e-3
            now /= now.sum()
        weights[b] = now
    return weights


def score_texts(documents: DataFrame, trains: Column, key: str = "doc_id", text: str = "text", order: int = 2) -> DataFrame:
    """Replace ``text`` by the log10 probability of the whole text and related figures.

    Rows for which ``trains`` holds are learned from.  ``base_score`` is what a plain
    word-frequency model with add-half smoothing gives.
    """
    kept = [f for f in documents.schema if f.name not in (text, *RESULT.names)]
    names = [f.name for f in kept]
    rows = documents.select(*(f"`{n}`" for n in names), F.col(text).alias("_text"), F.coalesce(trains, F.lit(False)).alias("_trains"))
    rows = X.in_chunks(rows, key, per_slot=4)
    slots = -(-X.slots_of(documents) // 2)  # for each order; with many small chunks, more slots would mean many tiny messages
    bits = [X.enough_bits(48 if size == 1 else 40, slots) for size in range(1, order + 1)]
    lead = order - 1

    def load(table: pa.Table) -> tuple[X.Chunk, np.ndarray]:
        """The chunk, and which of its tokens train."""
        starts = [START % k for k in range(lead)]
        chunk = X.Chunk(table, key, utf8(table.column("_text")), lambda data: [*starts, *spaced_words(data and data.lower()), END], HashCache())
        learned = np.repeat(np.array(chunk.table.column("_trains").to_pylist(), bool), chunk.lengths)
        return chunk, learned

    def ngrams(chunk: X.Chunk, learned: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """One order after the other: places, different hashes, which one each place has, own counts."""
        for size in range(1, order + 1):
            places, hashes = chunk.windows(size)
            places = (places + size - 1).astype(np.int32)
            codes, which = np.unique(X.cut(hashes, bits[size - 1]), return_inverse=True)
            del hashes
            which = which.astype(np.int32)
            yield places, codes, which, np.bincount(which, weights=learned[places], minlength=len(codes)).astype(np.int32)

    def ask(group: tuple, table: pa.Table) -> pa.Table:
        return X.to_table([(size * slots + slot, group[0].as_py(), X.pack_keys(codes[own], bits[size]), planes(counts[own]))
                           for size, (_, codes, _, counts) in enumerate(ngrams(*load(table))) for slot, own in X.by_slot(codes, slots)], X.MESSAGE)

    def tell(group: tuple, table: pa.Table) -> pa.Table:
        """Add up the counts of all chunks, a stretch of the hashes at a time, so that little is held at once."""
        size, senders = group[0].as_py() // slots, list(zip(table.column("chunk").to_pylist(), table.column("slot").to_pylist()))
        keys = [X.unpack_keys(data.as_py(), bits[size]) for data in table.column("keys")]
        counts = [from_planes(data.as_py()).astype(np.int32) for data in table.column("notes")]
        low, high = min(int(k[0]) for k in keys), max(int(k[-1]) for k in keys)
        limits = np.array([low + (high - low) * part // STRETCHES for part in range(1, STRETCHES)], np.uint64)
        cuts = [[0, *np.searchsorted(k, limits).tolist(), len(k)] for k in keys]
        markers = X.cut(window_hashes(HashCache().hashes([START % k for k in range(lead)]), 1), bits[0])
        answers, types = [[] for _ in keys], 0
        for part in range(STRETCHES):
            own = [slice(c[part], c[part + 1]) for c in cuts]
            codes, which = np.unique(np.concatenate([k[o] for k, o in zip(keys, own)]), return_inverse=True)
            totals = np.bincount(which, weights=np.concatenate([c[o] for c, o in zip(counts, own)]), minlength=len(codes)).astype(np.int64)
            types += int((totals[~np.isin(codes, markers)] > 0).sum())
            for answer, told in zip(answers, np.split(totals[which], np.cumsum([o.stop - o.start for o in own])[:-1])):
                answer.append(told)
        told = [(chunk, slot, planes(np.concatenate(answer))) for (chunk, slot), answer in zip(senders, answers)]
        if size == 0:
            told.append((senders[0][0], -1, planes(np.array([types]))))
        return X.to_table(told, X.ANSWER)

    def count(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, learned = load(table)
        told = sorted(zip(answers.column("slot").to_pylist(), answers.column("notes").to_pylist()))
        types = sum(int(from_planes(notes)[0]) for slot, notes in told if slot < 0)
        by_order = [[notes for slot, notes in told if slot >= 0 and slot // slots == size] for size in range(order)]
        seen, others = np.zeros((2, order, len(chunk.hashes)), np.int64)
        for size, (places, codes, which, own) in enumerate(ngrams(chunk, learned)):
            total = np.concatenate([np.empty(0, np.int64), *map(from_planes, by_order[size])])
            seen[size, places], others[size, places] = total[which], (total - own)[which]
        tokens = np.flatnonzero(np.concatenate([np.arange(n) >= lead for n in chunk.lengths]))
        held = tokens[learned[tokens]]
        cell = bucket(others[order - 2, held - 1]) if order > 1 else np.zeros(len(held), np.int64)
        cell = cell * LEVELS + _class(others[0, held])
        for size in range(1, order):
            cell = cell * LEVELS + _class(others[size, held] / np.maximum(others[size - 1, held - 1], 1))
        cells, counts = np.unique(cell, return_counts=True)
        cells, counts = np.append(cells, [TOKENS, TYPES]), np.append(counts, [len(held), types])
        stored = [b"".join(planes(row) for row in seen[:, start: start + n]) for start, n in zip(chunk.starts, chunk.lengths)]
        texts, more = len(stored), len(cells)
        columns = [pa.concat_arrays([*chunk.table.column(f.name).chunks, pa.nulls(more, chunk.table.column(f.name).type)]) for f in kept]
        return pa.table([*columns, pa.array(stored + [None] * more, pa.binary()),
                         pa.array([None] * texts + cells.tolist(), pa.int64()), pa.array([0] * texts + counts.tolist(), pa.int64())],
                        names=[*names, "_seen", "_cell", "_n"])

    def grouped():
        return rows.groupBy("_chunk")

    answers = grouped().applyInArrow(ask, X.MESSAGE).groupBy("slot").applyInArrow(tell, X.ANSWER)
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in kept), T.StructField("_seen", T.BinaryType()),
                           T.StructField("_cell", T.LongType()), T.StructField("_n", T.LongType())])
    folder = staging_folder(documents.sparkSession, "token-counts")
    grouped().cogroup(answers.groupBy("chunk")).applyInArrow(count, schema).write.option("compression", "zstd").parquet(folder)
    stored = documents.sparkSession.read.schema(schema).parquet(folder)

    sums = {r["_cell"]: r["n"] for r in stored.where("_cell is not null").groupBy("_cell").agg(F.sum("_n").alias("n")).collect()}
    n, v = sums.pop(TOKENS, 0), sums.pop(TYPES, 0)
    weights = learn_weights(np.array(list(sums), np.int64), np.array(list(sums.values()), float), order, n, v)

    def figures(data: bytes) -> tuple[int, int, int, float, float]:
        seen = from_planes_rows(data, order)
        now, before = seen[:, lead:], seen[:, lead - 1: -1] if lead else seen
        share = weights[bucket(before[order - 2]) if lead else np.zeros(now.shape[1], np.int64)]
        total = share[:, 0] / (v + 1) + share[:, 1] * now[0] / max(n, 1)
        for size in range(1, order):
            total += share[:, size + 1] * now[size] / np.maximum(before[size - 1], 1)
        base = np.log10((now[0] + 0.5) / (n + 0.5 * (v + 1)))
        return now.shape[1], int((now[0] > 0).sum()), n, float(base.sum()), float(np.log10(total).sum())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = list(zip(*map(figures, batch.column("_seen").to_pylist()))) or [()] * len(RESULT)
            types = [pa.int64()] * 3 + [pa.float64()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + [pa.array(m, t) for m, t in zip(made, types)], names=[*names, *RESULT.names])

    return stored.where("_seen is not null").drop("_cell", "_n").mapInArrow(score, T.StructType([*schema.fields[: len(kept)], *RESULT]))


def from_planes_rows(data: bytes, order: int) -> np.ndarray:
    """The counts of each n-gram order at each token of a text."""
    size = len(data) // order
    return np.stack([from_planes(data[k * size: (k + 1) * size]) for k in range(order)])

"""Removing passages that occur more than once, by anchors on fixed blocks.

Every document is cut into blocks of half a window that do not overlap; these are the
index.  Every run of that many words, wherever it starts, probes it.  A repeated window
always holds a whole block of each of its places, so only windows around a block that
also occurs elsewhere need to be extended.  Extension compares whole windows, and
neighbouring windows that repeat join into maximal repeats.

The first comparison uses shortened hashes, which can only cause needless extensions;
the second uses 64 bits.  Among n different windows, about n * n / 2**65 pairs then agree
by chance and count as repeats: one pair in 6 * 10**9 windows, 27,000 in 10**12.  All copies of a passage are treated alike, and windows are judged on the
input, not on what is left of it.

Defined results for odd input: a null or empty text has no words and stays as it is; a
text shorter than a window loses nothing; very long texts are read whole; repeated rows
repeat each other's words; an empty table gives an empty table.  ``key`` may be null or
repeat.  Result columns replace input columns that share their names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from canopy.llm import exchange as X
from canopy.llm.words import HashCache, spaced_words, utf8

RESULT = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])
#: Slot number, in an answer, of what a chunk noted down for its own later use.
OWN = -1


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text``: the words outside repeated windows, joined by spaces."""
    block = (window + 1) // 2
    kept = [f for f in documents.schema if f.name not in RESULT.names]
    names = [f.name for f in kept]
    rows = X.in_chunks(documents.select(*(f"`{n}`" for n in names)), key)
    slots = X.slots_of(documents)
    short = X.enough_bits(32, slots)

    def load(table: pa.Table) -> X.Chunk:
        return X.Chunk(table, key, utf8(table.column(text)), spaced_words, HashCache())

    def runs(chunk: X.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Places of all runs, and for each its place in the list of different hashes, that list, and which runs are blocks."""
        places, hashes = chunk.windows(block)
        codes, which = np.unique(X.cut(hashes, short), return_inverse=True)
        document = np.searchsorted(chunk.starts, places, "right") - 1
        return places, which, codes, (places - chunk.starts[document]) % block == 0

    def probe(group: tuple, table: pa.Table) -> pa.Table:
        _, which, codes, is_block = runs(load(table))
        often = np.bincount(which, minlength=len(codes)) > 1
        indexed = np.bincount(which, weights=is_block, minlength=len(codes)) > 0
        return X.to_table([(slot, group[0].as_py(), X.pack_keys(codes[own], short), np.packbits(np.concatenate([often[own], indexed[own]])).tobytes())
                           for slot, own in X.by_slot(codes, slots)], X.MESSAGE)

    def match(bits: int, needs_block: bool):
        def run(group: tuple, table: pa.Table) -> pa.Table:
            asked = table.to_pylist()
            if group[0].as_py() < 0:
                return X.to_table([(m["chunk"], OWN, m["notes"]) for m in asked], X.ANSWER)
            keys = [X.unpack_keys(m["keys"], bits) for m in asked]
            notes = [X.bits_of(m["notes"], 2 * len(k)).reshape(2, -1) for m, k in zip(asked, keys)]
            codes, which = np.unique(np.concatenate(keys), return_inverse=True)
            often, indexed = np.concatenate(notes, axis=1)
            repeats = np.bincount(which, weights=1.0 + often, minlength=len(codes)) > 1
            if needs_block:
                repeats &= np.bincount(which, weights=indexed, minlength=len(codes)) > 0
            answers = np.split(repeats[which], np.cumsum([len(k) for k in keys])[:-1])
            return X.to_table([(m["chunk"], m["slot"], np.packbits(a).tobytes()) for m, a in zip(asked, answers)], X.ANSWER)
        return run

    def spread(codes: np.ndarray, answers: list[bytes]) -> np.ndarray:
        counts = [own.stop - own.start for _, own in X.by_slot(codes, slots)]
        return np.concatenate([X.bits_of(a, n) for a, n in zip(answers, counts)]) if counts else np.zeros(0, bool)

    def extend(group: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = load(table)
        places, which, codes, _ = runs(chunk)
        anchored = np.zeros(len(chunk.hashes) + 1, bool)
        anchored[places] = spread(codes, X.answers_of(answers))[which]
        at, hashes = chunk.windows(window)
        first = chunk.starts[np.searchsorted(chunk.starts, at, "right") - 1]
        tried = anchored[first - (first - at) // block * block]
        codes, counts = np.unique(hashes[tried], return_counts=True)
        rows = [(slot, group[0].as_py(), X.pack_keys(codes[own], 64), np.packbits(np.concatenate([counts[own] > 1, np.zeros(own.stop - own.start, bool)])).tobytes())
                for slot, own in X.by_slot(codes, slots)]
        return X.to_table([*rows, (OWN - group[0].as_py(), group[0].as_py(), None, np.packbits(tried).tobytes())], X.MESSAGE)

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = load(table)
        at, hashes = chunk.windows(window)
        own, *told = X.answers_of(answers)
        tried = X.bits_of(own, len(at))
        codes, which = np.unique(hashes[tried], return_inverse=True)
        repeated = at[tried][spread(codes, told)[which]]
        change = np.zeros(len(chunk.hashes) + 1, np.int64)
        change[repeated] += 1
        np.add.at(change, repeated + window, -1)
        gone = np.cumsum(change[:-1]) > 0
        removed, texts = [], []
        for data, start, length in zip(chunk.texts, chunk.starts, chunk.lengths):
            lost = gone[start: start + length]
            removed.append(int(lost.sum()))
            words = spaced_words(data)
            texts.append(b" ".join([words[i] for i in np.flatnonzero(~lost)] if removed[-1] else words))
        made = [pa.array(chunk.lengths), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
        return pa.table([chunk.table.column(n) for n in names] + made, names=[*names, *RESULT.names])

    def chunks():
        return rows.groupBy("_chunk")

    anchors = chunks().applyInArrow(probe, X.MESSAGE).groupBy("slot").applyInArrow(match(short, True), X.ANSWER)
    windows = chunks().cogroup(anchors.groupBy("chunk")).applyInArrow(extend, X.MESSAGE)
    found = windows.groupBy("slot").applyInArrow(match(64, False), X.ANSWER)
    return chunks().cogroup(found.groupBy("chunk")).applyInArrow(finish, T.StructType([*kept, *RESULT]))

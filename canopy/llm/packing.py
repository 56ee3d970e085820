"""Packing tokenised documents into sequences of a fixed length.

Documents are tokenised and cut at multiples of the sequence length.  The histogram
of piece lengths, which never has more entries than a sequence has tokens, is packed on
the driver: lengths are placed longest first, each into the shortest packs that still
take it, and only the number of uses of each packing pattern is kept.  The
patterns are then joined back to the pieces by their rank among pieces of equal length.

Defined results for odd input: a null text counts as an empty one, which is a document
of just the end token; very long documents give several pieces; equal rows are packed
each; an empty table gives an empty table.  Input columns that share a name with a
result column are left out.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECES = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "ids_crc32", "doc_tokens")])
#: Texts whose new stretches are tokenised together.
GROUP = 500
#: A space that belongs to the white space before it rather than to a word after it.
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")


class Tokens(dict):
    """Token ids, as little-endian 32-bit bytes, per stretch of text from one space to the next.

    Byte-level BPE never joins a word to the space after it, so texts can be
    tokenised stretch by stretch, and each different stretch once.  New stretches are
    tokenised together; the tokens that open with a space tell them apart again.
    """

    def __init__(self, path: str, limit: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True  # how the vocabulary writes a space

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, stretches: set[str]) -> None:
        """Remember the tokens of ``stretches``; forget all others when there are too many."""
        new = [s for s in stretches if s not in self]
        if len(self) > self.limit:
            again = {s: self[s] for s in stretches if s in self}  # the frequent ones, as a rule
            self.clear()
            self.update(again)
        spaced, others = [s for s in new if s[:1] == " "], [s for s in new if s[:1] != " "]
        self.update(zip(others, (ids.tobytes() for ids in self.encode(others))))
        groups = [spaced[k: k + 500] for k in range(0, len(spaced), 500)]
        for group, ids in zip(groups, self.encode(["".join(group) for group in groups])):
            data, starts = ids.tobytes(), [*(4 * np.flatnonzero(self.opens[ids])).tolist(), None]
            self.update(zip(group, (data[a:b] for a, b in zip(starts, starts[1:]))))

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """The tokens of each text."""
        cut = [None if "\0" in text or LOOSE_SPACE.search(text) else text.replace(" ", "\0 ").split("\0") for text in texts]
        self.learn(set().union(*(stretches for stretches in cut if stretches)))
        for text, stretches in zip(texts, cut):
            yield b"".join(map(self.__getitem__, stretches)) if stretches else self.encode([text])[0].tobytes()


@functools.lru_cache(maxsize=1)
def tokens_of(path: str) -> Tokens:
    """The tokens known to this worker process, shared by all tasks that it runs."""
    return Tokens(path)


def cut_pieces(documents: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise ``text``, add ``end_id``, and give one row per piece of at most ``length`` tokens."""
    kept = [f for f in documents.schema if f.name not in (*PIECES.names, "text")]
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokens_of(tokenizer)
        for batch in batches:
            owner, rows = [], []
            texts = [text or "" for text in batch.column("text").to_pylist()]
            groups = (tokens.ids(texts[k: k + GROUP]) for k in range(0, len(texts), GROUP))
            for k, ids in enumerate(chain.from_iterable(groups)):
                ids += end
                for at in range(0, len(ids), 4 * length):
                    piece = ids[at: at + 4 * length]
                    owner.append(k)
                    rows.append((at // 4, len(piece) // 4, crc32(piece), len(ids) // 4))
            own = batch.select([f.name for f in kept]).take(pa.array(owner, pa.int64()))
            yield pa.RecordBatch.from_arrays(own.columns + [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else
                                             own.columns + [pa.array([], pa.int64())] * len(PIECES), names=[f.name for f in kept] + PIECES.names)

    return documents.mapInArrow(run, T.StructType([*kept, *PIECES]))


def pack_histogram(counts: dict[int, int], length: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (piece lengths, longest first) with their numbers of uses.

    ``counts`` holds the number of pieces per length.  Each length goes into the shortest
    packs first; new packs are opened, and filled with it, when none has room.
    """
    by_room: list[dict[tuple[int, ...], int]] = [{} for _ in range(length + 1)]

    def add(room: int, pattern: tuple[int, ...], uses: int) -> None:
        if uses:
            by_room[room][pattern] = by_room[room].get(pattern, 0) + uses

    for size in sorted(counts, reverse=True):
        left = counts[size]
        for room in range(length - 1, size - 1, -1):
            while left and by_room[room]:
                pattern, uses = by_room[room].popitem()
                taken = min(left, uses)
                add(room, pattern, uses - taken)
                add(room - size, (*pattern, size), taken)
                left -= taken
        fit = length // size
        add(length - fit * size, (size,) * fit, left // fit)
        add(length - left % fit * size, (size,) * (left % fit), int(left % fit > 0))
    return [(pattern, uses) for patterns in by_room for pattern, uses in patterns.items()]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """For each length and pattern: length, first rank, pieces per use, first sequence, offset; sorted."""
    rows, ranks, sequence = [], {}, 0
    for pattern, uses in patterns:
        offset = 0
        for size in sorted(set(pattern), reverse=True):
            times = pattern.count(size)
            rows.append((size, ranks.get(size, 0), times, sequence, offset))
            ranks[size] = ranks.get(size, 0) + times * uses
            offset += times * size
        sequence += uses
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, length: int = 2048, slice_rows: int = 100_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which must be a stored table.

    Pieces of one length are ranked in slices of about ``slice_rows`` rows, so that a
    common length is spread over many tasks.
    """
    counts = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("_count"))
    slots = _slots(pack_histogram({r["length"]: r["_count"] for r in counts.collect()}, length))
    lengths = F.broadcast(counts.select("length", F.ceil(F.col("_count") / slice_rows).alias("_slices")))
    keyed = pieces.withColumn("_hash", F.xxhash64(*(f"`{c}`" for c in pieces.columns))).join(lengths, "length")
    keyed = keyed.withColumn("_slice", F.pmod("_hash", "_slices"))
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy("length", "_slice").agg(F.count(F.lit(1)).alias("_n")).select(
        "length", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    ranked = keyed.withColumn("_at", F.row_number().over(Window.partitionBy("length", "_slice").orderBy("_hash")) - 1)
    ranked = ranked.join(starts, ["length", "_slice"]).withColumn("_rank", F.col("_start") + F.col("_at"))
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = slots[:, 0] << 48 | slots[:, 1]
        for batch in batches:
            size, rank = (batch.column(n).to_numpy() for n in ("length", "_rank"))
            slot = slots[np.searchsorted(key, size << 48 | rank, "right") - 1]
            use, copy = np.divmod(rank - slot[:, 1], slot[:, 2])
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in names] + [pa.array(slot[:, 3] + use), pa.array(slot[:, 4] + copy * size)], names=[*names, "sequence_id", "offset"])

    schema = T.StructType([*(pieces.schema[n] for n in names), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.select(*(f"`{n}`" for n in names), "_rank").mapInArrow(run, schema)

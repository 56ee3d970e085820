"""Asking the whole corpus about n-grams without moving one row per n-gram.

Documents are dealt into chunks.  Each chunk sends every different n-gram hash it
holds once, sorted and packed, to the slot that is in charge of that range of hashes;
the slot sees what all chunks hold and answers in the order in which it was asked.
A hash that is frequent anywhere is thus sent once per chunk, so no slot is hot, and
what is sent grows with the corpus.

There are as many slots as ``spark.sql.shuffle.partitions`` and twice as many chunks; set
that so that a partition of the documents fits a task's memory with room to spare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.llm.words import HashCache, window_hashes

MESSAGE = T.StructType([T.StructField("slot", T.IntegerType()), T.StructField("chunk", T.IntegerType()),
                        T.StructField("keys", T.BinaryType()), T.StructField("notes", T.BinaryType())])
ANSWER = T.StructType([T.StructField("chunk", T.IntegerType()), T.StructField("slot", T.IntegerType()), T.StructField("notes", T.BinaryType())])


def slots_of(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_chunks(documents: DataFrame, key: str, per_slot: int = 2) -> DataFrame:
    """Add ``_chunk``, by the hash of ``key``, which decides where a document is worked on.

    There are ``per_slot`` chunks for each slot: more for work that needs much memory for each word.
    """
    return documents.withColumn("_chunk", F.pmod(F.xxhash64(F.col(key)), F.lit(per_slot * slots_of(documents))).cast("int"))


def enough_bits(base: int, slots: int) -> int:
    """Hash bits to send, in whole bytes: ``base`` and more the larger the corpus is."""
    return min(64, -(-(base + slots.bit_length()) // 8) * 8)


class Chunk:
    """The documents of a chunk in an order that does not depend on how they arrived."""

    def __init__(self, table: pa.Table, key: str, texts: list[bytes | None], words, cache: HashCache):
        keys = table.column(key).to_pylist()
        order = sorted(range(len(keys)), key=lambda i: (keys[i] is not None, keys[i], texts[i] or b""))
        self.table = table.take(pa.array(order, pa.int64()))
        self.texts = [texts[i] for i in order]
        hashes = [cache.hashes(words(text)) for text in self.texts]
        self.lengths = np.array([len(h) for h in hashes], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.hashes = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each run of ``size`` words of one document starts, and its hash."""
        whole = np.maximum(self.lengths - size + 1, 0)
        places = np.repeat(self.starts - np.cumsum(whole) + whole, whole) + np.arange(whole.sum())
        with np.errstate(over="ignore"):
            return places, window_hashes(self.hashes, size)[places] if len(places) else np.empty(0, np.uint64)


def cut(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Hashes with all but their first ``bits`` bits cleared."""
    return hashes & np.uint64((1 << 64) - (1 << (64 - bits)))


def pack_keys(codes: np.ndarray, bits: int) -> bytes:
    """Sorted hashes as byte planes, whose leading ones compress to almost nothing."""
    return codes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, : bits // 8].T.tobytes()


def unpack_keys(data: bytes, bits: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(bits // 8, -1)
    codes = np.zeros(planes.shape[1], np.uint64)
    for k, plane in enumerate(planes):
        codes |= plane.astype(np.uint64) << np.uint64(56 - 8 * k)
    return codes


def by_slot(codes: np.ndarray, slots: int) -> Iterator[tuple[int, slice]]:
    """The stretch of sorted hashes that each slot is in charge of."""
    slot = ((codes >> np.uint64(32)) * np.uint64(slots)) >> np.uint64(32)
    edges = np.flatnonzero(np.append(True, slot[1:] != slot[:-1])) if len(slot) else []
    for start, stop in zip(edges, [*edges[1:], len(slot)]):
        yield int(slot[start]), slice(start, stop)


def answers_of(table: pa.Table) -> list[bytes]:
    """Answers in the order of the hashes asked about."""
    rows = sorted(zip(table.column("slot").to_pylist(), table.column("notes").to_pylist()))
    return [notes for _, notes in rows]


def bits_of(notes: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(notes, np.uint8), count=count).astype(bool)


def to_table(rows: list[tuple], schema: T.StructType) -> pa.Table:
    types = {"integer": pa.int32(), "binary": pa.binary(), "long": pa.int64()}
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.table([pa.array(c, types[f.dataType.typeName()]) for c, f in zip(columns, schema)], names=schema.names)

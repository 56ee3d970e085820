"""Document fingerprints by one-permutation MinHash.

All shingles of a text are hashed once and dealt into ``BINS`` bins; each bin keeps
its smallest hash.  An empty bin copies the bin that comes first in its own fixed
random order of all bins (optimal densification).  The lowest ``BITS`` bits per bin
are stored, packed and in base64.  Chance agreements of so few bits are taken out
again when two fingerprints are compared.

Defined results for odd input: a null text counts as an empty one, and texts without
words share one fingerprint of their own; a text of fewer than ``SHINGLE`` words is
one shingle; equal texts have equal fingerprints; very long texts are read whole; an
empty table gives an empty table.  Result columns replace input columns that share
their names.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from canopy.llm.words import HashCache, mix, spaced_words, utf8, window_hashes

SHINGLE, BINS, BITS = 5, 512, 4


class Fingerprinter:
    """Computes fingerprints; remembers those of the texts it saw last."""

    def __init__(self) -> None:
        self.words = HashCache()
        self.seen: dict[bytes, bytes] = {}
        cells = np.arange(BINS * BINS, dtype=np.uint64).reshape(BINS, BINS)
        with np.errstate(over="ignore"):
            self.order = (mix(cells + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)

    def bins(self, text: bytes) -> np.ndarray:
        """The low bits that each bin stores."""
        hashes = self.words.hashes(spaced_words(text.lower()))
        with np.errstate(over="ignore"):
            shingles = window_hashes(hashes, min(SHINGLE, len(hashes))) if len(hashes) else np.zeros(1, np.uint64)
        shingles.sort()
        place = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
        first = np.append(True, place[1:] != place[:-1])
        full, values = place[first], (shingles[first] & np.uint64((1 << BITS) - 1)).astype(np.uint8)
        stored = np.zeros(BINS, np.uint8)
        stored[full] = values
        if len(full) < BINS:
            empty = np.ones(BINS, bool)
            empty[full] = False
            stored[empty] = values[self.order[empty][:, full].argmin(axis=1)]
        return stored

    def __call__(self, text: bytes | None) -> bytes:
        text = text or b""
        if text not in self.seen:
            if len(self.seen) >= 4:
                del self.seen[next(iter(self.seen))]
            stored = self.bins(text)
            self.seen[text] = base64.b64encode((stored[0::2] << BITS | stored[1::2]).tobytes())
        return self.seen[text]


def likeness(one: bytes, other: bytes) -> float:
    """Estimated share of common shingles, 0 to 1, corrected for agreement by chance."""
    differ = np.frombuffer(base64.b64decode(one), np.uint8) ^ np.frombuffer(base64.b64decode(other), np.uint8)
    agree = ((differ >> BITS == 0).sum() + (differ & (1 << BITS) - 1 == 0).sum()) / BINS
    chance = 0.5 ** BITS
    return max(0.0, float((agree - chance) / (1 - chance)))


def add_fingerprints(rows: DataFrame, texts: dict[str, str], compared: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace text columns by their fingerprints.

    ``texts`` maps each result column to the text column it is made from; those text
    columns are dropped.  ``compared`` maps further columns to two fingerprint columns,
    whose likeness they get.
    """
    compared = compared or {}
    made = [*texts, *compared]
    kept = [f for f in rows.schema if f.name not in made and f.name not in texts.values()]
    schema = T.StructType([*kept, *(T.StructField(n, T.StringType()) for n in texts), *(T.StructField(n, T.DoubleType()) for n in compared)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fingerprint = Fingerprinter()
        for batch in batches:
            found = {name: [] for name in texts}
            for row in zip(*(utf8(batch.column(source)) for source in texts.values())):
                for name, text in zip(texts, row):
                    found[name].append(fingerprint(text))
            likes = [pa.array(map(likeness, found[a], found[b]), pa.float64()) for a, b in compared.values()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept] + [pa.array(v, pa.binary()).cast(pa.string()) for v in found.values()] + likes, names=schema.names)

    return rows.mapInArrow(run, schema)


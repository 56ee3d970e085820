"""Splitting texts into words the same way in every corpus operator.

Texts travel as UTF-8 bytes: ``bytes`` methods touch ASCII letters and ASCII
white space only, which is exactly how the operators define case and words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash


def _letters_and_digits() -> bytes:
    table = bytearray(b" " * 256)
    for code in range(256):
        if 0x41 <= code <= 0x5A:
            table[code] = code + 32
        elif 0x30 <= code <= 0x39 or 0x61 <= code <= 0x7A or code >= 0x80:
            table[code] = code
    return bytes(table)


_PLAIN = _letters_and_digits()


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; none for null."""
    return text.translate(_PLAIN).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, unchanged; none for null."""
    return text.split() if text else []


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    """An Arrow text column as UTF-8 bytes per row."""
    return column.cast(pa.binary()).to_pylist()


class HashCache(dict):
    """64-bit hash per word, remembered for the words seen lately.

    The cache is emptied when it holds ``limit`` words, so a worker's memory stays
    bounded however many different words the corpus has.
    """

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def hashes(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection on uint64)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_STEP = 0x9E3779B97F4A7C15 | 3


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash per run of ``size`` consecutive word hashes, in order.

    Runs are joined by doubling, so the cost is O(log size) vector operations.
    """
    if len(words) < size:
        return np.empty(0, np.uint64)
    joined, covered = None, 0
    power, length = words, 1
    while True:
        shift = np.uint64(pow(_STEP, length, 1 << 64))
        if size & length:
            joined = power if joined is None else joined[: len(power) - covered] * shift + power[covered:]
            covered += length
        if 2 * length > size:
            return mix(joined)
        power = power[:-length] * shift + power[length:]
        length *= 2

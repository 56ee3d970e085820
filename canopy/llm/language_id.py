"""Guessing the language of texts with error-correcting output codes.

Each language has a codeword of bits.  One binary classifier per bit tells the languages
with a 1 from those with a 0: a naive Bayes model over the byte n-grams of a text's
words, each language counting alike however many texts it has.  A text's bits are
decoded to the language whose codeword costs the least loss, where a bit weighs more the
better its classifier tells its two sides apart.  A wrong bit or two is outvoted
by the others, and two codewords at nearly the same distance mark the text as ambiguous.

The n-grams are counted on the cluster, over a sample with a fixed expected size per language; the model
has one row per n-gram bucket and does not grow with the corpus.

Defined results for odd input: texts that are null, empty or without a letter are
``und`` with score 0; very long texts are read whole; labels that are null teach nothing;
with one known language every text with a letter gets it, with none every text is
``und``; equally near languages are settled by name; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
BUCKETS = 1 << 15
LONGEST = 4
#: Loss ratio between the two nearest languages below which a text counts as ambiguous.
CLEAR = 0.5
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def codewords(count: int, seed: int = 5) -> np.ndarray:
    """One codeword of -1 and 1 per language, so that no two bits split them alike.

    Up to five languages get every possible split.  More get random even splits, the draw
    with the greatest least distance between codewords out of 200.
    """
    if count <= 5:
        splits = np.arange(1, 1 << max(count - 1, 0))
        return np.where(splits[None, :] >> np.arange(count)[:, None] & 1, 1, -1)
    rng, bits, best = np.random.default_rng(seed), 7 + 4 * count.bit_length(), (-1, None)
    even = np.where(np.arange(count) % 2, 1, -1)
    for _ in range(200):
        code = np.stack([rng.permutation(even) for _ in range(bits)], axis=1)
        distance = (bits - code @ code.T) // 2 + bits * np.eye(count, dtype=int)
        best = max(best, (int(distance.min()), code), key=lambda pair: pair[0])
    return best[1]


def letter_stretches(text: str | None, words: int = 20_000) -> Iterator[str]:
    """The lower-cased words of a text with a space around each, in stretches of bounded length; none without letters."""
    found = LETTERS.findall(text.lower()) if text else []
    for at in range(0, len(found), words):
        yield f" {' '.join(found[at: at + words])} "


def grams(stretch: str) -> np.ndarray:
    """Buckets of all byte n-grams of one to ``LONGEST`` bytes."""
    data = np.frombuffer(stretch.encode(), np.uint8).astype(np.uint32)
    found, code = [], np.zeros(len(data), np.uint32)
    for size in range(1, min(LONGEST, len(data)) + 1):
        code = (code[: len(data) - size + 1] << np.uint32(8)) + data[size - 1:]
        found.append((code + np.uint32(size)) * np.uint32(0x9E3779B1) >> np.uint32(17))
    return np.concatenate(found)


def labelled_sample(documents: DataFrame, label: str = "lang", rows: int = 5000) -> DataFrame:
    """About ``rows`` labelled texts per language, chosen by a hash of the row, and all of a language with fewer."""
    drawn = F.pmod(F.xxhash64(*(f"`{c}`" for c in documents.columns)), F.lit(1 << 30)) / float(1 << 30)
    known = documents.where(F.col(label).isNotNull() & F.col("text").isNotNull()).select(F.col(label).alias("label"), "text", drawn.alias("drawn"))
    shares = known.groupBy("label").agg((F.lit(float(rows)) / F.count(F.lit(1))).alias("share"))  # one row per language
    return known.join(F.broadcast(shares), "label").where("drawn < share").select("label", "text")


def gram_counts(sample: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages by name, and how often each n-gram bucket occurs in each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, text in zip(*(column.to_pylist() for column in batch.columns)):
                own = counts.setdefault(label, np.zeros(BUCKETS, np.int64))
                for stretch in letter_stretches(text):
                    own += np.bincount(grams(stretch), minlength=BUCKETS)
        for label, own in counts.items():
            held = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(held), pa.string()), pa.array(held), pa.array(own[held])], names=["label", "bucket", "n"])

    found = sample.select("label", "text").mapInArrow(run, "label string, bucket long, n long")
    # Never more rows than languages times buckets.
    table = found.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names, places = np.unique(np.array(table["label"].to_pylist(), object).astype(str), return_inverse=True) if len(table) else ([], [])
    counts = np.zeros((len(names), BUCKETS), np.int64)
    if len(table):
        counts[places, table["bucket"].to_numpy()] = table["n"].to_numpy()
    return [str(name) for name in names], counts


@dataclass
class LanguageModel:
    """``table`` holds the log odds of every n-gram bucket, one row per bit; ``typical`` their usual mean over a text, whatever its sign."""

    names: list[str]
    code: np.ndarray
    table: np.ndarray
    typical: np.ndarray

    def guess(self, text: str | None) -> tuple[str, float, bool]:
        """Language of a text, a score from 0 to 1, and whether another language is about as near."""
        counts, size = np.zeros(BUCKETS, np.float32), 0
        for stretch in letter_stretches(text):
            found = grams(stretch)
            counts += np.bincount(found, minlength=BUCKETS)
            size += len(found)
        if not size or not self.names:
            return UNKNOWN, 0.0, True
        if len(self.names) == 1:
            return self.names[0], 1.0, False
        bits = self.table @ counts / size / self.typical
        losses = (self.typical / self.typical.mean()) @ np.logaddexp(0, -4 * self.code.T * bits[:, None])
        order = np.argsort(losses, kind="stable")
        shares = np.exp(losses[order[0]] - losses)
        return self.names[order[0]], float(1 / shares.sum()), bool(losses[order[0]] > CLEAR * losses[order[1]])


def train(names: list[str], counts: np.ndarray) -> LanguageModel:
    """Fit the classifier of every bit from n-gram counts by language."""
    code = codewords(len(names)) if names else np.ones((0, 0), int)
    shares = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
    table, typical = [], []
    for bit in code.T:
        sides = [shares[bit == side].mean(axis=0) for side in (1, -1)]
        table.append(np.log(sides[0] / sides[1]))
        typical.append(max(((sides[0] - sides[1]) * table[-1]).sum() / 2, 1e-9))
    return LanguageModel(names, code, np.array(table, np.float32).reshape(-1, BUCKETS), np.array(typical))


def fit(sample: DataFrame) -> LanguageModel:
    return train(*gram_counts(sample))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, read from ``text`` alone."""
    added = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())])
    kept = [f for f in documents.schema if f.name not in added.names]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*map(shared.value.guess, batch.column("text").to_pylist()))) or [()] * 3
            types = (pa.string(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + [pa.array(c, t) for c, t in zip(found, types)],
                                             names=[f.name for f in kept] + added.names)

    return documents.mapInArrow(run, T.StructType([*kept, *added]))

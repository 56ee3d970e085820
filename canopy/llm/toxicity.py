"""Toxicity scores from a small convolutional text classifier.

Words become sums of hashed embeddings (of the word and of its first letters, so
that unseen endings still count), filters of several widths slide over them, and
the maximum of each filter over the whole text feeds a logistic output.  The model
is trained in numpy on a bounded sample of labelled rows, then broadcast; its size
is fixed.  Scores use nothing but the text.

Thresholds are calibrated by language: the labelled sample also yields a word
model of its languages, which guesses a text's language from its words.  The score
is shifted so that every language's own threshold lies at ``CUT``.

Defined results for odd input: null and empty texts are scored alike, as a text
without words; rows with a null label or text teach nothing; with labels of one
kind or none at all every score is that kind's smoothed share; very long texts are
read whole; an empty table gives an empty table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.llm.words import plain_words, utf8

CUT = 0.7
BUCKETS = 1 << 16
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
#: Words between two texts, so that no filter window spans both.
GAP = max(WIDTHS)


class FeatureCache(dict):
    """Three hashed features per word: the word and its first four and six bytes."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        a, b, c = (zlib.crc32(x) % BUCKETS for x in (word, b"4" + word[:4], b"6" + word[:6]))
        value = self[word] = a | b << 16 | c << 32
        return value

    def features(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Features of all words (n, 3), with gaps of -1, and where each text starts."""
        ids, starts, at = [], [], 0
        for text in texts:
            words = plain_words(text)
            found = np.full(len(words) + GAP, -1, np.int64)
            found[: len(words)] = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
            ids.append(found)
            starts.append(at)
            at += len(found)
        flat = np.concatenate(ids)
        split = np.stack([flat & 0xFFFF, flat >> 16 & 0xFFFF, flat >> 32 & 0xFFFF], axis=1)
        split[flat < 0] = BUCKETS
        return split, np.array(starts)


def _pooled(slid: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Maximum per text of what the filters of one width give at each place.

    ``slid`` holds (width, filters, words): what each word adds at each place of a filter.
    """
    width, rows = len(slid), slid.shape[2] - len(slid) + 1
    total = slid[0, :, :rows].copy()
    for k in range(1, width):
        total += slid[k, :, k: k + rows]
    for k in range(1, width):  # windows that would reach into the next text
        total[:, starts[1:] - k] = -np.inf
    return np.maximum.reduceat(total, starts, axis=1)


@dataclass
class ToxicityModel:
    """A trained classifier.

    ``table`` holds what each hashed feature adds to each filter place, widths after
    each other; its last column, like that of ``languages``, is for the gaps.
    """

    table: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: float
    languages: np.ndarray
    shifts: np.ndarray

    def logits(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        words = self.table.take(features[:, 0], axis=1)
        words += self.table.take(features[:, 1], axis=1)
        words += self.table.take(features[:, 2], axis=1)
        pooled, at = [], 0
        for width in WIDTHS:
            pooled.append(_pooled(words[at: at + width * FILTERS].reshape(width, FILTERS, -1), starts))
            at += width * FILTERS
        return self.out @ np.maximum(np.concatenate(pooled) + self.bias[:, None], 0) + self.out_bias

    def guesses(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Index of each text's likeliest language, judged by its words."""
        return np.add.reduceat(self.languages.take(features[:, 0], axis=1), starts, axis=1).argmax(axis=0)

    def scores(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        raw = self.logits(features, starts) + self.shifts[self.guesses(features, starts)]
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def train(texts: list[bytes], toxic: np.ndarray, languages: list[str], epochs: int = 4, seed: int = 7) -> ToxicityModel:
    """Fit the classifier, then calibrate a threshold for each language of the sample."""
    rng, names = np.random.default_rng(seed), sorted(set(languages)) or [""]
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    if not 0 < toxic.sum() < len(toxic):
        none = np.zeros(FILTERS * len(WIDTHS))
        return ToxicityModel(np.zeros((FILTERS * sum(WIDTHS), BUCKETS + 1), np.float32), none, none,
                             float(np.log(share / (1 - share))), np.zeros((1, BUCKETS + 1), np.float32), np.zeros(1))
    cache = FeatureCache()
    docs = [cache.features([text])[0] for text in texts]

    # The first coordinate of an embedding starts as how much likelier its feature is in toxic texts.
    seen = np.zeros((2, BUCKETS + 1))
    for doc, label in zip(docs, toxic):
        seen[int(label), np.unique(doc)] += 1
    embed = rng.normal(0, 0.1, (BUCKETS + 1, SIZE)).astype(np.float32)
    embed[:, 0] = (np.log((seen[1] + 4 * share) / share) - np.log((seen[0] + 4 * (1 - share)) / (1 - share))) / 3
    embed[BUCKETS] = 0
    filters = [rng.normal(0, 0.1, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
    for weights in filters:
        weights[0, 0, : FILTERS - 1] += 0.5
    bias = np.full(FILTERS * len(WIDTHS), -0.5)
    out, out_bias = np.full(FILTERS * len(WIDTHS), 0.2), -2.0

    places = [slice(k * FILTERS, (k + 1) * FILTERS) for k in range(len(WIDTHS))]
    weight = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share))
    for epoch in range(epochs):
        rate = 0.05 / (1 + 0.3 * epoch)
        for i in rng.permutation(len(docs)):
            doc = docs[i]
            words = embed[doc].sum(axis=1)
            best, pooled = [], np.empty(len(bias))
            for width, weights, place in zip(WIDTHS, filters, places):
                rows = len(words) - width + 1
                total = sum(words[k: k + rows] @ weights[k] for k in range(width))
                best.append(total.argmax(axis=0))
                pooled[place] = total[best[-1], range(FILTERS)]
            active = np.maximum(pooled + bias, 0)
            error = np.clip(weight[i] * (1 / (1 + np.exp(-np.clip(active @ out + out_bias, -30, 30))) - toxic[i]), -1, 1)
            back = error * out * (active > 0)
            out -= rate * (error * np.clip(active, 0, 5) + 1e-4 * out)
            out_bias -= rate * error
            bias -= rate * back
            for width, weights, place, at in zip(WIDTHS, filters, places, best):
                for k in range(width):
                    for f in range(FILTERS):
                        slope = back[place][f]
                        if slope:
                            features = doc[at[f] + k]
                            change = slope * weights[k, :, f]
                            weights[k, :, f] -= rate * slope * np.clip(words[at[f] + k], -3, 3)
                            embed[features[features < BUCKETS]] -= rate * change
    table = np.concatenate([np.einsum("bs,wsf->wfb", embed, weights).reshape(-1, BUCKETS + 1) for weights in filters])

    counts = np.full((BUCKETS + 1, len(names)), 0.5)
    for doc, name in zip(docs, languages):
        np.add.at(counts[:, names.index(name)], doc[:-GAP, 0], 1)
    likely = np.log(counts / counts.sum(axis=0))
    likely[BUCKETS] = 0
    model = ToxicityModel(table.astype(np.float32), bias, out, out_bias, np.ascontiguousarray(likely.T, np.float32), np.zeros(len(names)))
    return _calibrated(model, docs, toxic)


def _calibrated(model: ToxicityModel, docs: list[np.ndarray], toxic: np.ndarray) -> ToxicityModel:
    """Give every language the threshold in the middle of the gap that errs least on the sample."""
    start = np.zeros(1, np.int64)
    raw = np.array([model.logits(doc, start)[0] for doc in docs])
    spoken = np.array([model.guesses(doc, start)[0] for doc in docs])
    for k in range(len(model.shifts)):
        own = spoken == k
        values, labels = raw[own], toxic[own]
        if not 0 < labels.sum() < len(labels):
            values, labels = raw, toxic
        order = np.argsort(values)
        values, labels = values[order], labels[order]
        errors = np.append(0, np.cumsum(labels)) + (1 - labels).sum() - np.append(0, np.cumsum(1 - labels))
        at = np.flatnonzero(errors == errors.min())
        edges = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
        width = np.concatenate([[0], values[1:] - values[:-1], [0]])
        model.shifts[k] = np.log(CUT / (1 - CUT)) - edges[at[width[at].argmax()]]
    return model


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int = 4000) -> DataFrame:
    """At most ``rows`` labelled documents, half of each kind where there are enough.

    The choice depends on doc_id alone, so repeated runs train the same model.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    halves = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2) for kind in (0, 1)]
    chosen = F.broadcast(halves[0].unionByName(halves[1]))
    lang = F.coalesce(F.col("lang"), F.lit("")) if "lang" in documents.columns else F.lit("")
    return documents.where("text is not null").join(chosen, "doc_id").select("doc_id", "text", lang.alias("lang"), "toxic")


def fit(sample: DataFrame) -> ToxicityModel:
    """Train on a labelled sample, which must fit the driver (see ``labelled_sample``)."""
    table = sample.orderBy("doc_id").toArrow()
    return train(utf8(table["text"]), np.array(table["toxic"].to_pylist(), np.int64), table["lang"].to_pylist())


def score(documents: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add ``column``: how likely each text is toxic, from 0 to 1; ``CUT`` and more counts as toxic."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([f for f in documents.schema if f.name != column] + [T.StructField(column, T.DoubleType())])
    kept = [f.name for f in documents.schema if f.name != column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, trained = FeatureCache(), shared.value
        for batch in batches:
            texts = utf8(batch.column("text"))
            found = [np.empty(0)]
            group, held = [], 0
            for k, text in enumerate(texts):
                group.append(text)
                held += len(text or b"")
                if held > 1_000_000 or k == len(texts) - 1:
                    found.append(trained.scores(*cache.features(group)))
                    group, held = [], 0
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in kept] + [pa.array(np.concatenate(found))], names=[*kept, column])

    return documents.mapInArrow(run, schema)

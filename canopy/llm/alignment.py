"""Aligning the tokens that two tokenizers give the same texts.

The first tokenizer is a byte-level one (A), the second a sentence-piece model (B), which puts
a space before each text, so A reads the text with a space as well.  Tokens whose byte
ranges overlap belong together.  Every token points to the farthest token to the right
that it overlaps; replacing each pointer by the pointer of its target, again and again, doubles the
reach of all at once, until every token points to the last one of its group.

Neither tokenizer joins a character to a space after it, so texts are cut before each space
that follows other characters, and every different stretch is aligned only once per batch of new ones.

How many documents link a pair of ids is counted over the whole corpus: each partition sums
up its own pairs, the sums are added by pair, and every partition gets back the totals of the pairs
it holds.

Defined results for odd input: texts that are null or empty, and texts that a tokenizer changes (such as
those with the character B writes for a space), have no tokens and count nowhere; strings of special tokens are
plain text; very long texts are aligned whole; repeated rows are documents each; an empty
table gives an empty table.  Input columns that share a name with a result column are left out.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.llm.staging import staged

COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
#: How sentence-piece models write a space.
SPACE = "▁"
#: A space that belongs to the white space before it.
LOOSE_SPACE = re.compile(r"\s ")
WORD_END = re.compile(r"(?<=\S)(?= )")
#: Stretches tokenised as one text.
JOINED = 500


def byte_level(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary, which writes printable bytes as they are and the others from U+0100 on."""
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    letters = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    found = [b""] * (max(vocabulary.values()) + 1)
    for token, at in vocabulary.items():
        found[at] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
    return found


def piece_bytes(piece: str) -> bytes:
    """The bytes of a sentence piece; ``<0x41>`` stands for a single byte."""
    return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", piece) else piece.replace(SPACE, " ").encode()


def last_of_group(start_a: np.ndarray, end_a: np.ndarray, start_b: np.ndarray, end_b: np.ndarray) -> np.ndarray:
    """For each token of A, then of B, the last token of its group, found by pointer jumping.

    Both lists cover the same bytes without gaps.  Where two tokens end at the same byte, B's is the last.
    """
    ahead_b = np.searchsorted(start_b, end_a, "left") - 1  # the last token of B that starts before each of A ends
    ahead_a = np.searchsorted(start_a, end_b, "left") - 1
    to_b = end_b[ahead_b] >= end_a
    to_a = end_a[ahead_a] > end_b
    point = np.concatenate([np.where(to_b, len(start_a) + ahead_b, np.arange(len(start_a))),
                            np.where(to_a, ahead_a, len(start_a) + np.arange(len(start_b)))])
    while True:
        further = point[point]
        if np.array_equal(further, point):
            return point
        point = further


class Aligner:
    """What is known of the stretches of text seen lately: token numbers, links and groups.

    It forgets them when there are more than ``limit``, so a worker's memory stays bounded.
    """

    def __init__(self, byte_level_path: str, piece_path: str, limit: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b, self.limit = Tokenizer.from_file(byte_level_path), SentencePieceProcessor(model_file=piece_path), limit
        self.a.encode_special_tokens = True
        with open(byte_level_path, encoding="utf-8") as file:
            special = {t["id"] for t in json.load(file)["added_tokens"]}
        bytes_a = [b"" if at in special else data for at, data in enumerate(byte_level(self.a.get_vocab()))]
        bytes_b = [piece_bytes(self.b.id_to_piece(at)) for at in range(self.b.get_piece_size())]
        self.bytes = (bytes_a, bytes_b)
        self.sizes = tuple(np.array([len(data) for data in table], np.int64) for table in self.bytes)
        # Each id as text with what may follow it in a list of groups: A's "," and "|", then B's "," and ";".
        self.written = [f"{at}{mark}" for table, marks in zip(self.bytes, (",|", ",;")) for mark in marks for at in range(len(table))]
        self.space = self.b.piece_to_id(SPACE)
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.numbers = np.zeros((0, 3), np.int32)  # tokens of A, tokens of B, groups; -1 where a tokenizer changes the text
        self.links: list[bytes] = []
        self.groups: list[str] = []

    def _ids(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of texts that each open with a space."""
        spaced = [text[1:] for text in texts]
        return [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)], [
            ids if text else [self.space] for text, ids in zip(spaced, self.b.encode(spaced, num_threads=1))]

    def _joined(self, table: int, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes[table].__getitem__, ids))

    def learn(self, stretches: set[str]) -> None:
        """Align new stretches, many at a time."""
        self.fresh: list[np.ndarray] = []
        new = [s for s in stretches if s not in self.places]
        if len(self.places) + len(new) > self.limit:
            again = [s for s in stretches if s in self.places]  # the frequent ones, as a rule
            at = [self.places[s] for s in again]
            held = again, self.numbers[at], [self.links[k] for k in at], [self.groups[k] for k in at]
            self.clear()
            self._store(*held)
        closed, open_ended = [s for s in new if not s[-1].isspace()], [s for s in new if s[-1].isspace()]
        texts = [closed[k: k + JOINED] for k in range(0, len(closed), JOINED)] + [[s] for s in open_ended]
        whole = ["".join(text) for text in texts]
        for text, joined, a, b in zip(texts, whole, *self._ids(whole)):
            data = joined.encode()
            if self._joined(0, a) == data == self._joined(1, b):
                self._add(text, a, b)
            else:  # some stretch is changed
                for stretch, own_a, own_b in zip(text, *self._ids(text)):
                    if self._joined(0, own_a) == stretch.encode() == self._joined(1, own_b):
                        self._add([stretch], own_a, own_b)
                    else:
                        self._store([stretch], np.array([[-1, 0, 0]]), [b""], [""])
        self.numbers = np.concatenate([self.numbers, *self.fresh])

    def _store(self, stretches: list[str], numbers: np.ndarray, links: list[bytes], groups: list[str]) -> None:
        self.places.update(zip(stretches, range(len(self.links), len(self.links) + len(stretches))))
        self.fresh.append(numbers)
        self.links += links
        self.groups += groups

    def _add(self, stretches: list[str], a: list[int], b: list[int]) -> None:
        ids_a, ids_b = np.array(a, np.int64), np.array(b, np.int64)
        end_a, end_b = np.cumsum(self.sizes[0][ids_a]), np.cumsum(self.sizes[1][ids_b])
        start_a, start_b = end_a - self.sizes[0][ids_a], end_b - self.sizes[1][ids_b]
        last = last_of_group(start_a, end_a, start_b, end_b)
        ends = np.unique(last)  # in the order of the text, as each is a token of B
        group_a, group_b = np.searchsorted(ends, last[: len(a)]), np.searchsorted(ends, last[len(a):])

        # All overlapping pairs: each token of A with a run of tokens of B.
        first = np.searchsorted(end_b, start_a, "right")
        wide = np.searchsorted(start_b, end_a, "left") - first
        before = np.cumsum(wide) - wide
        partner = np.arange(wide.sum()) - np.repeat(before - first, wide)
        links = (np.repeat(ids_a, wide) << 16 | ids_b[partner]).astype(np.uint32)

        # The groups as text: A's tokens, then B's, group by group.
        sizes = [len(table) for table in self.bytes]
        marked = np.empty(len(a) + len(b), np.int64)
        marked[np.arange(len(a)) + np.searchsorted(group_b, group_a, "left")] = ids_a + sizes[0] * np.append(group_a[1:] != group_a[:-1], True)
        marked[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = 2 * sizes[0] + ids_b + sizes[1] * np.append(group_b[1:] != group_b[:-1], True)
        written = list(map(self.written.__getitem__, marked.tolist()))

        edge = np.cumsum([len(s.encode()) for s in stretches])
        to_a, to_b = np.searchsorted(end_a, edge, "right"), np.searchsorted(end_b, edge, "right")
        upto = np.stack([to_a, to_b, np.append(group_b, len(ends))[to_b]], axis=1)
        cut_links = [0, *np.append(before, len(links))[to_a].tolist()]
        cut_text = [0, *(to_a + to_b).tolist()]
        data = links.tobytes()
        self._store(stretches, np.diff(upto, axis=0, prepend=0), [data[4 * x: 4 * y] for x, y in zip(cut_links, cut_links[1:])],
                    ["".join(written[x:y]) for x, y in zip(cut_text, cut_text[1:])])

    def align(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, str] | None]:
        """Per text its numbers of tokens and groups, its links as pairs of ids, and its groups as text; None without tokens."""
        cut = []
        for text in texts:
            if not text or SPACE in text:
                cut.append(None)
            elif "\0" in text or LOOSE_SPACE.search(text) or text[0].isspace():
                cut.append(WORD_END.split(" " + text))
            else:
                cut.append((" " + text).replace(" ", "\0 ").split("\0")[1:])
        self.learn(set().union(*(stretches for stretches in cut if stretches)))
        for stretches in cut:
            places = list(map(self.places.__getitem__, stretches or ()))
            numbers = self.numbers[places]
            if not places or (numbers[:, 0] < 0).any():
                yield None
            else:
                links = np.frombuffer(b"".join(map(self.links.__getitem__, places)), np.uint32)
                yield numbers.sum(axis=0), links, "".join(map(self.groups.__getitem__, places))[:-1]


@functools.lru_cache(maxsize=1)
def aligner_of(byte_level_path: str, piece_path: str) -> Aligner:
    """The aligner of this worker process, shared by all tasks that it runs."""
    return Aligner(byte_level_path, piece_path)


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of 32-bit numbers, byte by byte, so that equal leading bytes lie together."""
    return np.stack(columns).astype("<u4").view(np.uint8).reshape(len(columns), -1, 4).transpose(0, 2, 1).tobytes()


def _unpacked(data: bytes, columns: int = 2) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(columns, 4, -1).transpose(0, 2, 1)).view("<u4")[..., 0]


class PairSums:
    """In how many documents of a partition each pair of ids is linked."""

    def __init__(self):
        self.pairs, self.counts, self.new, self.held = np.empty(0, np.uint32), np.empty(0, np.int64), [], 0

    def add(self, pairs: np.ndarray) -> None:
        self.new.append(pairs)
        self.held += len(pairs)
        if self.held > 2_000_000 + len(self.pairs):
            self.settle()

    def settle(self) -> None:
        pairs, counts = np.unique(np.concatenate([np.empty(0, np.uint32), *self.new]), return_counts=True)
        both, places = np.unique(np.concatenate([self.pairs, pairs]), return_inverse=True)
        self.pairs, self.counts = both, np.bincount(places, np.concatenate([self.counts, counts]), len(both)).astype(np.int64)
        self.new, self.held = [], 0


def _aligned(documents: DataFrame, tokenizers: tuple[str, str], keep_groups: bool) -> DataFrame:
    """One row per document, with its pairs; then one row per partition with the pairs of all its documents, marked by ``_total``."""
    kept = [f for f in documents.schema if f.name not in (*COUNTS, "groups", "groups_sha256", "text")]
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in kept), *(T.StructField(n, T.LongType()) for n in COUNTS[:4]),
                           *([T.StructField("groups", T.StringType())] if keep_groups else []), T.StructField("groups_sha256", T.StringType()),
                           T.StructField("_chunk", T.IntegerType()), T.StructField("_total", T.BooleanType()), T.StructField("_pairs", T.BinaryType())])
    types = (pa.int64(),) * 4 + (pa.string(),) * (1 + keep_groups) + (pa.int32(), pa.bool_(), pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunk, sums, own = aligner_of(*tokenizers), TaskContext.get().partitionId(), PairSums(), None
        for batch in batches:
            own = batch.select([f.name for f in kept])
            for at in range(0, len(batch), 500):
                rows = []
                for found in aligner.align(batch.column("text")[at: at + 500].to_pylist()):
                    numbers, links, groups = found or (np.zeros(3, int), np.empty(0, np.uint32), "")
                    pairs, times = np.unique(links, return_counts=True)
                    sums.add(pairs)
                    digest = sha256(groups.encode()).hexdigest() if found else ""
                    rows.append((*numbers.tolist(), len(links), *([groups] if keep_groups else []), digest, chunk, False, _packed(pairs, times)))
                part = own.slice(at, 500)
                yield pa.RecordBatch.from_arrays(part.columns + [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=schema.names)
        if own is not None:
            sums.settle()
            row = (None,) * (len(types) - 3) + (chunk, True, _packed(sums.pairs, sums.counts))
            yield pa.RecordBatch.from_arrays([pa.nulls(1, c.type) for c in own.columns] + [pa.array([v], t) for v, t in zip(row, types)], names=schema.names)

    return documents.mapInArrow(run, schema)


def _pair_rows(totals: DataFrame) -> DataFrame:
    """One row per partition and pair of ids linked in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(*(column.to_pylist() for column in batch.columns)):
                pairs, counts = _unpacked(data).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), chunk, np.int32)), pa.array(pairs), pa.array(counts)], names=["_chunk", "pair", "n"])

    return totals.select("_chunk", "_pairs").mapInArrow(run, "_chunk int, pair long, n long")


def align(documents: DataFrame, byte_level_path: str, piece_path: str, keep_groups: bool = False) -> DataFrame:
    """Add token, group and link numbers, the digest of the groups, and corpus-wide counts of the links.

    ``groups`` lists the ids of every group, like ``1,2|7;3|8,9``; such text is several times as long as the
    document, so it is only added with ``keep_groups``.  A pair's count is the number of documents that link it.
    ``n_best`` counts the links whose pair has the highest count of all pairs with the same A, ``count_sum`` adds up the
    counts of all links.
    """
    rows = staged(_aligned(documents, (byte_level_path, piece_path), keep_groups), "aligned")
    held = _pair_rows(rows.where("_total"))
    counts = held.groupBy("pair").agg(F.sum("n").alias("count"))
    counts = staged(counts, "pair-counts")
    first = F.shiftright("pair", 16)
    best = counts.groupBy(first.alias("a")).agg(F.max("count").alias("best"))  # a row per id of the first vocabulary at most
    counts = counts.join(F.broadcast(best), first == F.col("a")).select("pair", "count", (F.col("count") == F.col("best")).alias("is_best"))
    answers = held.select("_chunk", "pair").join(counts, "pair").select("_chunk", "pair", "count", "is_best")
    texts = rows.where("not _total").drop("_total")
    kept = [f for f in texts.schema if f.name not in ("_chunk", "_pairs")]

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        pairs = answers["pair"].to_numpy()
        order = np.argsort(pairs)
        pairs, count, is_best = pairs[order], answers["count"].to_numpy()[order], answers["is_best"].to_numpy()[order]
        sums = []
        for data in texts["_pairs"]:
            own, times = _unpacked(data.as_py())
            at = np.searchsorted(pairs, own)
            sums.append((int(times[is_best[at]].sum()), int((times * count[at]).sum())))
        found = texts.select([f.name for f in kept])
        for name, column in zip(COUNTS[4:], list(zip(*sums)) or [(), ()]):
            found = found.append_column(name, pa.array(column, pa.int64()))
        return found

    schema = T.StructType([*kept, *(T.StructField(n, T.LongType()) for n in COUNTS[4:])])
    return texts.groupBy("_chunk").cogroup(answers.groupBy("_chunk")).applyInArrow(run, schema)

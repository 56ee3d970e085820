"""Packed pieces against whole-text tokenisation."""

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
from rows import documents
from tokenizers import Tokenizer

from canopy.llm import packing
from canopy.llm.staging import staged

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_stretches_tokenise_like_whole_texts():
    rng, tokens, whole = random.Random(1), packing.Tokens(PATH, limit=50), Tokenizer.from_file(PATH)
    whole.encode_special_tokens = True
    parts = [" ", " ", " ", "\n", "\t", "a", "é", "won't", "1", ".", "\u00a0", "\u0120", "\0", "x<|endoftext|>"]
    for _ in range(60):
        texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(100)]
        for text, ids in zip(texts, tokens.ids(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_token_is_packed_once(spark):
    texts = [None, "", "word " * 300, *(f"text {k} " * (k % 9) for k in range(80))]
    pieces = packing.pack(staged(packing.cut_pieces(documents(spark, texts, length="clash", lang="en"), PATH, length=64), "pieces"), length=64, slice_rows=7)
    by_doc, by_sequence, whole = defaultdict(list), defaultdict(list), Tokenizer.from_file(PATH)
    for row in pieces.collect():
        by_doc[row.doc_id].append(row)
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(texts):
        ids, at = np.array(whole.encode(text or "", add_special_tokens=False).ids + [1], "<u4"), 0
        for row in sorted(by_doc[i], key=lambda r: r.start):
            assert (row.start, row.doc_tokens, row.ids_crc32) == (at, len(ids), crc32(ids[at:at + row.length].tobytes()))
            at += row.length
        assert at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(by_sequence) <= 1.1 * sum(n for places in by_sequence.values() for _, n in places) / 64 + 1


def test_histogram_packing_uses_every_piece():
    rng = random.Random(2)
    counts = {size: rng.randint(1, 50) for size in rng.sample(range(1, 101), 40)}
    used = defaultdict(int)
    for pattern, uses in packing.pack_histogram(counts, 100):
        assert sum(pattern) <= 100
        for size in pattern:
            used[size] += uses
    assert used == counts


def test_no_documents(spark):
    empty = packing.cut_pieces(documents(spark, ["a"]).limit(0), PATH)
    assert packing.pack(staged(empty, "pieces")).count() == 0

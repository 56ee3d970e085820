"""Aligned tokens against a plain comparison of byte ranges."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
from rows import as_dict, documents
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from canopy.llm import alignment

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def spans(tokens):
    """(id, first byte, byte after the last) of tokens given as (id, bytes)."""
    at, found = 0, []
    for key, data in tokens:
        found.append((key, at, at + len(data)))
        at += len(data)
    return found


def plain(texts):
    """Tokens, groups and links of every text, by their definition."""
    one, two = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    one.encode_special_tokens = True
    letters = alignment.byte_level(one.get_vocab())
    found = []
    for text in texts:
        a = [(k, letters[k]) for k in one.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(k, alignment.piece_bytes(two.id_to_piece(k))) for k in two.encode(text or "")]
        data = (" " + (text or "")).encode()
        if not text or b"".join(d for _, d in a) != data or b"".join(d for _, d in b) != data:
            found.append(None)
            continue
        a, b = spans(a), spans(b)
        ends = sorted({end for _, _, end in a} & {end for _, _, end in b})
        groups, start = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(k) for k, x, y in side if start <= x and y <= end) for side in (a, b)))
            start = end
        links = [(ka, kb) for ka, xa, ya in a for kb, xb, yb in b if xa < yb and xb < ya]
        found.append((len(a), len(b), groups, links))
    return found


def expected(texts):
    found = plain(texts)
    count = Counter(pair for row in found if row for pair in set(row[3]))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    return [(0, 0, 0, 0, 0, 0, "", "") if row is None else
            (row[0], row[1], len(row[2]), len(row[3]), sum(count[p] == best[p[0]] for p in row[3]), sum(count[p] for p in row[3]),
             ";".join(row[2]), sha256(";".join(row[2]).encode()).hexdigest()) for row in found]


def made_up_texts(count):
    rng = random.Random(6)
    parts = [" ", " ", " ", " ", "\n", "\t", "a", "é", "won't", "übergroß", "ation", "1234", ".", "...", "漢字", "🙂", " ", "</s>", "<0x41>", "\0", "x<|endoftext|>", "▁"]
    weights = [1] * (len(parts) - 1) + [0.05]
    return [None, "", " ", "  ", "a ", " a", "▁", "word " * 3000, *("".join(rng.choices(parts, weights, k=rng.randint(1, 25))) for _ in range(count))]


def test_counts_and_groups(spark):
    texts = made_up_texts(400)
    found = as_dict(alignment.align(documents(spark, texts, n_a="clash", lang="en"), A, B, keep_groups=True))
    columns = (*alignment.COUNTS, "groups", "groups_sha256")
    for key, row in enumerate(expected(texts)):
        assert tuple(found[key][c] for c in columns) == row, repr(texts[key])
    assert len(found) == len(texts) and found[0].lang == "en"


def test_a_full_memory_changes_nothing():
    texts, small, large = made_up_texts(300), alignment.Aligner(A, B, limit=40), alignment.Aligner(A, B)
    whole = [row and (row[0].tolist(), row[1].tolist(), row[2]) for row in large.align(texts)]
    parts = [row and (row[0].tolist(), row[1].tolist(), row[2]) for k in range(0, len(texts), 7) for row in small.align(texts[k: k + 7])]
    assert whole == parts


def test_sums_settled_in_steps():
    sums, counts = alignment.PairSums(), Counter()
    for k in range(50):
        pairs = np.unique(np.arange(k, k * 3, dtype=np.uint32) % 40)
        sums.add(pairs)
        counts.update(pairs.tolist())
        if k % 7 == 0:
            sums.settle()
    sums.settle()
    assert dict(zip(sums.pairs.tolist(), sums.counts.tolist())) == counts


def test_no_documents(spark):
    assert alignment.align(documents(spark, ["a"]).limit(0), A, B).count() == 0

"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, texts: list[str | None], **extra: str) -> DataFrame:
    """Documents numbered from 0, with columns whose names clash with results added as text."""
    rows = [(i, text, *extra.values()) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{name} string" for name in extra)])).repartition(3)


def made_up_texts(seed: int, count: int, letters: str = "abcdefgh", longest: int = 40) -> list[str | None]:
    """Random texts with exact copies, near copies, shared passages, nulls and white space."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", "  \n", "Ab", "é ü ß"]
    shared = " ".join(rng.choice(letters) + rng.choice(letters) for _ in range(12))
    while len(texts) < count:
        words = [rng.choice(letters) + rng.choice(letters) for _ in range(rng.randint(1, longest))]
        texts.append(" ".join(words))
        if rng.random() < 0.3:
            texts.append(texts[-1])
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "changed"
            texts.append("\t".join(words))
        if rng.random() < 0.3:
            texts.append(" ".join(words[:5]) + f" {shared} " + " ".join(words[5:]))
    return texts


def as_dict(frame: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in frame.collect()}

"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, folder)`` and returns a DataFrame; ``run``
stores every stage's result before the next one reads it.  All but the last keep the
columns of ``documents``.  ``folder`` also holds the tables ``labels`` and ``benchmark``.

Of near copies exactly one row stays, also among rows that share a doc_id or have none;
null and empty texts pass through every filter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import decontaminate, packing, repeats, similarity_join, toxicity
from canopy.llm.staging import staged
from canopy.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a classifier trained on the labelled ones calls toxic."""
    model = toxicity.fit(toxicity.labelled_sample(docs, read_table(spark, folder, "labels")))
    return toxicity.score(docs, model, "_toxicity").where(F.col("_toxicity") < toxicity.CUT).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of rows linked by 80 % common 5-word shingles, keep one with the smallest doc_id."""
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")  # stored, so that the numbers stay
    groups = similarity_join.join_similar(rows, key="_row", size=5, percent=80)
    linked = groups.join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))["_row"]
    kept = linked.groupBy("component_id").agg(first.alias("_row"))  # summed up before it is dealt out, so a large group is no large task
    return rows.join(kept.select("_row"), "_row", "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 words and more that occur more than once out of the texts."""
    found = repeats.remove_repeats(docs)
    cut = F.col("n_removed") > 0
    found = found.withColumn("text", F.when(cut, F.col("kept_text")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(cut, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return found.select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that share 10 or more consecutive words with a benchmark item.

    Items of fewer than 10 words remove nothing, since clean documents hold such short texts too.
    """
    found = decontaminate.find_matches(docs, read_table(spark, folder, "benchmark"), window=10)
    return found.where(~F.exists("matches", lambda m: m["words"] >= 10)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(staged(packing.cut_pieces(docs.select("doc_id", "text"), tokenizer), "pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("benchmark text", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the ``documents`` of ``folder`` through all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)

"""Corpus jobs over a folder of tables, each a function of ``(spark, folder)``.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import alignment, decontaminate, html_text, importance, language_id, language_model, packing, repeats, similarity_join, toxicity
from canopy.llm.staging import staged
from canopy.sources.tables import read_table


def hash_slice(parts: int) -> Column:
    """Which of ``parts`` slices a document falls in, by the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; slice 1 of 3 is held out from training."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.fit(toxicity.labelled_sample(documents, labels.where(hash_slice(3) != 1)))
    scored = toxicity.score(documents.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", (hash_slice(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= toxicity.CUT).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(read_table(spark, folder, "pages").select("page_id", "url", "html"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs verbatim in the benchmark, and in which items."""
    found = decontaminate.find_matches(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    return found.select(
        "doc_id", "n_words", decontaminate.hit_words().alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("hit_spans") > 0).alias("contaminated"), "matches")


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into training sequences; ``tokenizer`` defaults to one in ``TOKENIZER_DIR``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack(staged(packing.cut_pieces(documents, tokenizer), "pieces"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 35 words that occur twice."""
    left = repeats.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of all but slice 1 of 5."""
    documents = read_table(spark, folder, "documents").select("doc_id", (hash_slice(5) == 1).alias("held_out"), "text")
    return language_model.score_texts(documents, ~F.col("held_out"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, directly or through others."""
    return similarity_join.join_similar(read_table(spark, folder, "documents"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents of 20 words and more, those that resemble the benchmark first."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    gain = importance.gains(importance.feature_counts(documents), importance.feature_counts(read_table(spark, folder, "benchmark")))
    return importance.draw(importance.score_texts(documents, gain)).select("doc_id", "n_features", "weight", "score", "rank")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the labels of all but slice 0 of 5."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(language_id.labelled_sample(documents.where(hash_slice(5) != 0)))
    return language_id.identify(documents.select("doc_id", (hash_slice(5) == 0).alias("held_out"), "text"), model).drop("text")


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer group in every document; both lie in ``TOKENIZER_DIR`` by default."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.align(read_table(spark, folder, "documents").select("doc_id", "text"), *paths)

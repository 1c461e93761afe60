"""Ready-made jobs over a folder of tables: each applies one corpus operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import (collocations, html_text, language_model, mixing, packing, quality, secrets, simhash,
                           threshold_search)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether the quality rules keep it."""
    found = quality.assess(_table(spark, folder, "documents"), ["doc_id"])
    counts = [f"quality.{c}" for c in quality.COUNTS if c != "n_lines"]
    return found.select("doc_id", *counts, "quality.base_failed", "quality.kept", "quality.n_lines", "quality.distance")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the near-duplicate group it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), "doc_id")
    return found.select(F.col("id").alias("doc_id"), "fingerprint", F.col("component").alias("component_id"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans."""
    found = _table(spark, folder, "documents").select("doc_id", secrets.find_secrets("text").alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("found", lambda s: s["kind"].isin(*secrets.PATTERN_KINDS))
    return found.select("doc_id", *map(count, secrets.PATTERN_KINDS), F.sha2(_joined(by_pattern), 256).alias("base_sha256"),
                        _joined(F.col("found")).alias("spans"), count("literal"), count("key_block"))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token pieces placed in sequences of at most 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), "doc_id", tokenizer_file()).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a temperature mix uses, how often and when, with no source repeated more than twice."""
    mixed = mixing.mix(_table(spark, folder, "documents"), "doc_id", tokenizer_file())
    return mixed.select("doc_id", "source", "mix.visit", "mix.due", "mix.repeats")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page."""
    return _table(spark, folder, "pages").select("page_id", "url", html_text.visible_text("html").alias("text"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model that learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return language_model.score(_table(spark, folder, "documents"), "doc_id", held_out).withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others, by inner products of components in 1024ths."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", threshold_search.whole_numbers("embedding", 1024).alias("numbers"))
    found = threshold_search.top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, "vec_id", "numbers", 10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words of every language whose words belong together most."""
    return collocations.collocations(collocations.frequent_phrases(_table(spark, folder, "documents")))

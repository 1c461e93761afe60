"""From raw documents to packed training sequences, in stages.

Every stage but the last takes and returns documents (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``); the last returns where each token piece lies.
A stage's result is written before the next one starts.

Null texts count as empty, and so fail the quality rules. Texts of any length
are read whole, equal rows are treated alike, further columns are carried
along, and an empty table goes through all stages as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import mixing, packing, quality, secrets, simhash
from orderflow.llm.queries import tokenizer_file
from orderflow.llm.tables import written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.assess(docs, docs.columns, result="quality_verdict").where("quality_verdict.kept").drop("quality_verdict")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_of_each(docs, "doc_id")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return docs.withColumn("text", secrets.redact("text")).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, and documents of small sources up to twice."""
    return mixing.mix(docs, "doc_id", tokenizer_file(), result="mix_place").drop("mix_place")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents, placed in sequences of 2048 tokens."""
    return packing.pack(docs, "doc_id", tokenizer_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_copies),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

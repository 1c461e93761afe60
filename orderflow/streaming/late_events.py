"""The conversion stream over a topic with late events: what it drops, and the repair of its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.session import prepare_session
from orderflow.sources.topics import read_topic, read_topic_stream
from orderflow.streaming.progress import BATCH, counted, recording
from orderflow.streaming.repair import repair_conversions, start_conversion_table
from orderflow.streaming.runner import await_all


def late_event_report(spark: SparkSession, topic_path: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """Run the conversion stream some files at a time and report each micro-batch.

    ``records`` are the rows read from the topic, each counted once although both
    inputs of the join scan them.
    """
    prepare_session(spark)
    with recording(spark, f"{work}/progress"):
        await_all([start_conversion_table(counted(read_topic_stream(spark, topic_path, files_per_batch)), f"{work}/conversions", f"{work}/checkpoint")])
    reports = spark.read.parquet(f"{work}/progress").where((F.col("report") == BATCH) & (F.col("query_name") == "conversion_table"))
    return reports.select("batch_id", F.col("records_read").alias("records"), "watermark", "rows_dropped_by_watermark", "state_rows")


def repaired_conversions(spark: SparkSession, topic_path: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """Run the conversion stream some files at a time, then add what it missed to its table; returns the added rows."""
    prepare_session(spark)
    await_all([start_conversion_table(read_topic_stream(spark, topic_path, files_per_batch), f"{work}/conversions", f"{work}/checkpoint")])
    return repair_conversions(read_topic(spark, topic_path), f"{work}/conversions")

"""Loading the tables a job reads from a folder of Parquet tables.

A folder holds one Parquet table per name (``event_records.parquet``,
``customer_profiles.parquet`` and so on). The event log is read with the
declared record schema; the reference tables with their stored schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.schemas import RECORD_SCHEMA
from orderflow.session import prepare_session

EVENT_RECORDS = "event_records"
CUSTOMER_PROFILES = "customer_profiles"
PRODUCT_CATALOG = "product_catalog"
SITES = "sites"
QUERY_PROGRESS_LOG = "query_progress_log"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(table_path(folder, name))


def spread_small_scan(records: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than the session's parallelism.

    A table held in one file with one row group is read by a single task, and
    every JSON value would then be parsed by one core. Such a scan is
    hash-partitioned on the record position (deterministic, so a retried task
    sees the same rows). Its rows are re-emitted by a one-row generator, which
    keeps Spark from pushing filters on parsed fields below the repartition
    into the single scan task. A large table already yields many splits and is
    returned unchanged, without a shuffle.
    """
    target = min_partitions or records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= target:
        return records
    spread = records.repartition(target, "partition", "offset")
    return spread.select(F.inline(F.array(F.struct(*[F.col(c) for c in records.columns]))))


def load_records(spark: SparkSession, folder: str, name: str = EVENT_RECORDS) -> DataFrame:
    """The raw records of a topic table, with the declared record schema."""
    prepare_session(spark)
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path(folder, name))


def load_events(spark: SparkSession, folder: str) -> DataFrame:
    """Values of the event records and their place in delivery, for jobs that decode them; a small table uses every core."""
    return spread_small_scan(load_records(spark, folder).select("timestamp", "partition", "offset", "value"))

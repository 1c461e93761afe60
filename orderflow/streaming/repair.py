"""Repairs of what the streams left out: late conversions and records that no route took.

Both repairs compare the whole input with what is already stored, so running one
again adds only what is still missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators.conversions import DEFAULT_WINDOW_S, conversions, stream_conversions
from orderflow.operators.envelope import parse_envelope
from orderflow.operators.mending import mended, unmended
from orderflow.schemas import ROUTES
from orderflow.sources.sinks import append_folder, append_topic_batch, path_exists, query_id
from orderflow.sources.triggers import trigger_options

CONVERSION = "customer_id string, product_id string, event_time timestamp"
MENDED = "destination string, key binary, value string, event_id string, source_partition int, source_offset long"


def start_conversion_table(records: DataFrame, table: str, checkpoint: str, trigger: str | None = None, watermark: str = "5 seconds",
                           window_s: float = DEFAULT_WINDOW_S) -> StreamingQuery:
    """Append the conversions of a stream to a table folder that repairs can add to."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_topic_batch(batch, table, batch_id, columns=None, source=query_id(batch.sparkSession, checkpoint))

    pairs = stream_conversions(parse_envelope(records), window_s, watermark)
    return (pairs.writeStream.outputMode("append").option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger))
            .queryName("conversion_table").foreachBatch(write).start())


def repair_conversions(records: DataFrame, table: str, since: str | None = None, window_s: float = DEFAULT_WINDOW_S) -> DataFrame:
    """Add the conversions to ``table`` that the stream missed because an event came late; returns these rows.

    Equal rows are counted, not merged: a conversion that the table holds once
    and the input gives twice is added once. ``since`` limits the comparison to
    orders from that time on, when older ones can't be late any more; views from
    a window earlier still count.
    """
    spark = records.sparkSession
    events = parse_envelope(records)
    if since is not None:
        events = events.where(F.col("event_time") >= F.lit(since).cast("timestamp") - F.make_dt_interval(secs=F.lit(window_s)))
    pairs = conversions(events, window_s)
    stored = spark.read.schema(CONVERSION).parquet(table).select(*pairs.columns) if path_exists(spark, table) else pairs.limit(0)
    if since is not None:
        pairs, stored = (rows.where(F.col("event_time") >= F.lit(since).cast("timestamp")) for rows in (pairs, stored))
    run = uuid.uuid4().hex
    append_topic_batch(pairs.exceptAll(stored), table, run, columns=None, source="repair")
    return spark.read.schema(CONVERSION).parquet(append_folder(table, run, "repair"))


def repair_quarantine(records: DataFrame, topics: str, ledger: str, quarantine: str) -> DataFrame:
    """Send mended records to the topic folders that they missed; returns everything that was mended so far.

    The ledger holds mended records by their place in the log, and a record
    that it holds is not mended again. Topics are filled from the ledger, which
    they name in their commits, so a run that stopped half-way is completed by
    the next. The quarantine gets the records that can't be mended.
    """
    spark, place = records.sparkSession, ["source_partition", "source_offset"]
    found = mended(records)
    if path_exists(spark, ledger):
        found = found.join(spark.read.schema(MENDED).parquet(ledger).select(*place).distinct(), place, "left_anti")
    append_topic_batch(found.select("destination", "key", "value", "event_id", *place), ledger, columns=None)
    entries = spark.read.schema(MENDED).parquet(ledger)
    runs = [row[0] for row in entries.select("append").distinct().collect()]  # one name for each run that mended something
    for run in runs:
        for topic in ROUTES.values():
            rows = entries.where((F.col("append") == run) & (F.col("destination") == topic))
            append_topic_batch(rows.withColumn("value", F.col("value").cast("binary")), f"{topics}/{topic}", run,
                               columns=("key", "value", *place), source="mended")
    unmended(records).write.mode("overwrite").parquet(quarantine)
    return entries.drop("append")

"""The streaming jobs: routing, conversions and dead letters.

Every job takes a streaming DataFrame of raw records (any topic source: Kafka
or a folder of Parquet records), destination folders or topics, and a
checkpoint folder per query, and returns the started query. The same
DataFrame functions of :mod:`orderflow.operators` do the work as in batch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.encoding import json_object
from orderflow.operators import conversions as conv
from orderflow.operators.envelope import parse_envelope, stamp_processing_time
from orderflow.operators.routing import route, select_poison
from orderflow.schemas import ORDER, ROUTES
from orderflow.sources.sinks import append_topic_batch, query_id, start_topic_stream
from orderflow.sources.triggers import trigger_options
from orderflow.streaming import jdbc

def _file_sink(df: DataFrame, path: str, checkpoint: str, name: str | None, trigger: str | None,
               mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode(mode).option("path", path)
              .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_route(records: DataFrame, event_type: str, destination: str, checkpoint: str,
                trigger: str | None = None, name: str | None = None,
                kafka_servers: str | None = None, full_rows: bool = False) -> StreamingQuery:
    """One route as its own query: rows of exactly ``event_type``, bytes unchanged.

    Folder destinations also keep the source partition and offset of each row
    (or, with ``full_rows``, every record and envelope column); a Kafka
    destination receives key and value.
    """
    routed = route(parse_envelope(records), event_type)
    if kafka_servers:
        writer = (routed.select("key", "value").writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", kafka_servers).option("topic", destination)
                  .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)))
        return (writer.queryName(name) if name else writer).start()
    out = routed if full_rows else routed.select("key", "value", F.col("partition").alias("source_partition"),
                                                 F.col("offset").alias("source_offset"))
    return _file_sink(out, destination, checkpoint, name, trigger)


def start_complete_table(aggregate: DataFrame, destination: str, checkpoint: str, trigger: str | None = None,
                         name: str | None = None) -> StreamingQuery:
    """Keep a streaming aggregate's whole current result as a table folder.

    Complete mode hands every micro-batch the full result; it replaces the
    folder's content, so a replayed batch writes the same table again.
    """
    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(destination)

    writer = (aggregate.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .trigger(**trigger_options(trigger)).foreachBatch(replace))
    return (writer.queryName(name) if name else writer).start()


def start_routes(records: DataFrame, out_root: str, checkpoint_root: str, orders_trigger: str | None = "5 seconds",
                 trigger: str | None = None, kafka_servers: str | None = None) -> dict[str, StreamingQuery]:
    """The four routes, one query and one checkpoint each; orders on its own trigger.

    They write to folders under ``out_root``, or to the Kafka topics of the same names.
    """
    started = {}
    for event_type, topic in ROUTES.items():
        t = orders_trigger if event_type == ORDER else trigger
        started[topic] = start_route(records, event_type, topic if kafka_servers else f"{out_root}/{topic}",
                                     f"{checkpoint_root}/{topic}", trigger=t, name=f"{topic}_route",
                                     kafka_servers=kafka_servers)
    return started


def start_conversions(records: DataFrame, destination: str, checkpoint: str, trigger: str | None = None,
                      watermark: str = "5 seconds", window_s: float = conv.DEFAULT_WINDOW_S,
                      encoded: bool = True, name: str | None = "conversions",
                      kafka_servers: str | None = None) -> StreamingQuery:
    """The watermarked conversion join, appended to a folder (encoded records or plain rows) or a Kafka topic (encoded)."""
    pairs = conv.stream_conversions(parse_envelope(records), window_s, watermark)
    if kafka_servers:
        return start_topic_stream(conv.encode_conversions(pairs), destination, checkpoint, name, trigger, kafka_servers)
    out = conv.encode_conversions(pairs) if encoded else pairs
    return _file_sink(out, destination, checkpoint, name, trigger)


DEAD_LETTER_COLUMNS = ("key", "value", "event_type", "event_time", "customer_id", "processing_time",
                       "topic", "partition", "offset")


def append_dead_letters(poison: DataFrame, batch_id: int, destination: str, clock: datetime | None = None,
                        source: str = "batch", kafka_servers: str | None = None) -> int:
    """Write the dead letters of a micro-batch's poison rows and return their number; without any, nothing is written.

    The few poison rows are kept between counting and writing. A batch id that
    this ``source`` has written is skipped, so a replay adds nothing.
    """
    poison = poison.persist()
    try:
        count = poison.count()
        if count == 0:
            return 0
        stamped = stamp_processing_time(poison, clock)
        value = json_object("event_type", "event_time", "customer_id", "processing_time", "topic", "partition", "offset")
        letters = stamped.select(F.col("customer_id").alias("key"), value.alias("value"), "event_type", "event_time",
                                 "customer_id", "processing_time", "topic", "partition", "offset")
        append_topic_batch(letters, destination, batch_id=batch_id, kafka_servers=kafka_servers,
                           columns=DEAD_LETTER_COLUMNS, source=source)
        return count
    finally:
        poison.unpersist()


def write_dead_letters(batch: DataFrame, batch_id: int, destination: str, clock: datetime | None = None,
                       source: str = "batch", kafka_servers: str | None = None) -> int:
    """One micro-batch of raw records of the dead-letter job; returns the number of poison rows."""
    return append_dead_letters(select_poison(parse_envelope(batch)), batch_id, destination, clock, source, kafka_servers)


def start_dead_letters(records: DataFrame, destination: str, checkpoint: str, trigger: str | None = None,
                       name: str | None = "dead_letters", kafka_servers: str | None = None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_dead_letters(batch, batch_id, destination, source=query_id(batch.sparkSession, checkpoint),
                           kafka_servers=kafka_servers)

    writer = (records.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger))
              .foreachBatch(write))
    return (writer.queryName(name) if name else writer).start()


CONVERSION_TABLE_TYPES = "customer_id VARCHAR(32672), product_id VARCHAR(32672), order_time TIMESTAMP, views BIGINT"


def conversion_pair_counts(records: DataFrame, watermark: str = "5 seconds",
                           window_s: float = conv.DEFAULT_WINDOW_S) -> DataFrame:
    """Conversion pairs of a stream keyed for the relational sink (one row per pair, ``views`` = 1)."""
    pairs = conv.stream_conversions(parse_envelope(records), window_s, watermark)
    return pairs.select("customer_id", "product_id", F.col("event_time").alias("order_time"),
                        F.lit(1).cast("long").alias("views"))


def start_jdbc_conversions(records: DataFrame, url: str, table: str, checkpoint: str, trigger: str | None = None,
                           properties: dict[str, str] | None = None) -> StreamingQuery:
    """Conversions merged into a relational table; ``views`` counts the pairs per key."""
    spark = records.sparkSession
    keys = ["customer_id", "product_id", "order_time"]
    cols = ("customer_id", "product_id", "order_time", "views")
    jdbc.ensure_tables(spark, url, table, CONVERSION_TABLE_TYPES, properties)

    def merge(batch: DataFrame, batch_id: int) -> None:
        staged = batch.groupBy(*keys).agg(F.sum("views").alias("views"))
        jdbc.merge_batch(staged, batch_id, url, table, keys, cols, CONVERSION_TABLE_TYPES, ("views",), properties,
                         query_id(batch.sparkSession, checkpoint))

    writer = (conversion_pair_counts(records).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).foreachBatch(merge))
    return writer.queryName("conversions_jdbc").start()

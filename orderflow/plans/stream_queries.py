"""Streaming jobs run over a topic table: each starts its queries, runs them over
everything the source holds (``availableNow``) and returns what they wrote.

Checkpoints and outputs go to a fresh folder under the session's checkpoint
root, one sub-folder per query, so every call is an independent run.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import conversions as conv
from orderflow.operators.envelope import parse_envelope, with_fields
from orderflow.plans.sql_base import ENVELOPE, pair_condition
from orderflow.schemas import BUSINESS_TYPES, DLQ_TOPIC, ORDER, ROUTES
from orderflow.session import new_work_dir, prepare_session
from orderflow.sources import sinks, topics
from orderflow.sources.tables import (CUSTOMER_PROFILES, EVENT_RECORDS, PRODUCT_CATALOG, SITES, load_table,
                                      table_path)
from orderflow.streaming import jdbc, jobs, profiles, progress
from orderflow.streaming.router import ROUTED, start_router
from orderflow.streaming.runner import await_all, run_until_batches


def _stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    prepare_session(spark)
    return topics.read_topic_stream(spark, path, max_files_per_trigger)


def _events_path(sf_dir: str) -> str:
    return table_path(sf_dir, EVENT_RECORDS)


def topic_stream_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The events topic read as a stream with the declared record schema, written unchanged."""
    work = new_work_dir(spark, "stream_scan")
    q = jobs._file_sink(_stream(spark, _events_path(sf_dir)), f"{work}/out", f"{work}/checkpoint", "scan", None)
    await_all([q])
    return spark.read.parquet(f"{work}/out")


def count_batches(records: DataFrame, destination: str, checkpoint: str):
    """A query recording, per micro-batch, its id and the number of records it read."""
    def record(batch: DataFrame, batch_id: int) -> None:
        counted = batch.agg(F.count(F.lit(1)).alias("records")).select(F.lit(batch_id).cast("long").alias("batch_id"),
                                                                        "records")
        sinks.append_topic_batch(counted.where(F.col("records") > 0), destination, batch_id=batch_id,
                                 columns=("batch_id", "records"))

    return (records.writeStream.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).foreachBatch(record).queryName("rate_limited_scan").start())


def rate_limited_scan_run(spark: SparkSession, topic_path: str, work: str, max_records: int = 5) -> DataFrame:
    """Read a file-bound topic at most ``max_records`` records per micro-batch, however its files hold them."""
    segments = topics.start_segments(_stream(spark, topic_path), f"{work}/segments", f"{work}/segmenting", max_records)
    await_all([segments])
    q = count_batches(topics.read_segments(spark, f"{work}/segments"), f"{work}/batches", f"{work}/checkpoint")
    await_all([q])
    return spark.read.parquet(f"{work}/batches").select("batch_id", "records")


def rate_limited_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records per micro-batch of the events topic, capped at a fiftieth of its records."""
    max_records = max(5, -(-topics.read_topic(spark, _events_path(sf_dir)).count() // 50))
    return rate_limited_scan_run(spark, _events_path(sf_dir), new_work_dir(spark, "rate_limited"), max_records)


def topic_stream_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Key and value of every record appended to a destination folder by a checkpointed stream."""
    work = new_work_dir(spark, "stream_sink")
    q = sinks.start_topic_stream(_stream(spark, _events_path(sf_dir)), f"{work}/out", f"{work}/checkpoint",
                                 query_name="events_sink")
    await_all([q])
    return spark.read.parquet(f"{work}/out").select("key", "value")


def console_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Print each micro-batch of raw records; returns the run's progress reports."""
    work = new_work_dir(spark, "console")
    with progress.recording(spark, f"{work}/progress"):
        await_all([sinks.start_console_stream(_stream(spark, _events_path(sf_dir)), f"{work}/checkpoint", query_name="console")])
    return spark.read.parquet(f"{work}/progress").where((F.col("report") == progress.BATCH) & (F.col("query_name") == "console"))


def route_events_run(spark: SparkSession, topic_path: str, work: str, bounded: bool = True) -> DataFrame:
    """The routing job: one query parses each record once for all four topics, every 5 seconds unless bounded."""
    q = start_router(_stream(spark, topic_path), f"{work}/topics", f"{work}/checkpoint", trigger=None if bounded else "5 seconds")
    await_all([q])
    parts = [spark.read.parquet(f"{work}/topics/{topic}").select(F.lit(topic).alias("destination"), *ROUTED)
             for topic in ROUTES.values()]
    return reduce(DataFrame.unionByName, parts)


def route_events_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return route_events_run(spark, _events_path(sf_dir), new_work_dir(spark, "routes"))


def triggered_run(spark: SparkSession, sf_dir: str, bounded: bool = True) -> DataFrame:
    """The orders route: every 5 seconds, or once over everything available for a bounded run."""
    work = new_work_dir(spark, "orders_route")
    q = jobs.start_route(_stream(spark, _events_path(sf_dir)), ORDER, f"{work}/orders", f"{work}/checkpoint",
                         trigger=None if bounded else "5 seconds", name="orders_route", full_rows=True)
    await_all([q])
    return spark.read.parquet(f"{work}/orders")


def conversions_run(spark: SparkSession, topic_path: str, work: str, encoded: bool = True,
                    max_files_per_trigger: int | None = None):
    q = jobs.start_conversions(_stream(spark, topic_path, max_files_per_trigger), f"{work}/conversions",
                               f"{work}/checkpoint", encoded=encoded)
    await_all([q])
    return spark.read.parquet(f"{work}/conversions"), q


def conversions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encoded conversions published by the watermarked streaming join."""
    out, _ = conversions_run(spark, _events_path(sf_dir), new_work_dir(spark, "conversions"))
    return out.select("key", "value")


def watermarked_conversions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conversion pairs of the streaming join with 5-second watermarks on both inputs."""
    out, _ = conversions_run(spark, _events_path(sf_dir), new_work_dir(spark, "watermarked"), encoded=False)
    return out.select("customer_id", "product_id", "event_time")


def append_output(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The conversion rows as written in append mode: each once, never revised."""
    out, _ = conversions_run(spark, _events_path(sf_dir), new_work_dir(spark, "append"), encoded=False)
    return out.select("customer_id", "product_id", "event_time")


def checkpoint_resume_run(spark: SparkSession, topic_path: str, work: str, first_run_batches: int = 1,
                          max_files_per_trigger: int = 1) -> DataFrame:
    """Run the conversion join, stop it after ``first_run_batches`` micro-batches, resume on the checkpoint."""
    out, ck = f"{work}/conversions", f"{work}/checkpoint"
    first = jobs._file_sink(
        conv.stream_conversions(parse_envelope(_stream(spark, topic_path, max_files_per_trigger))),
        out, ck, "conversions_first_run", "0 seconds")
    run_until_batches(first, first_run_batches)
    second = jobs._file_sink(
        conv.stream_conversions(parse_envelope(_stream(spark, topic_path, max_files_per_trigger))),
        out, ck, "conversions_second_run", None)
    await_all([second])
    return spark.read.parquet(out).select("customer_id", "product_id", "event_time")


def checkpoint_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checkpoint_resume_run(spark, _events_path(sf_dir), new_work_dir(spark, "resume"))


DEAD_LETTERS = ("key string, event_type string, event_time timestamp, customer_id string, processing_time timestamp, "
                "topic string, partition int, offset long")


def dead_letter_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dead letters written per micro-batch to the events-dlq folder."""
    work = new_work_dir(spark, "dead_letters")
    q = jobs.start_dead_letters(_stream(spark, _events_path(sf_dir)), f"{work}/{DLQ_TOPIC}", f"{work}/checkpoint")
    await_all([q])
    letters = f"{work}/{DLQ_TOPIC}"
    if not sinks.path_exists(spark, letters):  # no batch had poison
        return spark.createDataFrame([], DEAD_LETTERS)
    return spark.read.parquet(letters).select(
        "key", "event_type", "event_time", "customer_id", "processing_time", "topic", "partition", "offset")


FANOUT_DESTINATIONS = (*ROUTES.values(), "conversions", DLQ_TOPIC)


def stream_fanout_run(spark: SparkSession, topic_path: str, work: str) -> DataFrame:
    """Routes, dead letters and conversions from one source definition; rows each destination received.

    One query serves the four routes and the dead letters. The conversion join
    keeps state and is a query of its own.
    """
    records = _stream(spark, topic_path)
    await_all([start_router(records, f"{work}/out", f"{work}/checkpoints/routes", trigger=None, dead_letters=True),
               jobs.start_conversions(records, f"{work}/out/conversions", f"{work}/checkpoints/conversions")])
    counts = None
    for dest in FANOUT_DESTINATIONS:
        path = f"{work}/out/{dest}"
        part = (spark.read.parquet(path).agg(F.count(F.lit(1)).alias("records"))
                if sinks.path_exists(spark, path) else spark.range(1).select(F.lit(0).cast("long").alias("records")))
        part = part.select(F.lit(dest).alias("destination"), "records")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def stream_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_fanout_run(spark, _events_path(sf_dir), new_work_dir(spark, "fanout"))


def jdbc_sink(spark: SparkSession, sf_dir: str, url: str | None = None) -> DataFrame:
    """Conversions merged by key into a relational table; a local session may go without a database URL."""
    work = new_work_dir(spark, "jdbc_sink")
    url = url or jdbc.embedded_derby_url(spark, work)
    q = jobs.start_jdbc_conversions(_stream(spark, _events_path(sf_dir)), url, "conversions", f"{work}/checkpoint")
    await_all([q])
    return jdbc.read_table(spark, url, "conversions").select("customer_id", "product_id", "order_time", "views")


def monitored_run(spark: SparkSession, topic_path: str, work: str, interval_s: float = 5.0) -> DataFrame:
    """Run six queries over a topic while a table takes their progress every ``interval_s`` seconds; a summary of each.

    A query that fails is reported with its error, and the others go on.
    """
    with progress.recording(spark, f"{work}/progress", interval_s):
        records = progress.counted(_stream(spark, topic_path))
        started = list(jobs.start_routes(records, f"{work}/out", f"{work}/checkpoints", orders_trigger=None).values())
        started.append(jobs.start_conversions(records, f"{work}/out/conversions", f"{work}/checkpoints/conversions"))
        started.append(jobs.start_dead_letters(records, f"{work}/out/{DLQ_TOPIC}", f"{work}/checkpoints/{DLQ_TOPIC}"))
        for q in started:
            while q.isActive:
                q.exception()  # noticed in the table, not raised here
                time.sleep(0.1)
    rows = spark.read.parquet(f"{work}/progress").where(F.col("query_id").isin([str(q.id) for q in started]))
    asked, batch = F.col("report").isin(progress.STARTED, progress.POLLED), F.col("report") == progress.BATCH
    return rows.groupBy("query_name").agg(
        F.count_if(asked).alias("reports"), F.count_if(asked & F.col("batch_id").isNull()).alias("waiting_reports"),
        F.countDistinct(F.when(batch & (F.col("records_read") > 0), F.col("batch_id"))).alias("batches"),
        F.coalesce(F.sum(F.when(batch, F.col("records_read"))), F.lit(0)).alias("input_rows"),
        F.max(F.when(F.col("report").isin(progress.FINISHED, progress.FAILED), F.col("report"))).alias("status"),
        F.max("error").alias("error"))


def stream_monitor_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Progress of the four routes, the conversion join and the dead-letter job, recorded while they run."""
    return monitored_run(spark, _events_path(sf_dir), new_work_dir(spark, "monitor")).drop("error")


def _complete_run(spark: SparkSession, aggregate: DataFrame, name: str) -> DataFrame:
    work = new_work_dir(spark, name)
    q = jobs.start_complete_table(aggregate, f"{work}/table", f"{work}/checkpoint", name=name)
    await_all([q])
    return spark.read.parquet(f"{work}/table")


def active_customers_sliding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct active customers per 10-minute window sliding every 5 minutes (streaming aggregate).

    Each row is placed in its two windows and de-duplicated on (window,
    customer) in streaming state, which is spread over tasks by that pair;
    the per-window aggregate then only counts. No window's customer set is
    gathered into one state row.
    """
    env = parse_envelope(_stream(spark, _events_path(sf_dir)).select("value"))
    rows = env.where(F.col("event_type").isin(*BUSINESS_TYPES) & F.col("customer_id").isNotNull()
                     & F.col("event_time").isNotNull())
    firsts = (rows.select(F.window("event_time", "10 minutes", "5 minutes").alias("w"), "customer_id")
              .dropDuplicates(["w", "customer_id"]))
    agg = firsts.groupBy("w").agg(F.count(F.lit(1)).alias("active_customers"))
    out = _complete_run(spark, agg, "active_customers")
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "active_customers")


def approx_distinct_customers_stream(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per UTC day, as a streaming aggregate."""
    env = parse_envelope(_stream(spark, _events_path(sf_dir)).select("value"))
    rows = env.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != "dummy")
                     & F.col("event_time").isNotNull())
    agg = rows.groupBy(F.to_date("event_time").alias("day")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
    return _complete_run(spark, agg, "approx_customers").select("day", "approx_customers")


def events_per_minute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records per event type in one-minute tumbling event-time windows (streaming aggregate)."""
    env = parse_envelope(_stream(spark, _events_path(sf_dir)).select("value"))
    rows = env.where(F.col("event_type").isNotNull() & F.col("event_time").isNotNull())
    agg = rows.groupBy(F.window("event_time", "1 minute").alias("w"), "event_type").agg(
        F.count(F.lit(1)).alias("records"))
    out = _complete_run(spark, agg, "events_per_minute")
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "event_type", "records")


# Reference SQL (DuckDB) for the jobs above whose final tables are fixed.
TOPIC_STREAM_SCAN_SQL = "SELECT * FROM event_records"

TOPIC_STREAM_SINK_SQL = "SELECT key, value FROM event_records"

ROUTE_EVENTS_JOB_SQL = f"""WITH {ENVELOPE}
SELECT CASE event_type WHEN 'PRODUCT_VIEWED' THEN 'views' WHEN 'ORDER_CREATED' THEN 'orders'
            WHEN 'PAYMENT_COMPLETED' THEN 'payments' ELSE 'shipments' END AS destination,
       key, value, "partition" AS source_partition, "offset" AS source_offset
FROM env WHERE event_type IN ('PRODUCT_VIEWED', 'ORDER_CREATED', 'PAYMENT_COMPLETED', 'ORDER_SHIPPED')"""

STREAM_FANOUT_SQL = f"""WITH {ENVELOPE},
routed AS (SELECT CASE event_type WHEN 'PRODUCT_VIEWED' THEN 'views' WHEN 'ORDER_CREATED' THEN 'orders'
                  WHEN 'PAYMENT_COMPLETED' THEN 'payments' WHEN 'ORDER_SHIPPED' THEN 'shipments'
                  WHEN 'POISON_RECORD_CREATED' THEN 'events-dlq' END AS destination FROM env),
pairs AS (SELECT count(*) AS n FROM env v JOIN env o ON {pair_condition()}
          WHERE v.event_type = 'PRODUCT_VIEWED' AND o.event_type = 'ORDER_CREATED'),
names AS (SELECT unnest(['views', 'orders', 'payments', 'shipments', 'conversions', 'events-dlq']) AS destination)
SELECT names.destination,
       CASE WHEN names.destination = 'conversions' THEN (SELECT n FROM pairs)
            ELSE (SELECT count(*) FROM routed r WHERE r.destination = names.destination) END AS records
FROM names"""

JDBC_SINK_SQL = f"""WITH {ENVELOPE}
SELECT o.customer_id, o.product_id, o.event_time AS order_time, count(*) AS views
FROM env v JOIN env o ON {pair_condition()}
WHERE v.event_type = 'PRODUCT_VIEWED' AND o.event_type = 'ORDER_CREATED'
GROUP BY 1, 2, 3"""

EVENTS_PER_MINUTE_SQL = f"""WITH {ENVELOPE}
SELECT date_trunc('minute', event_time) AS window_start, date_trunc('minute', event_time) + INTERVAL 1 MINUTE
       AS window_end, event_type, count(*) AS records
FROM env WHERE event_type IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2, 3"""

ACTIVE_CUSTOMERS_SLIDING_SQL = f"""WITH {ENVELOPE},
r AS (SELECT customer_id, epoch_us(event_time) AS t FROM env
      WHERE event_type IN ('PRODUCT_VIEWED', 'ORDER_CREATED', 'PAYMENT_COMPLETED', 'ORDER_SHIPPED')
        AND customer_id IS NOT NULL AND event_time IS NOT NULL),
w AS (SELECT customer_id, (t // 300000000) * 300000000 - k * 300000000 AS s FROM r, (SELECT unnest([0, 1]) AS k))
SELECT make_timestamptz(s) AS window_start, make_timestamptz(s + 600000000) AS window_end,
       count(DISTINCT customer_id) AS active_customers
FROM w GROUP BY s"""


ENRICHED = ["order_id", "customer_id", "product_id", "event_time", "amount", "store_id", "segment", "city", "category", "list_price", "region_name"]


def enrich_stream_static_run(spark: SparkSession, topic_path: str, folder: str, work: str) -> DataFrame:
    """Orders of the event stream with attributes of their customer, product and store; every order row is kept."""
    exports = profiles.read_profile_stream(spark, table_path(folder, CUSTOMER_PROFILES))
    await_all([profiles.start_profile_table(exports, f"{work}/profiles", f"{work}/profiles-checkpoint")])
    orders = with_fields(_stream(spark, topic_path).select("value"), ["event_type", *ENRICHED[:6]]).where(F.col("event_type") == ORDER)
    q = profiles.start_enrichment(orders.drop("value"), f"{work}/profiles", exports.schema.add(profiles.KEY, "string"),
                                  load_table(spark, folder, PRODUCT_CATALOG), load_table(spark, folder, SITES),
                                  f"{work}/enriched", f"{work}/checkpoint", ENRICHED)
    await_all([q])
    return spark.read.parquet(f"{work}/enriched").select(*ENRICHED)


def enrich_stream_static(spark: SparkSession, sf_dir: str) -> DataFrame:
    return enrich_stream_static_run(spark, _events_path(sf_dir), sf_dir, new_work_dir(spark, "enrich"))

"""Record-level jobs over the events topic: parse, route, inspect, encode, publish.

Each job takes the session and a folder of tables and returns a DataFrame.
Jobs that deliver records to a topic write them to a folder under the
session's checkpoint root and return what was written.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.encoding import json_object
from orderflow.functions.ids import normalize_id, position_label
from orderflow.functions.json_fields import VARIANT_MAP, decode_fields, field_map, value_text
from orderflow.operators import conversions as conv
from orderflow.operators.envelope import decode_payloads as decode_all
from orderflow.operators.envelope import parse_envelope as parse
from orderflow.operators.envelope import stamp_processing_time as stamp
from orderflow.operators.events import first_delivery, with_event_id
from orderflow.operators.routing import route, select_poison as poison_rows
from orderflow.plans.sql_base import ENVELOPE, RECORDS, field, norm_id, typed
from orderflow.schemas import ORDER, PAYLOAD_FIELDS, PAYMENT, POISON, ROUTES, SHIPMENT, VIEW
from orderflow.session import new_work_dir
from orderflow.sources import topics
from orderflow.sources.sinks import append_folder, append_topic_batch
from orderflow.sources.tables import load_records

log = logging.getLogger(__name__)


def parse_envelope(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every record with event type, customer, product and event time added."""
    return parse(load_records(spark, sf_dir))


def stamp_processing_time(spark: SparkSession, sf_dir: str, clock: datetime | None = None) -> DataFrame:
    """Every parsed record with the processing clock added."""
    return stamp(parse(load_records(spark, sf_dir)), clock)


def decode_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every payload field of every record, typed, with the record position."""
    return decode_all(load_records(spark, sf_dir))


def _route_to_topic(spark: SparkSession, sf_dir: str, event_type: str, destination: str | None = None) -> DataFrame:
    routed = route(parse(load_records(spark, sf_dir)), event_type)
    target = destination or f"{new_work_dir(spark, 'topics')}/{ROUTES[event_type]}"
    append_topic_batch(routed, target, columns=None)
    return spark.read.parquet(target).select(*routed.columns)


def route_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ORDER_CREATED records, bytes unchanged, written to the orders topic folder."""
    return _route_to_topic(spark, sf_dir, ORDER)


def route_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """PAYMENT_COMPLETED records (any status), written to the payments topic folder."""
    return _route_to_topic(spark, sf_dir, PAYMENT)


def route_shipments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ORDER_SHIPPED records, written to the shipments topic folder."""
    return _route_to_topic(spark, sf_dir, SHIPMENT)


def route_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """PRODUCT_VIEWED records, written to the views topic folder."""
    return _route_to_topic(spark, sf_dir, VIEW)


def select_poison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Poison marker records relabelled with the dead-letter topic."""
    return poison_rows(parse(load_records(spark, sf_dir)))


def encode_dead_letters(spark: SparkSession, sf_dir: str, clock: datetime | None = None) -> DataFrame:
    """Poison records as dead letters: plain customer id key, JSON of seven fields as value."""
    return dead_letter_records(stamp(poison_rows(parse(load_records(spark, sf_dir))), clock))


def dead_letter_records(stamped_poison: DataFrame) -> DataFrame:
    """Key and value of dead letters from stamped, relabelled poison rows."""
    value = json_object("event_type", "event_time", "customer_id", "processing_time", "topic", "partition", "offset")
    return stamped_poison.select(F.col("customer_id").alias("key"), value.alias("value"))


def poison_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of poison records; zero when there is none."""
    env = parse(load_records(spark, sf_dir).select("value"))
    return env.agg(F.count(F.when(F.col("event_type") == POISON, 1)).alias("poison_records"))


def join_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Views and orders narrowed to side, customer, product and event time."""
    return conv.join_inputs(parse(load_records(spark, sf_dir).select("value")))


def locate_customer(spark: SparkSession, sf_dir: str, customer_id: str = " cust-0000000007") -> DataFrame:
    """Positions of every record of one customer, ignoring case and outer white space."""
    env = parse(load_records(spark, sf_dir).select("partition", "offset", "value"))
    wanted = normalize_id(F.lit(customer_id))
    return (env.where(normalize_id("customer_id") == wanted)
            .select("partition", "offset", position_label().alias("partition_offset")))


def topic_dump(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every record with position label, key text and body."""
    return topics.dump(load_records(spark, sf_dir))


def offset_summary(records: DataFrame) -> DataFrame:
    """Per partition: first offset, next offset, span and distinct record count."""
    out = records.groupBy("partition").agg(
        F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset"),
        F.countDistinct("offset").alias("record_count"))
    return out.select("partition", "start_offset", "end_offset",
                      (F.col("end_offset") - F.col("start_offset")).alias("offset_span"), "record_count")


def partition_offset_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return offset_summary(load_records(spark, sf_dir))


def topic_inspection(spark: SparkSession, sf_dir: str, listing: str | None = None) -> DataFrame:
    """The consumer job: write the listing of every record, return the partition summary.

    The listing goes to ``listing`` (a folder) or to a fresh folder under the
    checkpoint root; no consumer position is committed anywhere.
    """
    records = load_records(spark, sf_dir)
    target = listing or f"{new_work_dir(spark, 'inspection')}/listing"
    topics.dump(records).write.mode("overwrite").parquet(target)
    return offset_summary(records)


def scan_from_position(spark: SparkSession, sf_dir: str,
                       position: str | Mapping[int, int] = topics.EARLIEST) -> DataFrame:
    """Records at or after a start position: earliest, latest, or offsets per partition."""
    return topics.from_position(load_records(spark, sf_dir), position)


def topic_batch_sink(spark: SparkSession, sf_dir: str, destination: str | None = None,
                     batch_id: int | None = 0) -> DataFrame:
    """Append the key and value of every record to a destination folder, once per batch id."""
    target = destination or new_work_dir(spark, "batch_sink")
    name = uuid.uuid4().hex if batch_id is None else batch_id
    append_topic_batch(load_records(spark, sf_dir), target, batch_id=name)
    return spark.read.parquet(append_folder(target, name)).select("key", "value")


def publishable_events(records: DataFrame) -> DataFrame:
    """Each distinct event once, keyed by the JSON text of its customer id."""
    decoded = decode_fields(records.select("timestamp", "partition", "offset", "value"), ["event_id", "customer_id"])
    text = value_text("value")
    key = F.to_json(field_map(text, VARIANT_MAP)["customer_id"])
    decoded = with_event_id(decoded).withColumn("key", F.when(F.col("customer_id").isNotNull(), key))
    events = first_delivery(decoded.select("event_id", "timestamp", "partition", "offset", "key",
                                           text.alias("value")))
    return events.select("event_id", "key", "value")


def publish_events(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Publish every distinct event once to a topic folder; return what was published.

    The published count is observed on the write itself and logged.
    """
    events = publishable_events(load_records(spark, sf_dir))
    target = destination or f"{new_work_dir(spark, 'publish')}/events"
    seen = Observation("published")
    observed = events.observe(seen, F.count(F.lit(1)).alias("published"))
    append_topic_batch(observed, target, columns=("event_id", "key", "value"))
    log.info("published %d events to %s", seen.get["published"], target)
    return spark.read.parquet(target).select("event_id", "key", "value")


# Reference SQL (DuckDB) for the jobs above; tables are views under their names.

PARSE_ENVELOPE_SQL = f"""WITH {ENVELOPE}
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType,
       event_type, customer_id, product_id, event_time FROM env"""


def _route_sql(event_type: str) -> str:
    return f"""WITH {ENVELOPE}
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType,
       event_type, customer_id, product_id, event_time FROM env WHERE event_type = '{event_type}'"""


ROUTE_ORDERS_SQL = _route_sql(ORDER)
ROUTE_PAYMENTS_SQL = _route_sql(PAYMENT)
ROUTE_SHIPMENTS_SQL = _route_sql(SHIPMENT)
ROUTE_VIEWS_SQL = _route_sql(VIEW)

SELECT_POISON_SQL = f"""WITH {ENVELOPE}
SELECT key, value, 'events-dlq' AS topic, "partition", "offset", "timestamp", timestampType,
       event_type, customer_id, product_id, event_time FROM env WHERE event_type = '{POISON}'"""

POISON_COUNT_SQL = f"""WITH {ENVELOPE}
SELECT count(*) FILTER (WHERE event_type = '{POISON}') AS poison_records FROM env"""

JOIN_INPUTS_SQL = f"""WITH {ENVELOPE}
SELECT CASE WHEN event_type = '{VIEW}' THEN 'view' ELSE 'order' END AS side,
       customer_id, product_id, event_time FROM env WHERE event_type IN ('{VIEW}', '{ORDER}')"""

LOCATE_CUSTOMER_SQL = f"""WITH {ENVELOPE}
SELECT "partition", "offset", CAST("partition" AS VARCHAR) || '_' || CAST("offset" AS VARCHAR) AS partition_offset
FROM env WHERE customer_id IS NOT NULL AND {norm_id('customer_id')} = {norm_id("' cust-0000000007'")}"""

TOPIC_DUMP_SQL = """SELECT "partition", "offset", CAST("partition" AS VARCHAR) || '_' || CAST("offset" AS VARCHAR)
       AS partition_offset, decode(key) AS key_text, decode(value) AS body FROM event_records"""

PARTITION_OFFSET_SUMMARY_SQL = """SELECT "partition", min("offset") AS start_offset, max("offset") + 1 AS end_offset,
       max("offset") + 1 - min("offset") AS offset_span, count(DISTINCT "offset") AS record_count
FROM event_records GROUP BY "partition\""""

DECODE_PAYLOADS_SQL = f"""WITH {RECORDS}
SELECT "partition", "offset", {', '.join(f'{typed(f)} AS {f}' for f in PAYLOAD_FIELDS)} FROM rec"""

SCAN_FROM_POSITION_SQL = "SELECT * FROM event_records"

TOPIC_BATCH_SINK_SQL = "SELECT key, value FROM event_records"

PUBLISH_EVENTS_SQL = f"""WITH {RECORDS},
d AS (SELECT {field('event_id')} AS event_id, CAST(json_extract(j, '$.customer_id') AS VARCHAR) AS key,
             decode(value) AS value,
             row_number() OVER (PARTITION BY {field('event_id')} ORDER BY "timestamp", "partition", "offset") AS rn
      FROM rec WHERE {field('event_id')} IS NOT NULL)
SELECT event_id, CASE WHEN key = 'null' THEN NULL ELSE key END AS key, value FROM d WHERE rn = 1"""

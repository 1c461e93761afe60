"""Data-quality jobs over the raw event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import quality
from orderflow.plans.sql_base import ENVELOPE, RECORDS, field, typed, utc_day
from orderflow.session import new_work_dir
from orderflow.sources.sinks import append_topic_batch
from orderflow.sources.tables import load_events, load_records


def dedup_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.dedup_events(load_events(spark, sf_dir))


def duplicate_event_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.duplicate_event_report(load_events(spark, sf_dir))


def late_event_report(spark: SparkSession, sf_dir: str, delay_s: float = 5.0) -> DataFrame:
    return quality.late_event_report(load_events(spark, sf_dir), delay_s)


def malformed_record_quarantine(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Write bad records with a reason to ``quarantined`` and all others unchanged to ``passed``; return the bad ones."""
    records, target = load_records(spark, sf_dir), destination or new_work_dir(spark, "quarantine")
    bad = quality.malformed_record_quarantine(records)
    append_topic_batch(bad, f"{target}/quarantined", columns=None)
    append_topic_batch(quality.processable_records(records), f"{target}/passed", columns=None)
    return spark.read.parquet(f"{target}/quarantined").select(*bad.columns)


def unrouted_type_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.unrouted_type_report(load_events(spark, sf_dir))


def topic_conservation_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.topic_conservation_check(load_events(spark, sf_dir))


def schema_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.schema_drift_report(load_events(spark, sf_dir))


def hot_key_report(spark: SparkSession, sf_dir: str, min_share: float = 0.01) -> DataFrame:
    return quality.hot_key_report(load_events(spark, sf_dir), min_share)


def partition_lag_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.partition_lag_report(load_events(spark, sf_dir))


def dlq_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.dlq_daily_summary(load_events(spark, sf_dir))


# Reference SQL (DuckDB) for the jobs above; tables are views under their names.
_KNOWN = "('PRODUCT_VIEWED', 'ORDER_CREATED', 'PAYMENT_COMPLETED', 'ORDER_SHIPPED', 'POISON_RECORD_CREATED')"

DEDUP_EVENTS_SQL = f"""WITH {RECORDS},
d AS (SELECT {field('event_id')} AS event_id, {typed('event_type')} AS event_type,
             {typed('customer_id')} AS customer_id, {typed('event_time')} AS event_time, "partition", "offset",
             row_number() OVER (PARTITION BY {field('event_id')} ORDER BY "timestamp", "partition", "offset") AS rn,
             count(*) OVER (PARTITION BY {field('event_id')}) AS copies
      FROM rec WHERE {field('event_id')} IS NOT NULL)
SELECT event_id, event_type, customer_id, event_time, "partition", "offset", copies FROM d WHERE rn = 1"""

DUPLICATE_EVENT_REPORT_SQL = f"""WITH {RECORDS}
SELECT {field('event_id')} AS event_id, count(*) AS copies, count(DISTINCT ("partition", "offset")) AS distinct_positions,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM rec WHERE {field('event_id')} IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

LATE_EVENT_REPORT_SQL = f"""WITH {ENVELOPE}
SELECT "partition", "offset", event_type, event_time, "timestamp" AS arrival,
       (epoch_us("timestamp") - epoch_us(event_time)) / 1000000.0 AS lag_s
FROM env WHERE event_time IS NOT NULL AND (epoch_us("timestamp") - epoch_us(event_time)) / 1000000.0 > 5"""

UNROUTED_TYPE_REPORT_SQL = f"""WITH {ENVELOPE}
SELECT event_type, count(*) AS records FROM env
WHERE event_type IS NULL OR event_type NOT IN {_KNOWN} GROUP BY 1"""

TOPIC_CONSERVATION_CHECK_SQL = f"""WITH {ENVELOPE},
o AS (SELECT CASE event_type WHEN 'PRODUCT_VIEWED' THEN 'views' WHEN 'ORDER_CREATED' THEN 'orders'
                  WHEN 'PAYMENT_COMPLETED' THEN 'payments' WHEN 'ORDER_SHIPPED' THEN 'shipments'
                  WHEN 'POISON_RECORD_CREATED' THEN 'dead_letters' ELSE 'unrouted' END AS outcome FROM env),
names AS (SELECT unnest(['views', 'orders', 'payments', 'shipments', 'dead_letters', 'unrouted']) AS outcome)
SELECT names.outcome, count(o.outcome) AS records FROM names LEFT JOIN o USING (outcome) GROUP BY 1"""

HOT_KEY_REPORT_SQL = f"""WITH {ENVELOPE},
c AS (SELECT customer_id, count(*) AS records FROM env GROUP BY 1),
t AS (SELECT sum(records) AS total FROM c)
SELECT customer_id, records, records / total AS share FROM c, t
WHERE customer_id IS NOT NULL AND records >= 0.01 * total"""

PARTITION_LAG_REPORT_SQL = f"""WITH {ENVELOPE},
l AS (SELECT "partition", event_time, (epoch_us("timestamp") - epoch_us(event_time)) / 1000000.0 AS lag FROM env)
SELECT "partition", count(*) AS records, count(event_time) AS timed_records, avg(lag) AS avg_lag_s,
       max(lag) AS max_lag_s, count(*) FILTER (WHERE lag > 5) AS late_records FROM l GROUP BY 1"""

DLQ_DAILY_SUMMARY_SQL = f"""WITH {ENVELOPE}
SELECT {utc_day()} AS day, count(*) AS dead_letters, count(DISTINCT customer_id) AS customers
FROM env WHERE event_type = 'POISON_RECORD_CREATED' GROUP BY 1"""

MALFORMED_RECORD_QUARANTINE_SQL = f"""WITH {ENVELOPE},
r AS (SELECT "partition", "offset", CASE
        WHEN value IS NULL THEN 'null_value'
        WHEN j IS NULL THEN 'not_json_object'
        WHEN event_type IS NULL THEN 'missing_event_type'
        WHEN event_type NOT IN {_KNOWN} THEN 'unknown_event_type'
        WHEN event_time IS NULL THEN 'bad_event_time' END AS reason, decode(value) AS raw_value FROM env)
SELECT * FROM r WHERE reason IS NOT NULL"""

"""Jobs about view-to-order conversions.

A pair is a product view and a created order of the same customer and product
(exact, non-null) with the order 0 to 30 seconds (inclusive) after the view.
The pair finding is :mod:`orderflow.operators.conversions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import commerce
from orderflow.operators import conversions as conv
from orderflow.operators.envelope import parse_envelope
from orderflow.plans.sql_base import ENVELOPE, events, pair_condition, utc_day
from orderflow.schemas import ORDER, VIEW
from orderflow.sources.tables import load_events


def view_order_conversions(spark: SparkSession, sf_dir: str, window_s: float = conv.DEFAULT_WINDOW_S) -> DataFrame:
    """The order's customer, product and time, one row per (view, order) pair."""
    return conv.conversions(parse_envelope(load_events(spark, sf_dir).select("value")), window_s)


def encode_conversions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each conversion as a record: JSON key of the customer, JSON value of customer, product and time."""
    return conv.encode_conversions(view_order_conversions(spark, sf_dir))


def views_without_order(spark: SparkSession, sf_dir: str, window_s: float = conv.DEFAULT_WINDOW_S) -> DataFrame:
    """View records (repeats kept) that no order followed within the window."""
    env = parse_envelope(load_events(spark, sf_dir).select("partition", "offset", "value"))
    inputs = env.where(F.col("event_type").isin(conv.VIEW, conv.ORDER)).select(
        conv.side_of().alias("side"), "customer_id", "product_id", "event_time", "partition", "offset")
    out = conv.unmatched_views(inputs, window_s)
    return out.select("partition", "offset", "customer_id", "product_id", "event_time")


def conversion_rate_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    return commerce.conversion_rate_by_product(load_events(spark, sf_dir))


def conversion_rate_by_device(spark: SparkSession, sf_dir: str) -> DataFrame:
    return commerce.conversion_rate_by_device(load_events(spark, sf_dir))


def funnel_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return commerce.funnel_daily(load_events(spark, sf_dir))


def view_to_order_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    return commerce.view_to_order_gaps(load_events(spark, sf_dir))


# Reference SQL (DuckDB) for the jobs above; tables are views under their names.
VIEW_ORDER_CONVERSIONS_SQL = f"""WITH {ENVELOPE}
SELECT o.customer_id, o.product_id, o.event_time
FROM env v JOIN env o ON {pair_condition()}
WHERE v.event_type = '{VIEW}' AND o.event_type = '{ORDER}'"""

ENCODE_CONVERSIONS_SQL = f"""WITH {ENVELOPE}, c AS (
  SELECT o.customer_id, o.product_id, o.event_time FROM env v JOIN env o ON {pair_condition()}
  WHERE v.event_type = '{VIEW}' AND o.event_type = '{ORDER}')
SELECT json_object('customer_id', customer_id)::VARCHAR AS key,
       json_object('customer_id', customer_id, 'product_id', product_id,
                   'event_time', strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z')::VARCHAR
       AS value
FROM c"""

VIEWS_WITHOUT_ORDER_SQL = f"""WITH {ENVELOPE}
SELECT v."partition", v."offset", v.customer_id, v.product_id, v.event_time FROM env v
WHERE v.event_type = '{VIEW}' AND NOT EXISTS (
  SELECT 1 FROM env o WHERE o.event_type = '{ORDER}' AND {pair_condition()})"""

_VIEW_FLAGS = """, flagged AS (
  SELECT v.*, EXISTS (SELECT 1 FROM ev o WHERE o.event_type = 'ORDER_CREATED' AND {cond}) AS converted
  FROM ev v WHERE v.event_type = 'PRODUCT_VIEWED')"""

CONVERSION_RATE_BY_PRODUCT_SQL = "WITH " + events("event_type", "customer_id", "product_id", "event_time") + \
    _VIEW_FLAGS.format(cond=pair_condition()) + """
SELECT product_id, count(*) AS views, count(*) FILTER (WHERE converted) AS converted_views,
       count(*) FILTER (WHERE converted) / count(*) AS rate
FROM flagged WHERE product_id IS NOT NULL GROUP BY product_id"""

CONVERSION_RATE_BY_DEVICE_SQL = "WITH " + events("event_type", "customer_id", "product_id", "event_time", "device") + \
    _VIEW_FLAGS.format(cond=pair_condition()) + """
SELECT device, count(*) AS views, count(*) FILTER (WHERE converted) AS converted_views,
       count(*) FILTER (WHERE converted) / count(*) AS rate
FROM flagged GROUP BY device"""

FUNNEL_DAILY_SQL = "WITH " + events("event_type", "customer_id", "product_id", "event_time") + f""",
conv AS (SELECT DISTINCT o.event_id FROM ev v JOIN ev o ON {pair_condition()}
         WHERE v.event_type = '{VIEW}' AND o.event_type = '{ORDER}')
SELECT {utc_day()} AS day,
       count(*) FILTER (WHERE event_type = '{VIEW}') AS views,
       count(*) FILTER (WHERE event_type = '{ORDER}') AS orders,
       count(*) FILTER (WHERE event_type = 'PAYMENT_COMPLETED') AS payments,
       count(*) FILTER (WHERE event_type = 'ORDER_SHIPPED') AS shipments,
       count(*) FILTER (WHERE event_id IN (SELECT event_id FROM conv)) AS converted_orders
FROM ev WHERE event_time IS NOT NULL
  AND event_type IN ('{VIEW}', '{ORDER}', 'PAYMENT_COMPLETED', 'ORDER_SHIPPED')
GROUP BY 1"""

VIEW_TO_ORDER_GAPS_SQL = "WITH " + events("event_type", "customer_id", "product_id", "event_time") + f""",
gaps AS (
  SELECT o.event_id, epoch_us(o.event_time) - max(epoch_us(v.event_time)) AS gap_us
  FROM ev o JOIN ev v ON v.customer_id = o.customer_id AND v.product_id = o.product_id
                      AND v.event_time <= o.event_time
  WHERE o.event_type = '{ORDER}' AND v.event_type = '{VIEW}'
  GROUP BY o.event_id, o.event_time)
SELECT CAST(floor(gap_us / 5000000) * 5 AS BIGINT) AS bucket_start_s, count(*) AS orders FROM gaps GROUP BY 1"""

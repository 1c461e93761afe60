"""Jobs that join events with customer profiles, the product catalog and sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import reference
from orderflow.plans.sql_base import RECORDS, events, norm_id, typed, utc_day
from orderflow.sources.tables import CUSTOMER_PROFILES, PRODUCT_CATALOG, SITES, load_events, load_table


def latest_customer_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reference.latest_profiles(load_table(spark, sf_dir, CUSTOMER_PROFILES))


def enrich_stream_static(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reference.enrich_stream_static(load_events(spark, sf_dir), load_table(spark, sf_dir, CUSTOMER_PROFILES),
                                          load_table(spark, sf_dir, PRODUCT_CATALOG), load_table(spark, sf_dir, SITES))


def orphan_reference_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reference.orphan_reference_report(load_events(spark, sf_dir),
                                             load_table(spark, sf_dir, CUSTOMER_PROFILES),
                                             load_table(spark, sf_dir, PRODUCT_CATALOG), load_table(spark, sf_dir, SITES))


def first_order_after_signup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reference.first_order_after_signup(load_events(spark, sf_dir), load_table(spark, sf_dir, CUSTOMER_PROFILES))


def segment_revenue_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reference.segment_revenue_daily(load_events(spark, sf_dir), load_table(spark, sf_dir, CUSTOMER_PROFILES))


def views_by_category_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reference.views_by_category_daily(load_events(spark, sf_dir), load_table(spark, sf_dir, PRODUCT_CATALOG))


# Reference SQL (DuckDB) for the jobs above; tables are views under their names.
LATEST_CUSTOMER_PROFILE_SQL = f"""WITH d AS (SELECT DISTINCT * FROM customer_profiles)
SELECT {norm_id('customer_id')} AS customer_id,
       arg_max_null(full_name, updated_at) AS full_name, arg_max_null(email, updated_at) AS email,
       arg_max_null(city, updated_at) AS city, arg_max_null(segment, updated_at) AS segment,
       max(updated_at) AS updated_at, count(*) AS versions
FROM d GROUP BY 1"""

FIRST_ORDER_AFTER_SIGNUP_SQL = "WITH " + events("event_type", "customer_id", "event_time") + f""",
s AS (SELECT {norm_id('customer_id')} AS customer_id, min(signup_time) AS signup_time FROM customer_profiles GROUP BY 1),
f AS (SELECT {norm_id('customer_id')} AS customer_id, min(event_time) AS first_order_at FROM ev
      WHERE event_type = 'ORDER_CREATED' AND customer_id IS NOT NULL GROUP BY 1)
SELECT s.customer_id, s.signup_time, f.first_order_at,
       (epoch_us(f.first_order_at) - epoch_us(s.signup_time)) / 86400000000.0 AS days_to_first_order
FROM s LEFT JOIN f USING (customer_id)"""

SEGMENT_REVENUE_DAILY_SQL = "WITH " + events("event_type", "customer_id", "event_time", "amount") + f""",
p AS (SELECT {norm_id('customer_id')} AS pid, arg_max_null(segment, updated_at) AS segment
      FROM (SELECT DISTINCT * FROM customer_profiles) GROUP BY 1)
SELECT {utc_day('e.event_time')} AS day, p.segment, count(*) AS orders,
       CAST(sum(e.amount) AS DECIMAL(18,2)) AS revenue
FROM ev e LEFT JOIN p ON p.pid = {norm_id('e.customer_id')}
WHERE e.event_type = 'ORDER_CREATED' AND e.event_time IS NOT NULL GROUP BY 1, 2"""

VIEWS_BY_CATEGORY_DAILY_SQL = "WITH " + events("event_type", "customer_id", "product_id", "event_time") + f"""
SELECT {utc_day('e.event_time')} AS day, c.category, count(*) AS views, count(DISTINCT e.customer_id) AS viewers
FROM ev e LEFT JOIN product_catalog c ON c.product_id = e.product_id
WHERE e.event_type = 'PRODUCT_VIEWED' AND e.event_time IS NOT NULL GROUP BY 1, 2"""

ENRICH_STREAM_STATIC_SQL = f"""WITH {RECORDS},
o AS (SELECT {', '.join(f'{typed(f)} AS {f}' for f in ('event_type', 'order_id', 'customer_id', 'product_id',
              'event_time', 'amount', 'store_id'))} FROM rec),
p AS (SELECT {norm_id('customer_id')} AS pid, arg_max_null(segment, updated_at) AS segment, arg_max_null(city, updated_at) AS city
      FROM (SELECT DISTINCT * FROM customer_profiles) GROUP BY 1)
SELECT o.order_id, o.customer_id, o.product_id, o.event_time, o.amount, o.store_id, p.segment, p.city,
       c.category, c.list_price, s.region_name
FROM o LEFT JOIN p ON p.pid = {norm_id('o.customer_id')}
       LEFT JOIN product_catalog c ON c.product_id = o.product_id
       LEFT JOIN sites s ON s.site_id = o.store_id
WHERE o.event_type = 'ORDER_CREATED'"""

ORPHAN_REFERENCE_REPORT_SQL = "WITH " + events("event_type", "customer_id", "product_id", "store_id",
                                               "warehouse_id") + f""",
e AS (SELECT * FROM ev WHERE event_type IN ('PRODUCT_VIEWED', 'ORDER_CREATED', 'PAYMENT_COMPLETED', 'ORDER_SHIPPED')),
pc AS (SELECT DISTINCT {norm_id('customer_id')} AS id FROM customer_profiles),
checks AS (
  SELECT 'customer' AS reference, event_type, count(*) FILTER (WHERE customer_id IS NOT NULL
         AND {norm_id('customer_id')} NOT IN (SELECT id FROM pc)) AS orphans FROM e GROUP BY event_type
  UNION ALL
  SELECT 'product', event_type, count(*) FILTER (WHERE product_id IS NOT NULL
         AND product_id NOT IN (SELECT product_id FROM product_catalog)) FROM e GROUP BY event_type
  UNION ALL
  SELECT 'store', event_type, count(*) FILTER (WHERE store_id IS NOT NULL
         AND store_id NOT IN (SELECT site_id FROM sites)) FROM e WHERE event_type = 'ORDER_CREATED' GROUP BY event_type
  UNION ALL
  SELECT 'warehouse', event_type, count(*) FILTER (WHERE warehouse_id IS NOT NULL
         AND warehouse_id NOT IN (SELECT site_id FROM sites)) FROM e WHERE event_type = 'ORDER_SHIPPED'
  GROUP BY event_type)
SELECT * FROM checks"""

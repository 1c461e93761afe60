"""Commerce analytics over distinct events.

Unless stated otherwise, events are counted once per ``event_id`` (see
:mod:`orderflow.operators.events`), types match exactly, days are UTC dates of
``event_time`` and rows with a null ``event_time`` are left out of daily
figures. Amounts are DECIMAL(12,2); sums are DECIMAL(18,2). Group keys are
exact text and a null value forms its own group.

Each function decodes only the payload fields it needs, so the parse and the
de-duplication shuffle carry a handful of short columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderflow.operators import conversions as conv
from orderflow.operators.envelope import with_fields
from orderflow.operators.events import distinct_events
from orderflow.operators.sequences import latest_marker, previous_value
from orderflow.schemas import BUSINESS_TYPES, ORDER, PAYMENT, SHIPMENT, TOTAL_TYPE, VIEW

DAY_S = 86400.0


def _day(col: str = "event_time"):
    return F.to_date(F.col(col))


def _total(col: str = "amount"):
    return F.sum(F.col(col)).cast(TOTAL_TYPE)


def _of_type(events: DataFrame, event_type: str) -> DataFrame:
    return events.where(F.col("event_type") == event_type)


def funnel_daily(records: DataFrame, window_s: float = conv.DEFAULT_WINDOW_S) -> DataFrame:
    """Per day: views, orders, payments, shipments and orders that converted from a view."""
    events = distinct_events(records, ["event_type", "customer_id", "product_id", "event_time"])
    events = events.where(F.col("event_time").isNotNull() & F.col("event_type").isin(*BUSINESS_TYPES))
    flagged = conv.flag_pairs(events.withColumn("side", conv.side_of()), anchor="order", window_s=window_s,
                              keep_partners=True)
    out = flagged.groupBy(_day().alias("day")).agg(
        F.count(F.when(F.col("event_type") == VIEW, 1)).alias("views"),
        F.count(F.when(F.col("event_type") == ORDER, 1)).alias("orders"),
        F.count(F.when(F.col("event_type") == PAYMENT, 1)).alias("payments"),
        F.count(F.when(F.col("event_type") == SHIPMENT, 1)).alias("shipments"),
        F.count(F.when(F.col("converted"), 1)).alias("converted_orders"))
    return out


def _view_flags(records: DataFrame, extra: list[str], window_s: float) -> DataFrame:
    events = distinct_events(records, ["event_type", "customer_id", "product_id", "event_time", *extra])
    inputs = events.where(F.col("event_type").isin(VIEW, ORDER)).withColumn("side", conv.side_of())
    flagged = conv.flag_pairs(inputs, anchor="view", window_s=window_s)
    return flagged.where(F.col("side") == "view")


def _rates(flagged: DataFrame, key: str) -> DataFrame:
    out = flagged.groupBy(key).agg(F.count(F.lit(1)).alias("views"),
                                   F.count(F.when(F.col("converted"), 1)).alias("converted_views"))
    return out.withColumn("rate", F.col("converted_views") / F.col("views"))


def conversion_rate_by_product(records: DataFrame, window_s: float = conv.DEFAULT_WINDOW_S) -> DataFrame:
    flagged = _view_flags(records, [], window_s).where(F.col("product_id").isNotNull())
    return _rates(flagged, "product_id")


def conversion_rate_by_device(records: DataFrame, window_s: float = conv.DEFAULT_WINDOW_S) -> DataFrame:
    return _rates(_view_flags(records, ["device"], window_s), "device")


def view_to_order_gaps(records: DataFrame, bucket_width_s: int = 5) -> DataFrame:
    """Histogram of order time minus the latest earlier (or same-time) view of the same customer and product."""
    events = distinct_events(records, ["event_type", "customer_id", "product_id", "event_time"])
    rows = events.where(F.col("event_type").isin(VIEW, ORDER) & F.col("customer_id").isNotNull()
                        & F.col("product_id").isNotNull() & F.col("event_time").isNotNull())
    # Views sort before orders at equal times, so a same-time view counts as earlier.
    rows = rows.withColumn("__rank", F.when(F.col("event_type") == VIEW, 0).otherwise(1))
    marker = F.when(F.col("event_type") == VIEW, F.col("event_time"))
    latest = latest_marker(rows, ["customer_id", "product_id"], "event_time", marker,
                           tie=["__rank", "event_id"], out="last_view")
    gaps = (latest.where((F.col("event_type") == ORDER) & F.col("last_view").isNotNull())
            .withColumn("gap_us", F.unix_micros("event_time") - F.unix_micros("last_view")))
    bucket_us = bucket_width_s * 1_000_000
    return (gaps.groupBy((F.floor(F.col("gap_us") / F.lit(bucket_us)) * bucket_width_s).cast("long").alias("bucket_start_s"))
            .agg(F.count(F.lit(1)).alias("orders")))


def revenue_by_store_day(records: DataFrame) -> DataFrame:
    orders = _of_type(distinct_events(records, ["event_type", "event_time", "store_id", "amount"]), ORDER)
    return (orders.where(F.col("event_time").isNotNull())
            .groupBy(_day().alias("day"), "store_id")
            .agg(F.count(F.lit(1)).alias("orders"), _total().alias("revenue")))


def payment_method_mix(records: DataFrame) -> DataFrame:
    pays = _of_type(distinct_events(records, ["event_type", "event_time", "payment_method", "status", "amount"]), PAYMENT)
    return (pays.where(F.col("event_time").isNotNull())
            .groupBy(_day().alias("day"), "payment_method", "status")
            .agg(F.count(F.lit(1)).alias("payments"), _total().alias("amount")))


def warehouse_carrier_volume(records: DataFrame) -> DataFrame:
    ships = _of_type(distinct_events(records, ["event_type", "event_time", "warehouse_id", "carrier"]), SHIPMENT)
    return (ships.where(F.col("event_time").isNotNull())
            .groupBy(_day().alias("day"), "warehouse_id", "carrier")
            .agg(F.count(F.lit(1)).alias("shipments")))


def customer_activity_daily(records: DataFrame) -> DataFrame:
    events = distinct_events(records, ["event_type", "customer_id", "event_time"])
    events = events.where(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull()
                          & F.col("event_type").isin(*BUSINESS_TYPES))
    return events.groupBy("customer_id", _day().alias("day")).agg(
        F.count(F.when(F.col("event_type") == VIEW, 1)).alias("views"),
        F.count(F.when(F.col("event_type") == ORDER, 1)).alias("orders"),
        F.count(F.when(F.col("event_type") == PAYMENT, 1)).alias("payments"),
        F.count(F.when(F.col("event_type") == SHIPMENT, 1)).alias("shipments"))


def top_products_daily(records: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most viewed products of each day (ties by product id)."""
    views = _of_type(distinct_events(records, ["event_type", "product_id", "event_time"]), VIEW)
    counts = (views.where(F.col("product_id").isNotNull() & F.col("event_time").isNotNull())
              .groupBy(_day().alias("day"), "product_id").agg(F.count(F.lit(1)).alias("views")))
    # The ranking window sees one row per (day, product): already aggregated.
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("views"), F.asc("product_id")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= top).select("day", "rank", "product_id", "views")


def top_orders_per_store(records: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` highest-value orders of each store.

    A per-store window over all orders would sort each store's orders in one
    task. Instead each store keeps only its ``top`` candidates per input
    hash slice of its orders first, then ranks only those survivors, so no
    task sorts a whole store.
    """
    orders = _of_type(distinct_events(records, ["event_type", "order_id", "amount", "store_id"]), ORDER)
    orders = orders.where(F.col("order_id").isNotNull() & F.col("amount").isNotNull())
    ordering = [F.desc("amount"), F.asc("order_id"), F.asc("event_id")]
    # Stage 1: top candidates per (store, hash slice); slices bound the rows one task sorts.
    slice_ = F.pmod(F.xxhash64("event_id"), F.lit(64))
    local = orders.withColumn("__slice", slice_)
    local_rank = F.row_number().over(Window.partitionBy("store_id", "__slice").orderBy(*ordering))
    candidates = local.withColumn("__r", local_rank).where(F.col("__r") <= top)
    rank = F.row_number().over(Window.partitionBy("store_id").orderBy(*ordering))
    return (candidates.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("store_id", F.col("rank").cast("int").alias("rank"), "order_id", "amount"))


def customer_order_summary(records: DataFrame) -> DataFrame:
    orders = _of_type(distinct_events(records, ["event_type", "customer_id", "product_id", "amount", "event_time"]), ORDER)
    return summarize_customer_orders(orders.where(F.col("customer_id").isNotNull()))


def summarize_customer_orders(orders: DataFrame) -> DataFrame:
    """Per customer: orders, total amount, first and last order time, distinct products."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), _total().alias("total_amount"),
        F.min("event_time").alias("first_order_at"), F.max("event_time").alias("last_order_at"),
        F.countDistinct("product_id").alias("products"))


def payment_reconciliation(records: DataFrame) -> DataFrame:
    events = distinct_events(records, ["event_type", "event_time", "order_id", "amount", "status"])
    events = events.where(F.col("event_type").isin(ORDER, PAYMENT) & F.col("order_id").isNotNull())
    is_order = F.col("event_type") == ORDER
    first_order = F.min(F.when(is_order, F.struct(F.col("event_time").isNull().alias("n"), "event_time",
                                                   "event_id", "amount")))
    paid = F.sum(F.when((F.col("event_type") == PAYMENT) & (F.col("status") == "SUCCESS"), F.col("amount")))
    out = events.groupBy("order_id").agg(first_order.alias("o"), paid.cast(TOTAL_TYPE).alias("paid_amount"))
    outcome = (F.when(F.col("o").isNull(), "no_order").when(F.col("paid_amount").isNull(), "unpaid")
               .when(F.col("paid_amount") == F.col("o.amount"), "paid").otherwise("mismatch"))
    return out.select("order_id", F.col("o.amount").alias("order_amount"), "paid_amount", outcome.alias("outcome"))


def unshipped_orders(records: DataFrame) -> DataFrame:
    events = distinct_events(records, ["event_type", "event_time", "order_id", "customer_id", "status"])
    events = events.where(F.col("event_type").isin(PAYMENT, SHIPMENT) & F.col("order_id").isNotNull())
    success = (F.col("event_type") == PAYMENT) & (F.col("status") == "SUCCESS")
    first_paid = F.min(F.when(success, F.struct(F.col("event_time").isNull().alias("n"), "event_time",
                                                 "event_id", "customer_id")))
    out = events.groupBy("order_id").agg(first_paid.alias("p"),
                                         F.count(F.when(F.col("event_type") == SHIPMENT, 1)).alias("ships"))
    return (out.where(F.col("p").isNotNull() & (F.col("ships") == 0))
            .select("order_id", F.col("p.customer_id").alias("customer_id"), F.col("p.event_time").alias("paid_at")))


def fulfilment_latency_by_carrier(records: DataFrame) -> DataFrame:
    events = distinct_events(records, ["event_type", "event_time", "order_id", "carrier"])
    timed = events.where(F.col("order_id").isNotNull() & F.col("event_time").isNotNull())
    first_pay = (_of_type(timed, PAYMENT).groupBy("order_id")
                 .agg(F.min("event_time").alias("paid_at")))
    ships = _of_type(timed, SHIPMENT).select("order_id", "carrier", "event_time")
    lat = ships.join(first_pay, "order_id", "inner").withColumn(
        "latency_s", (F.unix_micros("event_time") - F.unix_micros("paid_at")) / F.lit(1_000_000.0))
    return lat.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("shipments"), F.count(F.when(F.col("latency_s") == 0, 1)).alias("zero_gap"),
        F.avg("latency_s").alias("avg_latency_s"), F.max("latency_s").alias("max_latency_s"))


def repeat_purchase_customers(records: DataFrame, within_s: float = 7 * DAY_S) -> DataFrame:
    """Customers with two orders at most ``within_s`` apart; their order count and smallest gap."""
    orders = _of_type(distinct_events(records, ["event_type", "customer_id", "event_time"]), ORDER)
    orders = orders.where(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    prev = previous_value(orders, ["customer_id"], "event_time", "event_time", tie=["event_id"],
                          bucket_s=DAY_S, out="prev_time")
    gaps = prev.withColumn("gap_s", (F.unix_micros("event_time") - F.unix_micros("prev_time")) / F.lit(1_000_000.0))
    out = gaps.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.min("gap_s").alias("min_gap_s"))
    return out.where(F.col("min_gap_s") <= within_s)


def view_sessions(records: DataFrame, gap_s: float = 1800.0) -> DataFrame:
    """Each customer's views grouped into sessions that end after ``gap_s`` without a view."""
    views = _of_type(distinct_events(records, ["event_type", "customer_id", "product_id", "event_time"]), VIEW)
    views = views.where(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    keys = ["customer_id"]
    prev = previous_value(views, keys, "event_time", "event_time", tie=["event_id"], out="prev_time")
    gap_us = int(round(gap_s * 1_000_000))
    starts = F.when(F.col("prev_time").isNull()
                    | (F.unix_micros("event_time") - F.unix_micros("prev_time") > F.lit(gap_us)), F.col("event_time"))
    marked = latest_marker(prev, keys, "event_time", starts, tie=["event_id"], out="session_start")
    return marked.groupBy("customer_id", "session_start").agg(
        F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("views"),
        F.countDistinct("product_id").alias("products"))


def _baskets(records: DataFrame, event_type: str) -> DataFrame:
    events = _of_type(distinct_events(records, ["event_type", "customer_id", "product_id", "event_time"]), event_type)
    return (events.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
                         & F.col("event_time").isNotNull())
            .select("customer_id", _day().alias("day"), "product_id").distinct())


def product_pairs(baskets: DataFrame, min_baskets: int = 1) -> DataFrame:
    """Pairs of different products (a < b) and the number of baskets holding both.

    A pair can reach ``min_baskets`` only if each product does, so products in
    fewer baskets are removed before pairing (exact). The pairing is a join of
    basket rows on the basket key; adaptive execution splits oversized basket
    partitions, and the pair counts are combined map-side before their shuffle.
    """
    rows = baskets
    if min_baskets > 1:
        frequent = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_baskets)
        rows = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    a = rows.select("customer_id", "day", F.col("product_id").alias("product_a"))
    b = rows.select("customer_id", "day", F.col("product_id").alias("product_b"))
    paired = a.join(b, ["customer_id", "day"]).where(F.col("product_a") < F.col("product_b"))
    counts = paired.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    return counts.where(F.col("baskets") >= min_baskets)


def cross_sell_pairs(records: DataFrame, min_baskets: int = 2) -> DataFrame:
    return product_pairs(_baskets(records, ORDER), min_baskets)


def co_view_weights(records: DataFrame) -> DataFrame:
    """Weighted co-view edges: customer-days on which both products were viewed."""
    return product_pairs(_baskets(records, VIEW), 1).withColumnRenamed("baskets", "weight")


def order_lifecycle_join(records: DataFrame) -> DataFrame:
    """(order, payment, shipment) triples sharing ``order_id`` with order <= payment <= shipment."""
    fields = ["event_type", "event_time", "order_id", "customer_id", "product_id", "amount",
              "payment_method", "status", "carrier", "warehouse_id"]
    rows = with_fields(records.select("value"), fields).drop("value")
    rows = rows.where(F.col("order_id").isNotNull() & F.col("event_time").isNotNull())
    orders = _of_type(rows, ORDER).select("order_id", "customer_id", "product_id", "amount",
                                          F.col("event_time").alias("order_time"))
    pays = _of_type(rows, PAYMENT).select("order_id", F.col("event_time").alias("payment_time"),
                                          "payment_method", "status")
    ships = _of_type(rows, SHIPMENT).select("order_id", F.col("event_time").alias("shipment_time"),
                                            "carrier", "warehouse_id")
    op = orders.join(pays, "order_id").where(F.col("payment_time") >= F.col("order_time"))
    ops = op.join(ships, "order_id").where(F.col("shipment_time") >= F.col("payment_time"))
    return ops.select("order_id", "customer_id", "product_id", "amount", "order_time", "payment_time",
                      "payment_method", "status", "shipment_time", "carrier", "warehouse_id")


def stream_order_lifecycle(records: DataFrame, watermark: str = "5 minutes",
                           payment_within: str = "10 minutes", shipment_within: str = "24 hours") -> DataFrame:
    """The order lifecycle on a stream: two chained watermarked interval joins on ``order_id``.

    A payment joins an order it follows within ``payment_within``; a shipment
    joins that pair if it follows the payment within ``shipment_within`` (equal
    times match). The bounds let Spark expire buffered orders and payments.
    A chained join input may carry one event-time column, so after the first
    join the order time travels as plain microseconds and the payment time
    stays the event time.
    """
    fields = ["event_type", "event_time", "order_id", "customer_id", "product_id", "amount",
              "payment_method", "status", "carrier", "warehouse_id"]
    rows = with_fields(records.select("value"), fields)
    rows = rows.where(F.col("order_id").isNotNull() & F.col("event_time").isNotNull())
    orders = (_of_type(rows, ORDER).select("order_id", "customer_id", "product_id", "amount",
                                           F.col("event_time").alias("order_time"))
              .withWatermark("order_time", watermark))
    pays = (_of_type(rows, PAYMENT).select(F.col("order_id").alias("p_order_id"),
                                           F.col("event_time").alias("payment_time"), "payment_method", "status")
            .withWatermark("payment_time", watermark))
    ships = (_of_type(rows, SHIPMENT).select(F.col("order_id").alias("s_order_id"),
                                             F.col("event_time").alias("shipment_time"), "carrier", "warehouse_id")
             .withWatermark("shipment_time", watermark))
    paid = orders.join(pays, (F.col("order_id") == F.col("p_order_id"))
                       & (F.col("payment_time") >= F.col("order_time"))
                       & (F.col("payment_time") <= F.col("order_time") + F.expr(f"INTERVAL {payment_within}")))
    paid = paid.select("order_id", "customer_id", "product_id", "amount",
                       F.unix_micros("order_time").alias("order_time_us"), "payment_time", "payment_method", "status")
    shipped = paid.join(ships, (F.col("order_id") == F.col("s_order_id"))
                        & (F.col("shipment_time") >= F.col("payment_time"))
                        & (F.col("shipment_time") <= F.col("payment_time") + F.expr(f"INTERVAL {shipment_within}")))
    return shipped.select("order_id", "customer_id", "product_id", "amount",
                          F.timestamp_micros("order_time_us").alias("order_time"), "payment_time", "payment_method",
                          "status", "shipment_time", "carrier", "warehouse_id")

"""View-to-order conversions: the interval join of views and orders.

A pair is a view and an order with equal, non-null ``customer_id`` and
``product_id`` (exact text) where view time <= order time <= view time +
window (both bounds inclusive, both times non-null). One row per pair: two views
before one order give two rows, and repeated input rows pair once per copy.

Plan. An equi-join on customer and product alone compares every view with
every order of the key, and one customer may hold a large share of all records.
So rows are keyed by (customer, product, time bucket) with buckets of the window
length: an order in bucket ``b`` can only pair with views in buckets
``b - span .. b`` (``span = ceil(window / bucket)``), so each order is copied
into those buckets (two copies for the default window) and each view stays a
single row. In the partition of a view's own bucket every order that can
follow it is present exactly once.

The pairs are then found without a join: one shuffle on (customer, product,
bucket), one sort by time, and a RANGE window frame ``[t, t + window]`` in which
each view collects the orders that follow it. The JSON is parsed once, the rows
are shuffled once, and a window partition holds one bucket of one customer and
product, so its size is bounded however skewed the keys are. Views with a null
key or time pair with nothing; they are spread over partitions by a hash of
their columns instead of gathering under a null key.

The streaming join keeps the two-sided form with watermarks: its range
condition is plain timestamp arithmetic, from which Spark derives when buffered
rows can no longer match and drops them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderflow.functions.encoding import json_object
from orderflow.schemas import ORDER, VIEW

KEYS = ("customer_id", "product_id")
DEFAULT_WINDOW_S = 30.0


def bucket_of(time_col: Column, bucket_s: float) -> Column:
    """Time bucket number; exact for any time after 1970 at microsecond precision."""
    return F.floor(F.unix_micros(time_col) / F.lit(int(round(bucket_s * 1_000_000)))).cast("long")


def interval_of(seconds: float) -> Column:
    return F.make_dt_interval(secs=F.lit(round(seconds, 6)).cast("decimal(18,6)"))


def side_of(event_type: Column | None = None) -> Column:
    """``view`` for product views, ``order`` for created orders, else null."""
    et = F.col("event_type") if event_type is None else event_type
    return F.when(et == VIEW, F.lit("view")).when(et == ORDER, F.lit("order"))


def join_inputs(envelope: DataFrame) -> DataFrame:
    """Views and orders narrowed to side, customer, product and event time."""
    return (envelope.where(F.col("event_type").isin(VIEW, ORDER))
            .select(side_of().alias("side"), "customer_id", "product_id", "event_time"))


def _bucket_size(window_s: float, bucket_s: float | None) -> tuple[float, int]:
    size = bucket_s or max(window_s, 1.0)
    return size, (int(math.ceil(window_s / size)) if window_s > 0 else 0)


NULL_SPREAD = 4096


def _frames(inputs: DataFrame, window_s: float, bucket_s: float | None, keys: Sequence[str], time_col: str,
            anchor: str = "view"):
    """Bucketed rows and the window of partner rows around each anchor row.

    With ``anchor="view"`` each view sees the orders in ``[t, t + window]``;
    with ``anchor="order"`` each order sees the views in ``[t - window, t]``.
    Partner rows are copied into every bucket an anchor that can pair with them
    may sit in; anchors and all other rows stay single. Rows that can pair with
    nothing (other sides, null keys or times) keep a bucket spread by a hash of
    their columns, so they never gather in one partition.
    """
    partner = "order" if anchor == "view" else "view"
    size, span = _bucket_size(window_s, bucket_s)
    t = F.col(time_col)
    b = bucket_of(t, size)
    valid = t.isNotNull()
    for k in keys:
        valid = valid & F.col(k).isNotNull()
    is_anchor = F.col("side") == anchor
    is_partner = F.col("side") == partner
    spread = -1 - F.pmod(F.xxhash64(*[F.col(c) for c in inputs.columns]), F.lit(NULL_SPREAD))
    copies = F.sequence(b - F.lit(span), b) if anchor == "view" else F.sequence(b, b + F.lit(span))
    buckets = (F.when(is_partner & valid, copies)
               .when(is_anchor & valid, F.array(b)).otherwise(F.array(spread)))
    rows = (inputs.withColumn("__valid", valid)
            .withColumn("bucket", F.explode(buckets))
            .withColumn("__t", F.unix_micros(t)))
    window_us = int(round(window_s * 1_000_000))
    lo, hi = (0, window_us) if anchor == "view" else (-window_us, 0)
    frame = Window.partitionBy(*keys, "bucket").orderBy("__t").rangeBetween(lo, hi)
    return rows, frame, partner


def pairs(inputs: DataFrame, window_s: float = DEFAULT_WINDOW_S, bucket_s: float | None = None,
          keys: Sequence[str] = KEYS, time_col: str = "event_time") -> DataFrame:
    """All (view, order) pairs of an input with a ``side`` column.

    Key columns appear once; every other input column appears twice, as
    ``v_<name>`` for the view and ``o_<name>`` for the order.
    """
    extra = [c for c in inputs.columns if c not in keys and c != "side"]
    rows, frame, _ = _frames(inputs.where(F.col("side").isin("view", "order")), window_s, bucket_s, keys, time_col)
    order_struct = F.struct(*[F.col(c).alias(f"o_{c}") for c in extra])
    is_order = (F.col("side") == "order") & F.col("__valid")
    followers = F.collect_list(F.when(is_order, order_struct)).over(frame)
    with_orders = (rows.withColumn("__orders", followers).where(F.col("side") == "view")
                   .select(*keys, *[F.col(c).alias(f"v_{c}") for c in extra],
                           F.explode("__orders").alias("__o")))
    return with_orders.select(*keys, *[f"v_{c}" for c in extra], "__o.*")


def flag_pairs(inputs: DataFrame, anchor: str = "view", window_s: float = DEFAULT_WINDOW_S,
               bucket_s: float | None = None, keys: Sequence[str] = KEYS,
               time_col: str = "event_time", keep_partners: bool = False) -> DataFrame:
    """Rows with ``converted``: whether an anchor row is in at least one pair.

    Anchors are views, or orders with ``anchor="order"``. Rows of any other
    side are kept with ``converted`` false, so one pass can also count them.
    Partner rows are copied into several buckets; with ``keep_partners`` the
    copy in their own bucket is kept once, otherwise they are dropped.
    """
    rows, frame, partner = _frames(inputs, window_s, bucket_s, keys, time_col, anchor)
    partners = F.count(F.when((F.col("side") == partner) & F.col("__valid"), F.lit(1))).over(frame)
    cols = list(inputs.columns)
    is_anchor = F.coalesce(F.col("side") == anchor, F.lit(False)) & F.col("__valid")
    flagged = rows.withColumn("converted", is_anchor & (partners > 0))
    is_partner = F.coalesce(F.col("side") == partner, F.lit(False))
    if keep_partners:
        own = bucket_of(F.col(time_col), _bucket_size(window_s, bucket_s)[0])
        first_copy = ~F.col("__valid") | (F.col("bucket") == own)
        return flagged.where(~is_partner | first_copy).select(*cols, "converted")
    return flagged.where(~is_partner).select(*cols, "converted")


def _flag_views(inputs: DataFrame, window_s: float, bucket_s: float | None, keys: Sequence[str],
                time_col: str) -> DataFrame:
    views = inputs.where(F.col("side").isin("view", "order"))
    flagged = flag_pairs(views, "view", window_s, bucket_s, keys, time_col)
    cols = [c for c in inputs.columns if c != "side"]
    return flagged.where(F.col("side") == "view").select(*cols, F.col("converted").alias("__matched"))


def matched_views(inputs: DataFrame, window_s: float = DEFAULT_WINDOW_S, bucket_s: float | None = None,
                  keys: Sequence[str] = KEYS, time_col: str = "event_time") -> DataFrame:
    """View rows in at least one pair, once each."""
    return _flag_views(inputs, window_s, bucket_s, keys, time_col).where("__matched").drop("__matched")


def unmatched_views(inputs: DataFrame, window_s: float = DEFAULT_WINDOW_S, bucket_s: float | None = None,
                    keys: Sequence[str] = KEYS, time_col: str = "event_time") -> DataFrame:
    """View rows in no pair, repeats kept; views with a null key or time included."""
    return _flag_views(inputs, window_s, bucket_s, keys, time_col).where(~F.col("__matched")).drop("__matched")


def flagged_views(inputs: DataFrame, window_s: float = DEFAULT_WINDOW_S, bucket_s: float | None = None,
                  keys: Sequence[str] = KEYS, time_col: str = "event_time") -> DataFrame:
    """Every view row with ``converted``: whether it is in at least one pair."""
    return _flag_views(inputs, window_s, bucket_s, keys, time_col).withColumnRenamed("__matched", "converted")


def conversions(envelope: DataFrame, window_s: float = DEFAULT_WINDOW_S, bucket_s: float | None = None) -> DataFrame:
    """Order ``customer_id``, ``product_id`` and ``event_time``, one row per pair."""
    p = pairs(join_inputs(envelope), window_s, bucket_s)
    return p.select("customer_id", "product_id", F.col("o_event_time").alias("event_time"))


def stream_conversions(envelope: DataFrame, window_s: float = DEFAULT_WINDOW_S, watermark: str = "5 seconds",
                       bucket_s: float | None = None) -> DataFrame:
    """The conversion join on a stream, with an event-time watermark on both inputs.

    Views and orders are two branches of the one source; each carries the
    watermark, so a row behind it is dropped and buffered rows expire once no
    future row of the other side can pair with them.
    """
    size, span = _bucket_size(window_s, bucket_s)
    base = envelope.where(F.col("event_time").isNotNull() & F.col("customer_id").isNotNull()
                          & F.col("product_id").isNotNull())
    views = (base.where(F.col("event_type") == VIEW)
             .select(F.col("customer_id").alias("v_customer_id"), F.col("product_id").alias("v_product_id"),
                     F.col("event_time").alias("v_event_time"))
             .withColumn("v_bucket", bucket_of(F.col("v_event_time"), size))
             .withWatermark("v_event_time", watermark))
    ob = bucket_of(F.col("o_event_time"), size)
    orders = (base.where(F.col("event_type") == ORDER)
              .select(F.col("customer_id").alias("o_customer_id"), F.col("product_id").alias("o_product_id"),
                      F.col("event_time").alias("o_event_time"))
              .withColumn("o_bucket", F.explode(F.sequence(ob - F.lit(span), ob)))
              .withWatermark("o_event_time", watermark))
    cond = ((F.col("v_customer_id") == F.col("o_customer_id")) & (F.col("v_product_id") == F.col("o_product_id"))
            & (F.col("v_bucket") == F.col("o_bucket"))
            & (F.col("o_event_time") >= F.col("v_event_time"))
            & (F.col("o_event_time") <= F.col("v_event_time") + interval_of(window_s)))
    return views.join(orders, cond, "inner").select(
        F.col("o_customer_id").alias("customer_id"), F.col("o_product_id").alias("product_id"),
        F.col("o_event_time").alias("event_time"))


def encode_conversions(conv: DataFrame) -> DataFrame:
    """Key ``{"customer_id":C}``; value ``{"customer_id":C,"product_id":P,"event_time":T}``."""
    return conv.select(
        json_object("customer_id").alias("key"),
        json_object("customer_id", "product_id", "event_time").alias("value"),
    )

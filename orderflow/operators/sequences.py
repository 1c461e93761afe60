"""Ordered look-backs within a key: the previous row, the latest marked row.

A window partitioned by the key alone puts all rows of one key into one task,
and one customer may hold a large share of all records. These helpers split
each key's timeline into time buckets instead:

1. Inside a bucket, a window over (key, bucket) ordered by time answers the
   question from the rows of that bucket.
2. For the first rows of a bucket the answer lies in an earlier bucket. A
   summary of one row per (key, bucket) carries each bucket's last row or last
   marker; a running window over the summaries (one row per bucket, not per
   event) hands the latest earlier one to each bucket.
3. The summaries join back on (key, bucket).

The result equals a window over the whole key, with every task bounded by one
bucket of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_BUCKET_S = 3600.0


def _bucketed(rows: DataFrame, time_col: str, bucket_s: float) -> DataFrame:
    bucket_us = int(round(bucket_s * 1_000_000))
    return rows.withColumn("__b", F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_us)).cast("long"))


def _prior_buckets(summary: DataFrame, keys: Sequence[str], col: str, out: str) -> DataFrame:
    earlier = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    return summary.withColumn(out, F.last(F.col(col), ignorenulls=True).over(earlier)).drop(col)


def latest_marker(rows: DataFrame, keys: Sequence[str], time_col: str, marker: Column,
                  tie: Sequence[str] = (), bucket_s: float = DEFAULT_BUCKET_S, out: str = "latest") -> DataFrame:
    """Add ``out``: the ``marker`` value of the latest row, at or before each row, where it is non-null.

    Rows are ordered by ``time_col`` then ``tie`` within ``keys``; the row
    itself counts. Rows with a null time get null.
    """
    order = [F.col(time_col)] + [F.col(c) for c in tie]
    base = _bucketed(rows.withColumn("__m", marker), time_col, bucket_s)
    within = Window.partitionBy(*keys, "__b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    r = base.withColumn("__in", F.last(F.col("__m"), ignorenulls=True).over(within))
    # The summary is taken from the rows before the window, so both branches
    # share one shuffle on (key, bucket) and the window runs once.
    last_in_bucket = F.max(F.when(F.col("__m").isNotNull(), F.struct(*order, F.col("__m").alias("__v"))))
    summary = base.groupBy(*keys, "__b").agg(last_in_bucket.alias("__s")).withColumn("__s", F.col("__s.__v"))
    summary = _prior_buckets(summary, keys, "__s", "__prior")
    joined = r.join(summary, [*keys, "__b"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__in"), F.col("__prior"))).drop("__m", "__in", "__prior", "__b")


def previous_value(rows: DataFrame, keys: Sequence[str], time_col: str, value: str,
                   tie: Sequence[str] = (), bucket_s: float = DEFAULT_BUCKET_S, out: str = "previous") -> DataFrame:
    """Add ``out``: ``value`` of the previous row in (time, tie) order within ``keys``.

    The first row of a key gets null. Rows with a null time should be removed
    by the caller.
    """
    order = [F.col(time_col)] + [F.col(c) for c in tie]
    base = _bucketed(rows, time_col, bucket_s)
    within = Window.partitionBy(*keys, "__b").orderBy(*order)
    r = base.withColumn("__lag", F.lag(F.struct(F.col(value).alias("__v"))).over(within))
    last_row = F.max(F.struct(*order, F.col(value).alias("__v")))
    summary = (base.groupBy(*keys, "__b").agg(last_row.alias("__s"))
               .withColumn("__s", F.struct(F.col("__s.__v").alias("__v"))))
    summary = _prior_buckets(summary, keys, "__s", "__prior")
    joined = r.join(summary, [*keys, "__b"], "left")
    prev = F.when(F.col("__lag").isNotNull(), F.col("__lag.__v")).otherwise(F.col("__prior.__v"))
    return joined.withColumn(out, prev).drop("__lag", "__prior", "__b")

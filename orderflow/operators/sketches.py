"""Approximate aggregates with stated error bounds.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles the
Greenwald-Khanna sketch behind ``percentile_approx``. Both are mergeable, so
every task builds a partial sketch of its rows and only sketches cross the
shuffle, whatever the number of rows per key.

Heavy hitters use the Misra-Gries summary: each task keeps at most ``k``
counters over its rows and the per-task summaries are summed by key; the error
of every estimate is bounded by the total decrement, which the tasks report.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.envelope import parse_envelope
from orderflow.operators.events import distinct_events
from orderflow.schemas import AMOUNT_TYPE, ORDER, VIEW


def approx_distinct_viewers(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    views = parse_envelope(records.select("value")).where((F.col("event_type") == VIEW)
                                                            & F.col("product_id").isNotNull())
    return views.groupBy("product_id").agg(F.approx_count_distinct("customer_id", rsd).alias("approx_viewers"))


def approx_order_amount_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    orders = distinct_events(records, ["event_type", "store_id", "amount"])
    orders = orders.where((F.col("event_type") == ORDER) & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = orders.groupBy("store_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return out.select("store_id", "orders", *[F.col("q")[i].cast(AMOUNT_TYPE).alias(n)
                                              for i, n in enumerate(("p50", "p90", "p99"))])


def _misra_gries(k: int):
    """Per task: at most ``k`` counters, the task's row count and its total decrement."""
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, int] = {}
        rows = 0
        decrement = 0
        for batch in batches:
            rows += len(batch)
            for key, n in batch["item"].value_counts(sort=False).items():
                counters[key] = counters.get(key, 0) + int(n)
                if len(counters) > k:
                    # Subtract the (k+1)-th largest count from every counter;
                    # no item's count is reduced by more than the sum of cuts.
                    cut = sorted(counters.values(), reverse=True)[k]
                    decrement += cut
                    counters = {c: v - cut for c, v in counters.items() if v > cut}
        items = list(counters) + [None]
        weights = list(counters.values()) + [0]
        yield pd.DataFrame({"item": items, "weight": weights,
                            "rows": [0] * len(counters) + [rows], "decrement": [0] * len(counters) + [decrement]})
    return summarize


def heavy_hitters(items: DataFrame, share: float = 0.01, error: float = 0.005) -> DataFrame:
    """Items holding at least ``share`` of all rows of ``items`` (non-null column ``item``), in one pass.

    Each task runs a Misra-Gries summary with ``k = ceil(1/error)`` counters,
    so its memory is bounded by ``k`` whatever the data. Summing the summaries
    undercounts an item by at most ``D``, the sum of all tasks' decrements, and
    ``D <= N/(k+1) <= error * N``. Reporting ``estimate + D`` therefore gives a
    count between the true count and the true count plus ``error * N``; an item
    is reported when that reaches ``share * N``, so every item with at least
    ``share`` of the rows is found and none below ``share - error``.
    """
    k = int(math.ceil(1.0 / error))
    summaries = items.mapInPandas(_misra_gries(k), "item string, weight long, rows long, decrement long")
    merged = summaries.groupBy("item").agg(F.sum("weight").alias("weight"), F.sum("rows").alias("rows"),
                                           F.sum("decrement").alias("decrement"))
    # One row of totals: its size is fixed, so broadcasting it is safe.
    totals = (merged.where(F.col("item").isNull())
              .agg(F.sum("rows").alias("total"), F.sum("decrement").alias("bound")).withColumn("__k", F.lit(0)))
    counted = (merged.where(F.col("item").isNotNull()).withColumn("__k", F.lit(0))
               .join(F.broadcast(totals), "__k")
               .withColumn("count", F.col("weight") + F.col("bound")))
    return counted.where(F.col("count") >= F.lit(share) * F.col("total")).select("item", "count", "total")


def approx_heavy_hitters(records: DataFrame, share: float = 0.01) -> DataFrame:
    views = parse_envelope(records.select("value")).where((F.col("event_type") == VIEW)
                                                            & F.col("product_id").isNotNull())
    hitters = heavy_hitters(views.select(F.col("product_id").alias("item")), share)
    return hitters.select(F.col("item").alias("product_id"), F.col("count").alias("approx_views"))

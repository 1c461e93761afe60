"""Reports over the progress log of streaming queries.

The log holds one row per poll of a query's latest progress. Polls repeat a
batch, runs restart (a new ``run_id``) and a query with a new checkpoint gets a
new ``query_id``. The ``duration_ms`` map is not orderable, so it is reduced
to the needed figure before rows are compared or de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SCALAR_COLUMNS = ("query_name", "query_id", "run_id", "batch_id", "polled_at", "batch_timestamp",
                  "num_input_rows", "input_rows_per_second", "processed_rows_per_second", "watermark",
                  "rows_dropped_by_watermark", "state_rows")


def _polls(log: DataFrame) -> DataFrame:
    """Distinct polls, with the trigger duration pulled out of the map."""
    return log.select(*SCALAR_COLUMNS, F.col("duration_ms").getItem("triggerExecution").alias("trigger_ms")).distinct()


def latest_progress(log: DataFrame) -> DataFrame:
    """Each query's latest poll, and whether any batch has finished in that run."""
    latest = F.max(F.struct("polled_at", "query_id", "run_id", "batch_id", "num_input_rows",
                            "input_rows_per_second", "processed_rows_per_second", "trigger_ms"))
    out = _polls(log).groupBy("query_name").agg(latest.alias("p"))
    return out.select("query_name", "p.query_id", "p.run_id", "p.batch_id", "p.num_input_rows",
                      "p.input_rows_per_second", "p.processed_rows_per_second", "p.trigger_ms",
                      F.col("p.batch_id").isNotNull().alias("has_progress"))


def restart_report(log: DataFrame) -> DataFrame:
    """Per run: batch range and how it started (first, idle, fresh, replayed, resumed, gap)."""
    runs = _polls(log).groupBy("query_name", "run_id").agg(
        F.min(F.struct("polled_at", "query_id")).getField("query_id").alias("query_id"),
        F.min("polled_at").alias("first_poll_at"), F.max("polled_at").alias("last_poll_at"),
        F.min("batch_id").alias("first_batch_id"), F.max("batch_id").alias("last_batch_id"))
    # One query's runs: a small partition per query name.
    order = Window.partitionBy("query_name").orderBy("first_poll_at", "run_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    with_batch = F.when(F.col("last_batch_id").isNotNull(), F.struct("query_id", "last_batch_id"))
    runs = (runs.withColumn("__n", F.row_number().over(order))
            .withColumn("__prev", F.last(with_batch, ignorenulls=True).over(earlier)))
    kind = (F.when(F.col("__n") == 1, "first")
            .when(F.col("first_batch_id").isNull(), "idle")
            .when(F.col("__prev").isNull(), "first")
            .when(F.col("query_id") != F.col("__prev.query_id"), "fresh")
            .when(F.col("first_batch_id") == F.col("__prev.last_batch_id"), "replayed")
            .when(F.col("first_batch_id") == F.col("__prev.last_batch_id") + 1, "resumed")
            .otherwise("gap"))
    return runs.select("query_name", "run_id", "query_id", "first_poll_at", "last_poll_at",
                       "first_batch_id", "last_batch_id", kind.alias("start_kind"))


def stall_report(log: DataFrame, threshold_s: float = 30.0) -> DataFrame:
    """Stretches of consecutive polls of one run reporting the same batch for over ``threshold_s``."""
    polls = _polls(log).select("query_name", "run_id", "batch_id", "polled_at")
    run = Window.partitionBy("query_name", "run_id").orderBy("polled_at", "batch_id")
    same = Window.partitionBy("query_name", "run_id", "batch_id").orderBy("polled_at")
    islands = polls.withColumn("__g", F.row_number().over(run) - F.row_number().over(same))
    stretches = (islands.where(F.col("batch_id").isNotNull())
                 .groupBy("query_name", "run_id", "batch_id", "__g")
                 .agg(F.min("polled_at").alias("stalled_from"), F.max("polled_at").alias("stalled_to"),
                      F.count(F.lit(1)).alias("polls")))
    span = (F.unix_micros("stalled_to") - F.unix_micros("stalled_from")) / F.lit(1_000_000.0)
    return (stretches.where(span > F.lit(threshold_s))
            .select("query_name", "run_id", "batch_id", "stalled_from", "stalled_to", "polls"))


def throughput_daily(log: DataFrame) -> DataFrame:
    """Per query and day of the batch: batches, rows and the busiest batch."""
    latest = F.max(F.struct("polled_at", "query_name", "num_input_rows", "batch_timestamp"))
    batches = (_polls(log).where(F.col("batch_id").isNotNull())
               .groupBy("query_id", "batch_id").agg(latest.alias("b"))
               .select("b.query_name", F.coalesce("b.num_input_rows", F.lit(0)).alias("rows"),
                       F.to_date("b.batch_timestamp").alias("day")))
    return batches.groupBy("query_name", "day").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("rows").alias("rows"), F.max("rows").alias("max_batch_rows"))

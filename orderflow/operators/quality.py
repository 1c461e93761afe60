"""Data-quality reports over raw event records.

These reports count input rows, repeats included, unless they say they work on
distinct events. They are single aggregations over the parsed records, so each
is one scan, one parse and one (map-side combined) shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.json_fields import VARIANT_MAP, decode_fields, field_map, value_kind, value_text
from orderflow.operators.envelope import parse_envelope
from orderflow.operators.events import first_delivery, with_event_id
from orderflow.operators.routing import OUTCOMES, outcome
from orderflow.schemas import KNOWN_TYPES, POISON

MICROS = 1_000_000.0


def _lag_s():
    return (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(MICROS)


def dedup_events(records: DataFrame) -> DataFrame:
    """One row per event_id from its first delivery, with the number of copies."""
    decoded = decode_fields(records.select("timestamp", "partition", "offset", "value"),
                            ["event_id", "event_type", "customer_id", "event_time"])
    firsts = first_delivery(with_event_id(decoded).drop("value"), copies=True)
    return firsts.select("event_id", "event_type", "customer_id", "event_time", "partition", "offset", "copies")


def duplicate_event_report(records: DataFrame) -> DataFrame:
    """Events held by two or more records: copies, distinct positions, first and last append time."""
    decoded = decode_fields(records.select("timestamp", "partition", "offset", "value"), ["event_id"])
    grouped = with_event_id(decoded).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("partition", "offset").alias("distinct_positions"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    return grouped.where(F.col("copies") >= 2)


def late_event_report(records: DataFrame, delay_s: float = 5.0) -> DataFrame:
    """Records appended more than ``delay_s`` after their event time."""
    env = parse_envelope(records.select("partition", "offset", "timestamp", "value"))
    lag = _lag_s()
    return (env.where(F.col("event_time").isNotNull() & (lag > F.lit(delay_s)))
            .select("partition", "offset", "event_type", "event_time",
                    F.col("timestamp").alias("arrival"), lag.alias("lag_s")))


def quarantine_reason():
    """The first reason a parsed record cannot be processed, or null."""
    # Only an object has an event type, so the others alone are parsed again.
    untyped = F.when(field_map(value_text("value")).isNull(), "not_json_object").otherwise("missing_event_type")
    return (F.when(F.col("value").isNull(), "null_value")
            .when(F.col("event_type").isNull(), untyped)
            .when(~F.col("event_type").isin(*KNOWN_TYPES), "unknown_event_type")
            .when(F.col("event_time").isNull(), "bad_event_time"))


def with_quarantine_reason(records: DataFrame) -> DataFrame:
    """Records with a ``reason`` column; null for records that pass.

    A one-row generator re-emits the rows. It keeps Spark from moving filters on
    the reason, and with them the parsing for each of its conditions, below.
    """
    reasons = parse_envelope(records).select(*records.columns, quarantine_reason().alias("reason"))
    return reasons.select(F.inline(F.array(F.struct(*reasons.columns))))


def malformed_record_quarantine(records: DataFrame) -> DataFrame:
    """Records that cannot be processed, with the first reason that applies."""
    flagged = with_quarantine_reason(records)
    return (flagged.where(F.col("reason").isNotNull())
            .select("partition", "offset", "reason", value_text("value").alias("raw_value")))


def processable_records(records: DataFrame) -> DataFrame:
    """The records that :func:`malformed_record_quarantine` leaves, unchanged."""
    return with_quarantine_reason(records).where(F.col("reason").isNull()).select(*records.columns)


def unrouted_type_report(records: DataFrame) -> DataFrame:
    env = parse_envelope(records.select("value"))
    unrouted = env.where(F.col("event_type").isNull() | ~F.col("event_type").isin(*KNOWN_TYPES))
    return unrouted.groupBy("event_type").agg(F.count(F.lit(1)).alias("records"))


def topic_conservation_check(records: DataFrame) -> DataFrame:
    """Input rows per outcome; every outcome present, zero when none."""
    env = parse_envelope(records.select("value"))
    counts = env.groupBy(outcome().alias("outcome")).agg(F.count(F.lit(1)).alias("records"))
    spark = records.sparkSession
    names = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return (names.join(counts, "outcome", "left")
            .select("outcome", F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records")))


def schema_drift_report(records: DataFrame) -> DataFrame:
    """Per event type, top-level field name and value kind: the number of records.

    Each value is parsed once into a map of names to variant values, which keeps
    repeated names in document order; only the first entry of a name counts.
    The event type is read from the same map by the envelope rules.
    """
    fields = field_map(value_text("value"), VARIANT_MAP)
    objects = (records.select(fields.alias("__m")).where(F.col("__m").isNotNull())
               .select(F.try_variant_get(F.col("__m").getItem("event_type"), "$", "string").alias("event_type"),
                       F.map_keys("__m").alias("__names"), F.posexplode("__m").alias("__pos", "field", "__value")))
    firsts = objects.where(F.array_position("__names", F.col("field")) == F.col("__pos") + 1)
    return (firsts.select("event_type", "field", value_kind(F.col("__value")).alias("kind"))
            .groupBy("event_type", "field", "kind").agg(F.count(F.lit(1)).alias("records")))


def hot_key_report(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customer ids holding at least ``min_share`` of all input rows."""
    env = parse_envelope(records.select("value"))
    per_key = env.groupBy("customer_id").agg(F.count(F.lit(1)).alias("records"))
    # The grand total sums the per-key counts (null key included): one row,
    # joined back by a constant key, so its size is fixed.
    total = per_key.agg(F.sum("records").alias("total")).withColumn("__k", F.lit(0))
    joined = per_key.where(F.col("customer_id").isNotNull()).withColumn("__k", F.lit(0)).join(F.broadcast(total), "__k")
    return (joined.where(F.col("records") >= F.lit(min_share) * F.col("total"))
            .select("customer_id", "records", (F.col("records") / F.col("total")).alias("share")))


def partition_lag_report(records: DataFrame, delay_s: float = 5.0) -> DataFrame:
    env = parse_envelope(records.select("partition", "timestamp", "value"))
    lag = F.when(F.col("event_time").isNotNull(), _lag_s())
    return env.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.col("event_time")).alias("timed_records"),
        F.avg(lag).alias("avg_lag_s"), F.max(lag).alias("max_lag_s"),
        F.count(F.when(lag > F.lit(delay_s), 1)).alias("late_records"))


def dlq_daily_summary(records: DataFrame) -> DataFrame:
    env = parse_envelope(records.select("value"))
    poison = env.where(F.col("event_type") == POISON)
    return poison.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("dead_letters"), F.countDistinct("customer_id").alias("customers"))

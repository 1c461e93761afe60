"""Customer master data as versions with validity periods.

The customer system exports a row whenever it touches a customer, often without
any change. A version begins where an attribute changes, and holds until the next
one begins, so every moment since the first export has exactly one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.ids import normalize_id

ATTRIBUTES = ("full_name", "email", "city", "segment")


def customer_history(profiles: DataFrame) -> DataFrame:
    """``customer_id`` (normalised), its attributes, ``valid_from`` and ``valid_to`` (null for the current version).

    Of rows that differ at one ``updated_at``, the smallest by attributes counts.
    Repeated rows change nothing.
    """
    state = F.struct(*ATTRIBUTES)
    exported = (profiles.groupBy(normalize_id("customer_id").alias("customer_id"), F.col("updated_at").alias("valid_from"))
                .agg(F.min(state).alias("state")))
    in_order = Window.partitionBy("customer_id").orderBy("valid_from")
    before = F.lag("state").over(in_order)
    changed = exported.withColumn("starts", before.isNull() | ~before.eqNullSafe(F.col("state"))).where("starts")
    return changed.select("customer_id", "state.*", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))


def as_of(events: DataFrame, history: DataFrame, time_col: str = "event_time") -> DataFrame:
    """``events`` with the attributes that their customer had at ``time_col``; null before the first version.

    Events and versions of a customer are merged by time, and each event takes
    the latest version before it. A customer's timeline is cut into days, of
    which each gets the version that held when it began, so that the events of a
    busy customer are spread over tasks.
    """
    day = F.to_date(time_col)
    keyed = events.withColumns({"__id": normalize_id("customer_id"), "__day": day})
    days = keyed.select("__id", "__day").distinct()
    versions = history.select(F.col("customer_id").alias("__id"), *[F.col(a).alias(f"customer_{a}") for a in ATTRIBUTES], "valid_from", "valid_to")
    # A version is copied to the days with events that it reaches into.
    reaches = ((F.to_date("valid_from") <= F.col("__day")) & (F.col("valid_to").isNull() | (F.to_date("valid_to") >= F.col("__day"))))
    by_day = days.join(versions, "__id").where(reaches)
    held = (F.col("e.__id") == F.col("v.__id")) & (F.col("e.__day") == F.col("v.__day")) & (F.col(f"e.{time_col}") >= F.col("v.valid_from")) & (
        F.col("v.valid_to").isNull() | (F.col(f"e.{time_col}") < F.col("v.valid_to")))
    joined = keyed.alias("e").join(by_day.alias("v"), held, "left")
    return joined.select(*[F.col(f"e.{c}") for c in events.columns], *[F.col(f"v.customer_{a}").alias(f"customer_{a}") for a in ATTRIBUTES])

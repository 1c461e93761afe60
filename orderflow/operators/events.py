"""Distinct events: one row per ``event_id`` out of redelivered and repeated records.

A record is an event when its value is a JSON object with a non-null
``event_id`` that is a string. Copies share the ``event_id``; the copy delivered first (earliest
append timestamp, then lowest partition, then offset) stands for the event.

The choice is a window on ``event_id`` ordered by delivery: one hash shuffle on
the id and one sort, with no map-side sort (copies are rare, so combining them
before the shuffle would save little). Event ids are random UUIDs, so the
shuffle is evenly spread however skewed customers or products are. Callers
decode only the fields they need before this step, so the shuffle carries a few
short columns rather than the raw value bytes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderflow.functions.json_fields import VARIANT_MAP, decode_fields, field_map, value_kind, value_text

DELIVERY_ORDER = ("timestamp", "partition", "offset")
# Text that a JSON number, boolean, object or array also has.
MAYBE_NO_STRING = r"^(?:-?[0-9.]+(?:[eE][+-]?[0-9]+)?$|true$|false$|[\[{])"


def is_event() -> Column:
    """Whether ``value`` has a string as ``event_id``; only doubtful ids are looked up a second time."""
    kind = value_kind(field_map(value_text("value"), VARIANT_MAP)["event_id"])
    is_string = F.when(F.col("event_id").rlike(MAYBE_NO_STRING), kind == "string").otherwise(True)
    return F.coalesce(F.col("event_id").isNotNull() & is_string, F.lit(False))


def with_event_id(decoded: DataFrame) -> DataFrame:
    """Rows that are events."""
    return decoded.where(is_event())


def first_delivery(decoded: DataFrame, copies: bool = False) -> DataFrame:
    """Keep the first delivered copy of each non-null ``event_id``."""
    by_id = Window.partitionBy("event_id")
    ordered = by_id.orderBy(*DELIVERY_ORDER)
    ranked = decoded.where(F.col("event_id").isNotNull()).withColumn("__n", F.row_number().over(ordered))
    if copies:
        ranked = ranked.withColumn("copies", F.count(F.lit(1)).over(by_id))
    return ranked.where(F.col("__n") == 1).drop("__n")


def distinct_events(records: DataFrame, fields: Iterable[str], keep_position: bool = False) -> DataFrame:
    """Distinct events with the given payload fields decoded and typed.

    ``event_id`` is always included. With ``keep_position`` the delivery
    columns (timestamp, partition, offset) of the chosen copy are kept.
    """
    wanted = ["event_id"] + [f for f in fields if f != "event_id"]
    decoded = decode_fields(records.select(*DELIVERY_ORDER, "value"), wanted)
    events = first_delivery(with_event_id(decoded).drop("value"))
    if keep_position:
        return events
    return events.drop(*DELIVERY_ORDER)


def day_of(col: str = "event_time"):
    """UTC calendar date of a timestamp (the session runs in UTC)."""
    return F.to_date(F.col(col))

"""The envelope and payload decoding of event records.

Every function here maps rows one to one, keeps repeated rows and works on
both bounded DataFrames and streams.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.json_fields import decode_fields
from orderflow.schemas import ENVELOPE_FIELDS, PAYLOAD_FIELDS


def parse_envelope(records: DataFrame) -> DataFrame:
    """Add ``event_type``, ``customer_id``, ``product_id`` and ``event_time``.

    The seven record columns are kept unchanged. Fields follow the envelope
    rules of :mod:`orderflow.functions.json_fields`; an ``event_time`` that is
    not a timestamp is null, so such a row is still routed but never joins.
    """
    return decode_fields(records, ENVELOPE_FIELDS)


def with_fields(records: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Add the named payload fields, typed, in one parse of each value."""
    return decode_fields(records, fields)


def stamp_processing_time(envelope: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Add ``processing_time``: the micro-batch clock, or a fixed clock.

    ``current_timestamp()`` is evaluated once per query execution, so all rows
    of one micro-batch share one value.
    """
    stamp = F.lit(clock).cast("timestamp") if clock is not None else F.current_timestamp()
    return envelope.withColumn("processing_time", stamp)


def decode_payloads(records: DataFrame) -> DataFrame:
    """Every payload field of every event type, typed, with the record position."""
    decoded = decode_fields(records.select("partition", "offset", "value"), PAYLOAD_FIELDS)
    return decoded.select("partition", "offset", *PAYLOAD_FIELDS)

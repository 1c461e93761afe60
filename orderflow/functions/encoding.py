"""JSON encoding of output records.

Output records are compact JSON objects whose fields keep the order given.
Times are written in UTC as ``yyyy-MM-ddTHH:mm:ss.SSSZ``: always three
millisecond digits, truncated from microseconds. Null fields are left out.
Strings use standard JSON escaping (a tab becomes ``\\t``); other characters,
such as a no-break space, are written as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
JSON_OPTIONS = {"timestampFormat": MILLIS_UTC, "timeZone": "UTC", "ignoreNullFields": "true"}


def json_object(*cols: Column | str) -> Column:
    """Compact JSON text of the given columns, in order, nulls omitted."""
    return F.to_json(F.struct(*cols), JSON_OPTIONS)


def iso_millis(col: Column | str) -> Column:
    """A timestamp as UTC text with milliseconds, truncated (UTC session)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, MILLIS_UTC)


def json_string_literal(col: Column | str) -> Column:
    """The JSON text of a string value: quoted and escaped; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.regexp_extract(F.to_json(F.struct(c.alias("v"))), r'^\{"v":(.*)\}$', 1))

"""Mending records that no route took because of how their event was written.

Two slips are mended: an event type in other case or with outer white space, and
an event wrapped in an array of its own. All else stays in quarantine: poison
events, types that have no route, and values that aren't JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.ids import normalize_id
from orderflow.functions.json_fields import VARIANT_MAP, field_map, value_text
from orderflow.operators.routing import destination
from orderflow.schemas import RECORD_COLUMNS, ROUTES

IN_ARRAY = r"(?s)^\s*\[(.*)\]\s*$"


def corrected(body: Column, event_type: Column) -> Column:
    """JSON text of an object with another ``event_type``; the first of equal names counts."""
    fields = field_map(body, VARIANT_MAP)
    names = F.map_keys(fields)
    firsts = F.filter(F.map_entries(fields), lambda entry, i: F.array_position(names, entry["key"]) == i + 1)
    new_type = F.parse_json(F.concat(F.lit('"'), event_type, F.lit('"')))
    pairs = F.transform(firsts, lambda e: F.struct(e["key"].alias("key"), F.when(e["key"] == "event_type", new_type).otherwise(e["value"]).alias("value")))
    return F.to_json(F.map_from_entries(pairs))


def _unrouted(records: DataFrame) -> DataFrame:
    """Records that no route takes, with the object they hold (``body``) and the topic that this should have reached."""
    text = value_text("value")
    marked = records.withColumn("fields", field_map(text))
    marked = marked.where(~F.coalesce(F.col("fields")["event_type"].isin(*ROUTES), F.lit(False)))
    body = F.when(F.col("fields").isNotNull(), text).otherwise(F.nullif(F.regexp_extract(text, IN_ARRAY, 1), F.lit("")))
    inner = marked.withColumn("body", body).withColumn("fields", F.coalesce("fields", field_map(F.col("body"))))
    return inner.withColumn("event_type", normalize_id(F.col("fields")["event_type"])).withColumn("destination", destination())


def mended(records: DataFrame) -> DataFrame:
    """``destination``, ``key``, corrected JSON ``value``, ``event_id`` and source position of every record that can be mended."""
    rows = _unrouted(records).where(F.col("destination").isNotNull())
    return rows.select("destination", "key", corrected(F.col("body"), F.col("event_type")).alias("value"), F.col("fields")["event_id"].alias("event_id"),
                       F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))


def unmended(records: DataFrame) -> DataFrame:
    """Records that no route takes and that can't be mended, unchanged."""
    return _unrouted(records).where(F.col("destination").isNull()).select(*RECORD_COLUMNS)

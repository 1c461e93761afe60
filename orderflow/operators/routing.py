"""Routing events by type to their topics, and the dead-letter selection.

Matching is exact and case-sensitive: ``order_created`` or ``ORDER_CREATED ``
(trailing space) is not routed. Routed rows keep their record and envelope
columns and their key and value bytes unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.schemas import DLQ_TOPIC, POISON, ROUTES

OUTCOMES = ("views", "orders", "payments", "shipments", "dead_letters", "unrouted")


def route(envelope: DataFrame, event_type: str) -> DataFrame:
    """Rows whose ``event_type`` equals ``event_type`` exactly."""
    return envelope.where(F.col("event_type") == F.lit(event_type))


def destination(routes: Mapping[str, str] = ROUTES) -> Column:
    """The destination topic of a row, or null when no route accepts it."""
    expr = None
    for event_type, topic in routes.items():
        cond = F.col("event_type") == F.lit(event_type)
        expr = F.when(cond, F.lit(topic)) if expr is None else expr.when(cond, F.lit(topic))
    return expr


def routed(envelope: DataFrame, routes: Mapping[str, str] = ROUTES) -> DataFrame:
    """All routed rows in one pass, with their ``destination`` topic.

    One scan serves every route; a job that writes each topic from this
    DataFrame partitions its output by ``destination`` instead of scanning
    the source once per route.
    """
    return envelope.withColumn("destination", destination(routes)).where(F.col("destination").isNotNull())


def select_poison(envelope: DataFrame, dlq_topic: str = DLQ_TOPIC) -> DataFrame:
    """Poison marker rows, with ``topic`` replaced by the dead-letter topic."""
    cols = [F.lit(dlq_topic).alias("topic") if c == "topic" else F.col(c) for c in envelope.columns]
    return route(envelope, POISON).select(*cols)


def outcome(routes: Mapping[str, str] = ROUTES) -> Column:
    """The single outcome of each row: a route, ``dead_letters`` or ``unrouted``."""
    expr = F.when(F.col("event_type") == F.lit(POISON), F.lit("dead_letters"))
    for event_type, topic in routes.items():
        expr = expr.when(F.col("event_type") == F.lit(event_type), F.lit(topic))
    return expr.otherwise(F.lit("unrouted"))

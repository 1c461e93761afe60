"""Builders of small record tables for tests."""

import json
from datetime import datetime, timedelta, timezone

from orderflow.schemas import RECORD_SCHEMA

ORIGIN = datetime(2026, 9, 1, 10, 0, 0, tzinfo=timezone.utc)


def iso(seconds: float) -> str:
    return (ORIGIN + timedelta(seconds=seconds)).isoformat()


def event(event_type, seconds, customer="CUST-1", product="PROD-1", event_id=None, **extra):
    body = {"event_id": event_id or f"e-{event_type}-{customer}-{product}-{seconds}", "event_type": event_type,
            "event_time": iso(seconds), "customer_id": customer, "product_id": product}
    body.update(extra)
    return json.dumps(body)


def records(spark, values, partition=0, start_offset=0, arrival=None):
    """Records of one partition holding the given JSON texts (str), raw bytes or None."""
    rows = []
    for i, v in enumerate(values):
        raw = v.encode("utf-8") if isinstance(v, str) else v
        ts = arrival[i] if arrival else ORIGIN + timedelta(seconds=i)
        rows.append((b'"k"', raw, "events", partition, start_offset + i, ts, 0))
    return spark.createDataFrame(rows, RECORD_SCHEMA)

"""Every report and stream over one small topic, against rows worked out by hand. All payloads are made up for the test."""

from datetime import timedelta, timezone, datetime

import pytest
from pyspark.sql import functions as F

from helpers import ORIGIN, event, records
from orderflow.plans import (
                             stream_queries, topic_queries)
from orderflow.schemas import ORDER, PAYMENT, POISON, SHIPMENT, VIEW
from orderflow.session import new_work_dir
from orderflow.sources.topics import read_topic_stream

FIRST_ORDER = event(ORDER, 10, "A", "P1", "o1", order_id="O1", amount=20.5, store_id="S1")
VALUES = [
    event(VIEW, 0, "A", "P1", "v1", device="web"),
    event(VIEW, 2, "A", "P2", "v2", device="app"),
    FIRST_ORDER,
    event(PAYMENT, 20, "A", "P1", "p1", order_id="O1", amount=20.5, payment_method="CARD", status="SUCCESS"),
    FIRST_ORDER,  # delivered again
    event(SHIPMENT, 50, "A", "P1", "s1", order_id="O1", carrier="DHL", warehouse_id="W1"),
    event(ORDER, 30, "b ", "P9", "o2", order_id="O2", amount=5, store_id="S9"),  # customer, product and store are unknown
    event(PAYMENT, 40, "b ", "P9", "p2", order_id="O2", amount=5, payment_method="CASH", status="SUCCESS"),
    event(POISON, 0, "dummy", None, "x1"),
    '{"event_type": "product_viewed"}',
    None,
    event(ORDER, 0, None, None, "o3", order_id="O3", event_time=None),
]


def told(df):
    """Rows as sorted texts."""
    return sorted(" | ".join(map(str, row)) for row in df.select([F.col(f"`{c}`").cast("string") for c in df.columns]).collect())


@pytest.fixture(scope="module")
def folder(spark):
    path, day = new_work_dir(spark, "small_tables"), timedelta(days=1)
    records(spark, VALUES).coalesce(1).write.parquet(f"{path}/event_records.parquet")
    profiles = [("a", "silver", ORIGIN - day, ORIGIN - day), (" A", "gold", ORIGIN - day, ORIGIN), ("z", "gold", ORIGIN, ORIGIN)]
    (spark.createDataFrame(profiles, "customer_id string, segment string, signup_time timestamp, updated_at timestamp")
     .withColumns({c: F.lit(c) for c in ("full_name", "email", "city")}).write.parquet(f"{path}/customer_profiles.parquet"))
    spark.createDataFrame([("P1", "toys", 21), ("P2", "books", 8)], "product_id string, category string, list_price int").write.parquet(
        f"{path}/product_catalog.parquet")
    spark.createDataFrame([("S1", "North"), ("W1", "North")], "site_id string, region_name string").write.parquet(f"{path}/sites.parquet")
    return path


SUMMARY = ["A | 1 | 20.50 | 2026-09-01 10:00:10 | 2026-09-01 10:00:10 | 1", "b  | 1 | 5.00 | 2026-09-01 10:00:30 | 2026-09-01 10:00:30 | 1"]


def test_streams_write_records_unchanged(spark, folder):
    table = spark.read.parquet(f"{folder}/event_records.parquet")
    assert told(stream_queries.topic_stream_scan(spark, folder)) == told(table)
    assert told(stream_queries.topic_stream_sink(spark, folder)) == told(table.select("key", "value"))
    assert sorted(r.offset for r in stream_queries.triggered_run(spark, folder).collect()) == [2, 4, 6, 11]
    assert stream_queries.console_sink(spark, folder).agg(F.sum("num_input_rows")).first()[0] == len(VALUES)


def test_every_order_of_the_stream_is_enriched(spark, folder):
    rows = stream_queries.enrich_stream_static(spark, folder).select("order_id", "segment", "city", "category", "list_price", "region_name")
    assert told(rows) == ["O1 | gold | city | toys | 21 | North"] * 2 + ["O2 | None | None | None | None | None", "O3 | None | None | None | None | None"]


def test_dead_letters_carry_the_clock(spark, folder):
    clock = datetime(2026, 9, 1, 11, tzinfo=timezone.utc)
    (letter,) = topic_queries.encode_dead_letters(spark, folder, clock).collect()
    assert letter.key == "dummy"
    assert letter.value == ('{"event_type":"POISON_RECORD_CREATED","event_time":"2026-09-01T10:00:00.000Z","customer_id":"dummy",'
                            '"processing_time":"2026-09-01T11:00:00.000Z","topic":"events-dlq","partition":0,"offset":8}')
    stamped = topic_queries.stamp_processing_time(spark, folder)
    assert stamped.count() == len(VALUES) and stamped.select("processing_time").distinct().count() == 1

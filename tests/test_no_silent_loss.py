"""Appends, merges and loops that once could lose rows without an error."""

from helpers import event, records
from pyspark.sql import functions as F

from orderflow.operators.commerce import revenue_by_store_day
from orderflow.operators.envelope import decode_payloads, parse_envelope
from orderflow.operators.graph import connected_components
from orderflow.session import new_work_dir
from orderflow.sources.sinks import append_topic_batch
from orderflow.sources.topics import read_topic_stream
from orderflow.streaming import jobs
from orderflow.streaming.runner import await_all


def test_two_checkpoints_may_write_to_one_folder(spark):
    letters = new_work_dir(spark, "letters")
    for name in ("first", "second"):  # poison markers made up for the test
        work = new_work_dir(spark, name)
        records(spark, [event("POISON_RECORD_CREATED", 0, customer=name)]).write.parquet(f"{work}/topic")
        await_all([jobs.start_dead_letters(read_topic_stream(spark, f"{work}/topic"), letters, f"{work}/checkpoint")])
    assert sorted(r.key for r in spark.read.parquet(letters).collect()) == ["first", "second"]


def test_plain_and_numbered_appends_are_read_together(spark):
    rows, folder = records(spark, ["{}", None]), new_work_dir(spark, "appends")
    append_topic_batch(rows, folder)
    append_topic_batch(rows, folder, batch_id=0)
    append_topic_batch(rows, folder)
    assert spark.read.parquet(folder).count() == 6


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(14).select(F.explode(F.array(F.struct(F.col("id").alias("node"), F.col("id").alias("hub")),
                                                     F.struct((F.col("id") + 1).alias("node"), F.col("id").alias("hub")))).alias("link"))
    assert {r.label for r in connected_components(chain.select("link.*")).collect()} == {0}


def test_only_whole_json_objects_are_read(spark):
    good = event("PRODUCT_VIEWED", 0)
    # Deliberately malformed texts made up for the test.
    bad = [good + " more", good + good, good.replace('"', "'"), good[:-1] + ', "n": NaN}', f"[{good}]", good[:-1], "", "12", None,
           good + "] junk", f"{good}],[{good}", f"{good},{good}", good + "]",
           good.replace("CUST", "C\udcff").encode("utf-8", "surrogateescape")]
    assert [r.customer_id for r in parse_envelope(records(spark, [good, *bad])).orderBy("offset").collect()] == ["CUST-1"] + [None] * len(bad)


def test_only_full_times_are_times(spark):
    values = ['{"event_time": "%s"}' % t for t in ("12:30:00", "2026", "2026-09-01", "soon", "2026-09-01T10:00:00 Europe/Paris",
                                                        "2026-09-01T10:00:00Z", "2026-09-01T10:00:00.5+00:00")]
    times = [r.event_time for r in parse_envelope(records(spark, values)).orderBy("offset").collect()]
    assert [t is not None for t in times] == [False] * 5 + [True, True]


def test_amounts_are_read_over_their_whole_range(spark):
    amounts = {"12345678.10": "12345678.10", "9999999999.99": "9999999999.99", "-9999999999.99": "-9999999999.99", "1e2": "100.00",
               "10000000000.00": None, '"12345678.10"': "12345678.10", '"1e2"': None, '"1E9"': None, "12000000": "12000000.00", "true": None}
    values = [f'{{"amount": {a}}}' for a in amounts]
    got = [r.amount for r in decode_payloads(records(spark, values)).orderBy("offset").collect()]
    assert [None if a is None else str(a) for a in got] == list(amounts.values())


def test_revenue_counts_large_orders(spark):
    orders = [event("ORDER_CREATED", i, store_id="STORE-01", amount=a) for i, a in enumerate((12000000.5, 20.5))]
    row = revenue_by_store_day(records(spark, orders)).first()
    assert (row.orders, str(row.revenue)) == (2, "12000021.00")

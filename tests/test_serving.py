"""Tables that streams keep: the same whatever the order of arrival, the cut into micro-batches, replays and restarts."""

import json
from datetime import timedelta

import pytest
from helpers import ORIGIN, event, records
from pyspark.sql import functions as F
from orderflow.operators.history import as_of, customer_history
from orderflow.operators.mending import mended
from orderflow.plans.stream_queries import rate_limited_scan_run
from orderflow.schemas import ORDER, PAYMENT, POISON, SHIPMENT, VIEW
from orderflow.session import new_work_dir
from orderflow.sources.topics import read_topic_stream
from orderflow.streaming import  router
from orderflow.streaming.archive import archivable, first_copies, read_archive, start_archive
from orderflow.streaming.repair import repair_quarantine
from orderflow.streaming.runner import await_all

PROFILES = ("customer_id string, updated_at timestamp, full_name string, email string, city string, segment string, signup_time timestamp")
# Events made up for the test, each with the second in which it was delivered.
DELIVERED = [
    (30, event(ORDER, 0, " cust-1", "P", "o1", order_id="A", store_id="S", amount=10)), (31, event(PAYMENT, 5, event_id="p1", order_id="A", status="FAILED")),
    (32, event(PAYMENT, 9, event_id="p2", order_id="A", status="SUCCESS")), (33, event(SHIPMENT, 60, event_id="s1", order_id="A")),
    (34, event(SHIPMENT, 61, event_id="s2", order_id="without order")), (35, event(ORDER, 1, "C2", None, "o2", order_id="B", amount=1)),
    (36, event(ORDER, 1, "C3", None, "moved", order_id="late", amount=2)), (29, event(ORDER, 1, "C3", None, "moved", order_id="early", amount=2)),
    (40, event(ORDER, 0, " cust-1", "P", "o1", order_id="A", store_id="S", amount=10)), (41, "no event"), (42, '{"event_id": 7}')]


def topic_in(spark, batches):
    """A topic with one file for each list of (second, value), in this order."""
    topic = new_work_dir(spark, "topic")
    for i, batch in enumerate(batches):
        rows = records(spark, [v for _, v in batch], arrival=[ORIGIN + timedelta(seconds=s) for s, _ in batch])
        rows.withColumn("offset", F.unix_seconds("timestamp")).coalesce(1).write.parquet(f"{topic}/{i}")
    return f"{topic}/*"


def profile_table(spark, *rows):
    return spark.createDataFrame([(i, ORIGIN + timedelta(days=d), n, None, c, s, ORIGIN) for i, d, n, c, s in rows], PROFILES)


@pytest.mark.parametrize("order", [1, -1])
def test_events_are_archived_once_on_their_own_day(spark, order):
    undated = json.dumps({"event_id": "undated", "event_type": "OTHER"})
    delivered = [*DELIVERED, (10, undated), (90_000, undated), (90_001, event(VIEW, -90_000, event_id="late view"))]
    topic, work = topic_in(spark, [delivered[i:i + 5] for i in range(0, 14, 5)][::order]), new_work_dir(spark, "archive")
    for run in ("first", "first", "new checkpoint"):
        await_all(start_archive(read_topic_stream(spark, topic, 1), f"{work}/archive", f"{work}/{run}"))
        rows = {r.event_id: r for r in read_archive(spark, f"{work}/archive").collect()}
        assert read_archive(spark, f"{work}/archive").count() == len(rows) == 9
        assert json.loads(rows["moved"].body)["order_id"] == "early" and rows["undated"].delivered == rows["undated"].offset * 10**6
        assert (str(rows["undated"].event_day), str(rows["late view"].event_day)) == ("2026-09-01", "2026-08-31")


def test_archived_bodies_are_shuffled_once(spark):
    rows = first_copies(archivable(records(spark, [v for _, v in DELIVERED])))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and {r.event_id for r in rows.collect()} == {"o1", "p1", "p2", "s1", "s2", "o2", "moved"}


def test_a_stop_between_two_destinations_loses_and_repeats_nothing(spark, monkeypatch):
    values = [event(t, i) for i, t in enumerate((VIEW, ORDER, PAYMENT, SHIPMENT, POISON, VIEW, "OTHER"))]
    topic, work, write, parses = topic_in(spark, [list(enumerate(values))]), new_work_dir(spark, "router"), router.append_topic_batch, []

    def failing(rows, destination, *args):
        if destination.endswith("payments") and not parses:
            parses.append(rows._jdf.queryExecution().executedPlan().toString())
            raise OSError("made up for the test")
        return write(rows, destination, *args)

    monkeypatch.setattr(router, "append_topic_batch", failing)
    for _ in range(2):
        q = router.start_router(read_topic_stream(spark, topic), f"{work}/out", f"{work}/checkpoint", trigger=None, dead_letters=True)
        if not parses:
            with pytest.raises(Exception, match="made up"):
                await_all([q])
        else:
            await_all([q])
    counts = {d: spark.read.parquet(f"{work}/out/{d}").count() for d in ("views", "orders", "payments", "shipments", "events-dlq")}
    assert counts == {"views": 2, "orders": 1, "payments": 1, "shipments": 1, "events-dlq": 1}
    assert "InMemoryTableScan" in parses[0]  # destinations read the parsed rows


@pytest.mark.parametrize("dead_letters", [False, True])
def test_routed_rows_are_kept_in_less_space_than_their_values(spark, monkeypatch, dead_letters):
    values, kept, write = [event(t, i) for i in range(2000) for t in (VIEW, ORDER)], [], router.append_topic_batch

    def noting(rows, *args):
        kept.append(sum(r.memSize() + r.diskSize() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo()))
        return write(rows, *args)

    monkeypatch.setattr(router, "append_topic_batch", noting)
    router.deliver(records(spark, values), 0, new_work_dir(spark, "kept"), "test", dead_letters=dead_letters)
    assert 0 < kept[-1] < sum(map(len, values)) / 2


def test_micro_batches_are_capped_in_records(spark):
    topic = topic_in(spark, [[(s, "{}") for s in range(23)], [(s, None) for s in range(23, 30)]])
    rows = rate_limited_scan_run(spark, topic, new_work_dir(spark, "limited"), 5).collect()
    assert sum(r.records for r in rows) == 30 and all(1 <= r.records <= 5 for r in rows)


def test_misspelt_and_wrapped_events_are_mended_once(spark):
    good = event(ORDER, 1, event_id="good")
    slips = [event("order_created ", 1, event_id="case", n=1.5), f" [{event(VIEW, 1, event_id='wrapped', x=None)}]\n", event(" Order_Created\t", 1, event_id="spaces"),
             '{"event_type":"product_viewed","event_id":"twice","event_type":"x","event_id":"second"}']
    kept = [event(POISON, 1), event("CART", 1), f"[{good},{good}]", f"[[{good}]]", f"[{good}] x", "[]", "", None]
    rows, work = records(spark, [good, *slips, *kept, slips[0]]), new_work_dir(spark, "mending")
    found = {r.event_id: r for r in mended(rows).collect()}
    assert {i: r.destination for i, r in found.items()} == {"case": "orders", "wrapped": "views", "spaces": "orders", "twice": "views"}
    assert json.loads(found["case"].value) == {**json.loads(slips[0]), "event_type": ORDER}
    assert json.loads(found["wrapped"].value)["x"] is None and json.loads(found["twice"].value) == {"event_type": VIEW, "event_id": "twice"}
    for _ in range(2):
        assert repair_quarantine(rows, f"{work}/topics", f"{work}/ledger", f"{work}/quarantine").count() == 5
        assert [spark.read.parquet(f"{work}/topics/{t}").count() for t in ("orders", "views")] == [3, 2]
        assert spark.read.parquet(f"{work}/quarantine").count() == len(kept)


def test_versions_leave_no_gaps_and_orders_find_theirs(spark):
    rows = profile_table(spark, (" c1", 0, "Ann", "Rome", "A"), ("C1", 1, "Ann", "Rome", "A"), ("C1", 2, "Ann", None, "A"), ("C1", 2, "Ann", "Oslo", "A"),
                         ("C1", 3, "Ann", "Rome", "A"), ("C2", 1, None, None, None))
    history = customer_history(rows.union(rows))
    versions = [(r.city, r.valid_from, r.valid_to) for r in history.where("customer_id = 'C1'").orderBy("valid_from").collect()]
    day = [ORIGIN.replace(tzinfo=None) + timedelta(days=d) for d in range(4)]
    assert versions == [("Rome", day[0], day[2]), (None, day[2], day[3]), ("Rome", day[3], None)]
    orders = spark.createDataFrame([("c1", ORIGIN + timedelta(days=d), i) for i, d in enumerate((-1, 0, 1.9, 2, 2.5, 9))], "customer_id string, event_time timestamp, city int")
    found = as_of(orders, history).orderBy("event_time").collect()
    assert [(r.city, r.customer_full_name, r.customer_city) for r in found] == [
        (0, None, None), (1, "Ann", "Rome"), (2, "Ann", "Rome"), (3, "Ann", None), (4, "Ann", None), (5, "Ann", "Rome")]

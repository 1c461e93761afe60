"""Which records are events, how they are published, and what goes to quarantine. All payloads are made up for the test."""

from helpers import event, records

from orderflow.operators import quality
from orderflow.plans.topic_queries import publishable_events
from orderflow.schemas import ORDER
from orderflow.session import new_work_dir
from orderflow.sources.topics import read_topic_stream
from orderflow.streaming import jobs

NESTED = '{"event_id": "a", "event_type": "X", "by": {"customer_id": "no", "n": 1, "n": 2}, "customer_id": "C"}'
VALUES = [NESTED, NESTED, '{"event_id": 12, "customer_id": 7}', '{"event_id": "12", "customer_id": 7}', '{"event_id": "12", "customer_id": 8}',
          '{"event_id": {"x": 1}}', '{"event_id": "[b", "customer_id": null}', '{"event_id": null}', "[1]", None]


def test_only_string_ids_make_events(spark):
    rows = records(spark, VALUES)
    assert {(r.event_id, r.copies) for r in quality.dedup_events(rows).collect()} == {("a", 2), ("12", 2), ("[b", 1)}
    assert {(r.event_id, r.copies) for r in quality.duplicate_event_report(rows).collect()} == {("a", 2), ("12", 2)}


def test_events_are_keyed_by_their_own_customer(spark):
    assert {(r.event_id, r.key) for r in publishable_events(records(spark, VALUES)).collect()} == {("a", '"C"'), ("12", "7"), ("[b", None)}


def test_repeated_names_inside_a_field_keep_the_record_in_the_profile(spark):
    found = {(r.event_type, r.field, r.kind): r.records for r in quality.schema_drift_report(records(spark, [NESTED, "[1]", None])).collect()}
    assert found == {("X", "event_id", "string"): 1, ("X", "event_type", "string"): 1, ("X", "by", "object"): 1, ("X", "customer_id", "string"): 1}


def test_every_record_is_quarantined_or_passed_on(spark):
    rows = records(spark, [event(ORDER, 0), *VALUES])
    assert quality.processable_records(rows).collect() == [rows.orderBy("offset").first()]
    assert quality.malformed_record_quarantine(rows).count() == len(VALUES)


def test_a_route_runs_every_five_seconds_and_resumes_without_loss(spark):
    topic, work = new_work_dir(spark, "growing"), new_work_dir(spark, "orders")

    def deliver(number):
        records(spark, [event(ORDER, number, customer=str(number))], start_offset=number).coalesce(1).write.mode("append").parquet(topic)

    def start():
        return jobs.start_route(read_topic_stream(spark, topic), ORDER, f"{work}/out", f"{work}/checkpoint", trigger="5 seconds")

    deliver(0)
    route = start()
    route.processAllAvailable()
    deliver(1)
    route.processAllAvailable()
    seconds = [int(p["timestamp"][17:19]) for p in route.recentProgress if p["batchId"] == 1 and p["numInputRows"]]
    route.stop()
    assert seconds and seconds[0] % 5 == 0
    deliver(2)
    route = start()
    route.processAllAvailable()
    route.stop()
    assert sorted(r.source_offset for r in spark.read.parquet(f"{work}/out").collect()) == [0, 1, 2]


def test_no_filter_parses_records_for_the_quarantine(spark):
    rows = records(spark, VALUES)
    for part in (quality.malformed_record_quarantine(rows), quality.processable_records(rows)):
        plan = part._jdf.queryExecution().optimizedPlan().toString().splitlines()
        filters = [line for line in plan if "Filter " in line]
        assert filters and not any("from_json" in line for line in filters)

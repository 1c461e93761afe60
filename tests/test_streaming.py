import os
import time

from pyspark.sql import functions as F

from orderflow.operators import conversions as conv
from orderflow.operators.envelope import parse_envelope
from orderflow.plans import stream_queries
from orderflow.session import new_work_dir
from orderflow.sources.sinks import append_topic_batch, start_console_stream
from orderflow.sources.topics import read_topic_stream
from orderflow.streaming import jobs
from orderflow.streaming.runner import await_all

from helpers import event, records

VIEW, ORDER = "PRODUCT_VIEWED", "ORDER_CREATED"


def _topic_of_files(spark, batches):
    """A topic folder with one Parquet file per list of values, in order."""
    folder = new_work_dir(spark, "topic")
    offset = 0
    for i, values in enumerate(batches):
        records(spark, values, start_offset=offset).coalesce(1).write.parquet(f"{folder}/f{i:03d}")
        offset += len(values)
        # The file source orders files by modification time; keep them apart.
        time.sleep(1.1)
    return folder


def _stream_pairs(spark, folder, files_per_batch=1):
    work = new_work_dir(spark, "pairs")
    q = jobs.start_conversions(read_topic_stream(spark, f"{folder}/*", files_per_batch), f"{work}/out",
                               f"{work}/ck", encoded=False)
    await_all([q])
    return spark.read.parquet(f"{work}/out")


def test_late_rows_are_dropped_only_across_batches(spark):
    # Late-row filtering in a micro-batch uses the previous batch's watermark,
    # so the watermark set by the first file applies from the third one on.
    b1 = [event(VIEW, 0, customer="a"), event(ORDER, 0, customer="a"), event(VIEW, 3, customer="b"),
          event(VIEW, 200, customer="w1"), event(ORDER, 200, customer="w2")]
    b2 = [event(ORDER, 20, customer="b"), event(VIEW, 201, customer="w3")]
    b3 = [event(VIEW, 100, customer="late"), event(ORDER, 105, customer="late"),
          event(VIEW, 196, customer="ok"), event(ORDER, 197, customer="ok")]
    folder = _topic_of_files(spark, [b1, b2, b3])
    streamed = {r.customer_id for r in _stream_pairs(spark, folder).collect()}
    assert {"a", "ok"} <= streamed
    assert "late" not in streamed
    batch = {r.customer_id for r in conv.conversions(parse_envelope(records(spark, b1 + b2 + b3))).collect()}
    assert batch == {"a", "b", "late", "ok"}


def test_stream_equals_batch_in_one_micro_batch(spark, data_dir):
    path = f"{data_dir}/sf0.001/event_records.parquet"
    streamed = stream_queries.watermarked_conversions(spark, f"{data_dir}/sf0.001")
    batch = conv.conversions(parse_envelope(spark.read.parquet(path)))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_restart_on_checkpoint_writes_nothing_twice(spark):
    values = [[event(VIEW, i * 10, customer=f"c{i}"), event(ORDER, i * 10 + 5, customer=f"c{i}")] for i in range(4)]
    folder = _topic_of_files(spark, values)
    work = new_work_dir(spark, "resume")
    out = stream_queries.checkpoint_resume_run(spark, f"{folder}/*", work, first_run_batches=2)
    assert sorted(r.customer_id for r in out.collect()) == [f"c{i}" for i in range(4)]
    again = jobs._file_sink(conv.stream_conversions(parse_envelope(read_topic_stream(spark, f"{folder}/*"))),
                            f"{work}/conversions", f"{work}/checkpoint", None, None)
    await_all([again])
    assert spark.read.parquet(f"{work}/conversions").count() == 4


def test_dead_letter_replay_writes_once(spark):
    # A poison marker made up for the test.
    batch = records(spark, [event("POISON_RECORD_CREATED", 0, customer="dummy", product=None),
                            event(VIEW, 1)])
    dest = new_work_dir(spark, "dlq")
    assert jobs.write_dead_letters(batch, 7, dest) == 1
    jobs.write_dead_letters(batch, 7, dest)
    out = spark.read.parquet(dest)
    assert out.count() == 1
    row = out.first()
    assert row["key"] == "dummy" and row["topic"] == "events-dlq"
    assert jobs.write_dead_letters(records(spark, [event(VIEW, 1)]), 8, dest) == 0


def test_batch_sink_skips_repeated_batch_id(spark):
    df = records(spark, ['{"a":1}', None])
    dest = new_work_dir(spark, "sink")
    assert append_topic_batch(df, dest, batch_id=3)
    assert not append_topic_batch(df, dest, batch_id=3)
    assert spark.read.parquet(dest).count() == 2


def test_rate_limited_scan_caps_records_per_batch(spark):
    values = [event(VIEW, i, event_id=f"v{i}") for i in range(12)]
    dest = new_work_dir(spark, "capped")
    records(spark, values).repartition(1).write.option("maxRecordsPerFile", 5).parquet(dest)
    out = stream_queries.rate_limited_scan_run(spark, dest, new_work_dir(spark, "rate"))
    counts = [r.records for r in out.orderBy("batch_id").collect()]
    assert sum(counts) == 12 and max(counts) <= 5


def test_fanout_counts_every_destination(spark):
    values = [event(VIEW, 0), event(ORDER, 5), event("PAYMENT_COMPLETED", 6), event("ORDER_SHIPPED", 7),
              event("POISON_RECORD_CREATED", 8, customer="dummy")]
    folder = _topic_of_files(spark, [values])
    out = {r.destination: r.records for r in
           stream_queries.stream_fanout_run(spark, f"{folder}/*", new_work_dir(spark, "fan")).collect()}
    assert out == {"views": 1, "orders": 1, "payments": 1, "shipments": 1, "conversions": 1, "events-dlq": 1}
    assert os.path.basename(folder)


def test_stream_lifecycle_equals_batch_within_bounds(spark, data_dir):
    from orderflow.operators.commerce import order_lifecycle_join, stream_order_lifecycle
    path = f"{data_dir}/sf0.001/event_records.parquet"
    work = new_work_dir(spark, "lifecycle")
    stream = stream_order_lifecycle(read_topic_stream(spark, path), payment_within="30 days",
                                    shipment_within="30 days")
    q = jobs._file_sink(stream, f"{work}/out", f"{work}/ck", None, None)
    await_all([q])
    got = sorted(map(tuple, spark.read.parquet(f"{work}/out").collect()))
    want = sorted(map(tuple, order_lifecycle_join(spark.read.parquet(path)).collect()))
    assert got == want and len(got) > 0


def test_console_prints_the_first_rows_and_gathers_no_more(spark, capsys):
    work = new_work_dir(spark, "console")
    records(spark, [f"value-{i:03d}" for i in range(200)]).select(F.col("value").cast("string")).write.parquet(f"{work}/in")
    stream = spark.readStream.schema("value string").parquet(f"{work}/in")
    q = start_console_stream(stream, f"{work}/checkpoint", rows=7)
    await_all([q])
    printed = capsys.readouterr().out
    assert "Batch: 0" in printed and printed.count("value-") == 7 and "only showing top 7 rows" in printed
    assert q.lastProgress.numInputRows == 200

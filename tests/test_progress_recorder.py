import time

from orderflow.operators.progress import latest_progress
from orderflow.session import new_work_dir
from orderflow.sources.topics import read_topic_stream
from orderflow.streaming import jobs
from orderflow.streaming.progress import counted, record_progress, recording
from orderflow.streaming.runner import await_all


def test_progress_reports_become_a_table(spark, data_dir):
    table = new_work_dir(spark, "progress")
    recorder = record_progress(spark, table)
    try:
        work = new_work_dir(spark, "q")
        q = jobs.start_conversions(read_topic_stream(spark, f"{data_dir}/sf0.001/event_records.parquet"),
                                   f"{work}/out", f"{work}/ck", encoded=False, name="conversions")
        await_all([q])
        q.awaitTermination(5)
    finally:
        spark.streams.removeListener(recorder)
    assert recorder.flush() >= 1
    report = latest_progress(spark.read.parquet(table)).collect()
    assert [r.query_name for r in report] == ["conversions"]
    assert report[0].has_progress and report[0].trigger_ms is not None


def test_waiting_finished_and_failed_queries_are_reported(spark, data_dir):
    table, work = new_work_dir(spark, "progress"), new_work_dir(spark, "monitored")
    records = counted(read_topic_stream(spark, f"{data_dir}/sf0.001/event_records.parquet"))

    def slow(batch, batch_id):
        time.sleep(1.5)
        batch.count()

    def broken(batch, batch_id):
        raise ValueError("made up for the test")

    with recording(spark, table, interval_s=0.4):
        started = [records.writeStream.queryName(f.__name__).option("checkpointLocation", f"{work}/{f.__name__}")
                   .trigger(availableNow=True).foreachBatch(f).start() for f in (slow, broken)]
        while any(q.isActive for q in started):
            time.sleep(0.1)
    rows = spark.read.parquet(table).orderBy("polled_at").collect()
    of_slow = [r for r in rows if r.query_name == "slow"]
    assert [of_slow[0].report, of_slow[-1].report] == ["STARTED", "FINISHED"]
    assert sum(r.report == "POLLED" and r.batch_id is None for r in of_slow) >= 2
    assert [r.records_read for r in of_slow if r.report == "BATCH" and r.records_read] == [spark.read.parquet(f"{data_dir}/sf0.001/event_records.parquet").count()]
    assert "made up for the test" in next(r.error for r in rows if r.query_name == "broken" and r.report == "FAILED")

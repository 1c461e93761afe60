"""Keeping the progress of running streaming queries as a table, while they run.

A listener receives what Spark reports of every query and buffers it as rows with
the columns of the progress log: one when a query starts, one for each finished
micro-batch and one when it ends. A timer adds, at an even pace, the latest figures
of each running query, also while it is idle or before its first micro-batch has
finished, and appends the buffered rows to the table. The listener itself starts no
Spark job, since that would block the events it waits for.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

PROGRESS_SCHEMA = ("query_name string, query_id string, run_id string, batch_id long, polled_at timestamp, "
                   "batch_timestamp timestamp, num_input_rows long, input_rows_per_second double, "
                   "processed_rows_per_second double, duration_ms map<string,long>, watermark timestamp, "
                   "rows_dropped_by_watermark long, state_rows long, records_read long, report string, error string")
READ = "records_read"
# Why a row was written: a query started, the timer asked, a micro-batch finished, or the query ended.
STARTED, POLLED, BATCH, FINISHED, FAILED = "STARTED", "POLLED", "BATCH", "FINISHED", "FAILED"
NO_BATCH = (None,) * 9  # the figures before a micro-batch has finished


def counted(records: DataFrame) -> DataFrame:
    """A stream whose reports tell the records it read, each once however often the query scans them."""
    return records.observe(READ, F.count(F.lit(1)).alias(READ))


def _time(text: str | None) -> datetime | None:
    if not text:
        return None
    return datetime.fromisoformat(text.replace("Z", "+00:00"))


class ProgressRecorder(StreamingQueryListener):
    """Buffers the reports of every query of a session, and appends them to a table folder."""

    def __init__(self, spark: SparkSession, destination: str):
        self.spark = spark
        self.destination = destination
        self._rows: list[tuple] = []
        self._running: dict[str, tuple] = {}  # latest figures by run
        self._lock = threading.Lock()
        self._closed = threading.Event()

    def _add(self, run: str, query: tuple, batch: int | None, figures: tuple, report: str, error: str | None = None) -> None:
        self._rows.append((*query, run, batch, datetime.now(timezone.utc), *figures, report, error))

    def onQueryStarted(self, event) -> None:
        query, run = (event.name, str(event.id)), str(event.runId)
        with self._lock:
            self._running[run] = (query, None, NO_BATCH)
            self._add(run, *self._running[run], STARTED)

    def onQueryProgress(self, event) -> None:
        p = event.progress
        ops = p.stateOperators or []
        stateful = bool(ops)
        read = (p.observedMetrics or {}).get(READ)
        figures = (
            _time(p.timestamp), p.numInputRows, p.inputRowsPerSecond, p.processedRowsPerSecond,
            {k: int(v) for k, v in (p.durationMs or {}).items()},
            _time((p.eventTime or {}).get("watermark")) if stateful else None,
            sum(int(o.numRowsDroppedByWatermark) for o in ops) if stateful else None,
            sum(int(o.numRowsTotal) for o in ops) if stateful else None,
            p.numInputRows if read is None else int(read[0]),
        )
        query, run = (p.name, str(p.id)), str(p.runId)
        with self._lock:
            self._running[run] = (query, p.batchId, figures)
            self._add(run, *self._running[run], BATCH)

    def onQueryIdle(self, event) -> None:
        return None

    def onQueryTerminated(self, event) -> None:
        with self._lock:
            run = str(event.runId)
            latest = self._running.pop(run, None)
            if latest:
                self._add(run, *latest, FAILED if event.exception else FINISHED, event.exception)

    def poll(self) -> None:
        """Buffer the latest figures of each running query."""
        with self._lock:
            for run, latest in self._running.items():
                self._add(run, *latest, POLLED)

    def flush(self) -> int:
        """Append the buffered reports to the destination folder; returns how many were written."""
        with self._lock:
            rows, self._rows = self._rows, []
        if rows:
            self.spark.createDataFrame(rows, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(self.destination)
        return len(rows)

    def keep(self, interval_s: float) -> threading.Thread:
        """Poll and flush every ``interval_s`` seconds until :meth:`close`."""
        def run() -> None:
            while not self._closed.wait(interval_s):
                self.poll()
                self.flush()

        self._timer = threading.Thread(target=run, name="query-progress", daemon=True)
        self._timer.start()
        return self._timer

    def close(self, timeout_s: float = 30.0) -> None:
        """Wait for the last reports of ended queries, and write what is left."""
        deadline = time.monotonic() + timeout_s
        active = {str(q.runId) for q in self.spark.streams.active}
        while set(self._running) - active and time.monotonic() < deadline:
            time.sleep(0.05)
        self._closed.set()
        if hasattr(self, "_timer"):
            self._timer.join()
        self.spark.streams.removeListener(self)
        self.flush()


def record_progress(spark: SparkSession, destination: str, interval_s: float | None = None) -> ProgressRecorder:
    """Register a recorder for every streaming query of the session; with an interval, it also polls and flushes itself."""
    recorder = ProgressRecorder(spark, destination)
    spark.streams.addListener(recorder)
    if interval_s is not None:
        recorder.keep(interval_s)
    return recorder


@contextmanager
def recording(spark: SparkSession, destination: str, interval_s: float = 5.0) -> Iterator[ProgressRecorder]:
    """Record the progress of queries that run inside the block; all of it is in the table afterwards."""
    recorder = record_progress(spark, destination, interval_s)
    try:
        yield recorder
    finally:
        recorder.close()

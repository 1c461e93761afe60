"""Awaiting and stopping streaming queries.

A bounded run uses the ``availableNow`` trigger: the query processes what the
source holds when it starts (in as many micro-batches as the source's rate
limits allow) and then stops. Failures are raised, not swallowed: when one
query of a group fails, the others are stopped and the error is re-raised.
"""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql.streaming import StreamingQuery


def await_all(queries: Iterable[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait for every query to stop; stop all and raise if any fails."""
    queries = list(queries)
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    pending = list(queries)
    while pending:
        for q in list(pending):
            err = q.exception()
            if err is not None:
                for other in queries:
                    if other.isActive:
                        other.stop()
                raise err
            if not q.isActive:
                pending.remove(q)
        if pending:
            if deadline is not None and time.monotonic() > deadline:
                for q in queries:
                    q.stop()
                raise TimeoutError("streaming queries did not finish in time")
            pending[0].awaitTermination(0.2)


def run_until_batches(query: StreamingQuery, batches: int, timeout_s: float = 600.0) -> None:
    """Let a running query complete ``batches`` micro-batches, then stop it."""
    deadline, done = time.monotonic() + timeout_s, set()
    while query.isActive:  # the query itself remembers only its latest reports
        done |= {p["batchId"] for p in query.recentProgress if p.get("numInputRows") is not None}
        if len(done) >= batches:
            break
        if query.exception() is not None:
            raise query.exception()
        if time.monotonic() > deadline:
            break
        time.sleep(0.1)
    query.stop()

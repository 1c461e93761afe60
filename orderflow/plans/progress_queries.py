"""Jobs over the progress log of the streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import progress
from orderflow.sources.tables import QUERY_PROGRESS_LOG, load_table


def query_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    return progress.latest_progress(load_table(spark, sf_dir, QUERY_PROGRESS_LOG))


def query_restart_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return progress.restart_report(load_table(spark, sf_dir, QUERY_PROGRESS_LOG))


def progress_stall_report(spark: SparkSession, sf_dir: str, threshold_s: float = 30.0) -> DataFrame:
    return progress.stall_report(load_table(spark, sf_dir, QUERY_PROGRESS_LOG), threshold_s)


def progress_throughput_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return progress.throughput_daily(load_table(spark, sf_dir, QUERY_PROGRESS_LOG))


# Reference SQL (DuckDB) for the jobs above; tables are views under their names.
_POLLS = """polls AS (SELECT DISTINCT query_name, query_id, run_id, batch_id, polled_at, batch_timestamp, num_input_rows,
                 input_rows_per_second, processed_rows_per_second, duration_ms['triggerExecution'] AS trigger_ms
                 FROM query_progress_log)"""

QUERY_PROGRESS_SQL = f"""WITH {_POLLS}
SELECT query_name, arg_max_null(query_id, polled_at) AS query_id, arg_max_null(run_id, polled_at) AS run_id,
       arg_max_null(batch_id, polled_at) AS batch_id, arg_max_null(num_input_rows, polled_at) AS num_input_rows,
       arg_max_null(input_rows_per_second, polled_at) AS input_rows_per_second,
       arg_max_null(processed_rows_per_second, polled_at) AS processed_rows_per_second,
       arg_max_null(trigger_ms, polled_at) AS trigger_ms,
       arg_max_null(batch_id IS NOT NULL, polled_at) AS has_progress
FROM polls GROUP BY 1"""

PROGRESS_THROUGHPUT_DAILY_SQL = f"""WITH {_POLLS},
b AS (SELECT query_id, batch_id, arg_max_null(query_name, polled_at) AS query_name,
             arg_max_null(coalesce(num_input_rows, 0), polled_at) AS rows, arg_max_null(batch_timestamp, polled_at) AS bt
      FROM polls WHERE batch_id IS NOT NULL GROUP BY 1, 2)
SELECT query_name, CAST((bt AT TIME ZONE 'UTC') AS DATE) AS day, count(*) AS batches, sum(rows) AS rows,
       max(rows) AS max_batch_rows FROM b GROUP BY 1, 2"""

PROGRESS_STALL_REPORT_SQL = f"""WITH {_POLLS},
i AS (SELECT *, row_number() OVER (PARTITION BY query_name, run_id ORDER BY polled_at, batch_id)
               - row_number() OVER (PARTITION BY query_name, run_id, batch_id ORDER BY polled_at) AS g FROM polls)
SELECT query_name, run_id, batch_id, min(polled_at) AS stalled_from, max(polled_at) AS stalled_to, count(*) AS polls
FROM i WHERE batch_id IS NOT NULL GROUP BY query_name, run_id, batch_id, g
HAVING epoch_us(max(polled_at)) - epoch_us(min(polled_at)) > 30000000"""

QUERY_RESTART_REPORT_SQL = f"""WITH {_POLLS},
runs AS (SELECT query_name, run_id, arg_min_null(query_id, polled_at) AS query_id, min(polled_at) AS first_poll_at,
                max(polled_at) AS last_poll_at, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
         FROM polls GROUP BY 1, 2),
o AS (SELECT r.*, row_number() OVER (PARTITION BY query_name ORDER BY first_poll_at, run_id) AS n FROM runs r),
p AS (SELECT o.*, (SELECT arg_max_null(struct_pack(q := e.query_id, l := e.last_batch_id), e.n) FROM o e
                   WHERE e.query_name = o.query_name AND e.n < o.n AND e.last_batch_id IS NOT NULL) AS prev FROM o)
SELECT query_name, run_id, query_id, first_poll_at, last_poll_at, first_batch_id, last_batch_id,
       CASE WHEN n = 1 THEN 'first' WHEN first_batch_id IS NULL THEN 'idle' WHEN prev IS NULL THEN 'first'
            WHEN query_id <> prev.q THEN 'fresh' WHEN first_batch_id = prev.l THEN 'replayed'
            WHEN first_batch_id = prev.l + 1 THEN 'resumed' ELSE 'gap' END AS start_kind
FROM p"""

"""Reference SQL building blocks (DuckDB dialect) for checking the jobs.

The tables are registered as views under their names. These fragments state
the envelope rules, payload typing and first-delivery de-duplication in plain
SQL; the per-query reference statements beside each job compose them.
"""

from __future__ import annotations

# A value counts only when it is valid JSON holding an object.
RECORDS = """rec AS (
  SELECT r.*, CASE WHEN r.value IS NOT NULL AND json_valid(decode(r.value))
                    AND json_type(decode(r.value)) = 'OBJECT' THEN decode(r.value) END AS j
  FROM event_records r
)"""


def field(name: str) -> str:
    return f"json_extract_string(j, '$.{name}')"


def typed(name: str) -> str:
    """A payload field with the library's typing rules."""
    raw = field(name)
    if name == "event_time":
        return f"TRY_CAST({raw} AS TIMESTAMPTZ)"
    if name == "amount":
        return (f"CASE WHEN regexp_full_match(trim({raw}), '-?[0-9]+(\\.[0-9]+)?') "
                f"THEN TRY_CAST(trim({raw}) AS DECIMAL(12,2)) END")
    if name == "quantity":
        return f"CASE WHEN regexp_full_match({raw}, '-?[0-9]+') THEN TRY_CAST({raw} AS INTEGER) END"
    return raw


ENVELOPE = RECORDS + """,
env AS (
  SELECT rec.*, """ + ", ".join(f"{typed(f)} AS {f}" for f in ("event_type", "customer_id", "product_id",
                                                              "event_time")) + """
  FROM rec
)"""


def events(*fields: str) -> str:
    """CTE ``ev``: distinct events (first delivery per event_id) with typed fields."""
    cols = ", ".join(f"{typed(f)} AS {f}" for f in fields)
    return RECORDS + f""",
ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {field('event_id')} AS event_id, {cols},
           row_number() OVER (PARTITION BY {field('event_id')}
                              ORDER BY "timestamp", "partition", "offset") AS rn
    FROM rec WHERE {field('event_id')} IS NOT NULL) WHERE rn = 1
)"""


def utc_day(col: str = "event_time") -> str:
    return f"CAST(({col} AT TIME ZONE 'UTC') AS DATE)"


def norm_id(col: str) -> str:
    """Outer Unicode white space removed, upper-cased."""
    return f"upper(regexp_replace({col}, '^[\\s\\p{{Z}}\\x{{85}}\\x{{0B}}]+|[\\s\\p{{Z}}\\x{{85}}\\x{{0B}}]+$', '', 'g'))"


def pair_condition(v: str = "v", o: str = "o", window_s: int = 30) -> str:
    return (f"{v}.customer_id = {o}.customer_id AND {v}.product_id = {o}.product_id "
            f"AND {o}.event_time >= {v}.event_time AND {o}.event_time <= {v}.event_time + INTERVAL {window_s} SECOND")

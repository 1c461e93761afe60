"""All routes in one query: each micro-batch is read and parsed once for all destinations.

The parsed rows of a micro-batch are kept while every destination takes its own,
serialised and compressed, since each destination's tasks read all of them.
Each destination notes the micro-batch when its rows are in place, so a run that
stopped between two destinations goes on with the next one and repeats none.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators.envelope import parse_envelope
from orderflow.operators.routing import route, select_poison
from orderflow.schemas import DLQ_TOPIC, POISON, ROUTES
from orderflow.sources.sinks import append_topic_batch, query_id
from orderflow.sources.triggers import trigger_options
from orderflow.streaming.jobs import append_dead_letters

ROUTED = ("key", "value", "source_partition", "source_offset")


def deliver(batch: DataFrame, batch_id: int, out_root: str, source: str, kafka_servers: str | None = None, dead_letters: bool = False) -> None:
    """Write a micro-batch of raw records to the folders, or Kafka topics, of its routes."""
    types = [*ROUTES, POISON] if dead_letters else list(ROUTES)
    parsed = parse_envelope(batch).where(F.col("event_type").isin(types)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for event_type, topic in ROUTES.items():
            rows = route(parsed, event_type).withColumnsRenamed({"partition": "source_partition", "offset": "source_offset"})
            append_topic_batch(rows, topic if kafka_servers else f"{out_root}/{topic}", batch_id, kafka_servers, ROUTED, source)
        if dead_letters:
            append_dead_letters(select_poison(parsed), batch_id, DLQ_TOPIC if kafka_servers else f"{out_root}/{DLQ_TOPIC}",
                                source=source, kafka_servers=kafka_servers)
    finally:
        parsed.unpersist()


def start_router(records: DataFrame, out_root: str, checkpoint: str, trigger: str | None = "5 seconds", name: str | None = "router",
                 kafka_servers: str | None = None, dead_letters: bool = False) -> StreamingQuery:
    """Route a stream of raw records to all destinations, with ``dead_letters`` also poison events to theirs."""
    def write(batch: DataFrame, batch_id: int) -> None:
        deliver(batch, batch_id, out_root, query_id(batch.sparkSession, checkpoint), kafka_servers, dead_letters)

    writer = records.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).foreachBatch(write)
    return (writer.queryName(name) if name else writer).start()

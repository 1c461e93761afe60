"""Topic sources: a topic bound to Kafka or to a folder of Parquet records.

A topic is any DataFrame with the record schema. Bound to Kafka it is read with
the ``kafka`` source; bound to files it is a folder (or one file) of Parquet
records that keep the partition and offset each record already has.

Reading commits no consumer position: batch reads and streams alike record
their progress only in their own checkpoint, never in the log.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.ids import position_label
from orderflow.schemas import RECORD_SCHEMA
from orderflow.sources.triggers import trigger_options

EARLIEST = "earliest"
LATEST = "latest"
EARLIEST_OFFSET = -2  # Kafka's number for the earliest record of a partition


def stream_glob(path: str) -> str:
    """A path the file stream source accepts for a single file as well.

    The file stream source lists a directory; pointing it at one file fails.
    Turning the last character into a one-character class makes the path a
    glob that matches exactly the same file or folder.
    """
    if any(ch in path for ch in "*?[{") or not path:
        return path
    trimmed = path.rstrip("/")
    return f"{trimmed[:-1]}[{trimmed[-1]}]"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a file-bound topic as a bounded DataFrame of records."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      min_partitions: int | None = None) -> DataFrame:
    """Read a file-bound topic as an unbounded stream with the record schema.

    ``max_files_per_trigger`` caps each micro-batch at that many files; a file
    is the smallest unit the file source can hand to a batch.
    ``min_partitions`` spreads each micro-batch over that many tasks by a hash
    of the record position (as ``minPartitions`` does for a Kafka source), so a
    batch read from few large files is not parsed by a few cores only.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(stream_glob(path))
    if min_partitions:
        stream = stream.repartition(int(min_partitions), "partition", "offset")
    return stream


def start_segments(records: DataFrame, folder: str, checkpoint: str, max_records: int, trigger: str | None = None) -> StreamingQuery:
    """Cut a file-bound topic into segments of at most ``max_records`` records, for :func:`read_segments`.

    A file is the least that a file stream hands to a micro-batch. This stream
    copies each record once into files that are small enough, also after a
    restart. A Kafka topic needs no segments: it takes ``max_offsets_per_trigger``.
    """
    return (records.writeStream.format("parquet").option("path", folder).option("maxRecordsPerFile", int(max_records))
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).queryName("segments").start())


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Read a segmented topic as a stream with one segment in each micro-batch; the folder may still grow."""
    return read_topic_stream(spark, folder, max_files_per_trigger=1)


def kafka_source_options(bootstrap_servers: str, topic: str, starting: str | Mapping[int, int] = LATEST,
                         max_offsets_per_trigger: int | None = None, min_partitions: int | None = None,
                         partitions: int | None = None, fail_on_data_loss: bool = True) -> dict[str, str]:
    """Options of the ``kafka`` source for one topic.

    ``starting`` is ``earliest``, ``latest`` or a map from partition to the
    first offset to read; partitions missing from the map start at the
    earliest record. Kafka wants an offset for every partition, so a map needs
    ``partitions``, the topic's number of them, unless it names them all.
    ``max_offsets_per_trigger`` caps each micro-batch. Records that expired
    before they were read stop the query unless ``fail_on_data_loss`` is off.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic}
    if isinstance(starting, Mapping):
        earliest = dict.fromkeys(range(partitions or 0), EARLIEST_OFFSET)
        per_partition = {str(p): int(o) for p, o in sorted({**earliest, **starting}.items())}
        opts["startingOffsets"] = json.dumps({topic: per_partition})
    else:
        opts["startingOffsets"] = starting
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if min_partitions:
        opts["minPartitions"] = str(int(min_partitions))
    opts["failOnDataLoss"] = str(fail_on_data_loss).lower()
    return opts


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting: str | Mapping[int, int] = LATEST,
                      max_offsets_per_trigger: int | None = None, partitions: int | None = None,
                      fail_on_data_loss: bool = True) -> DataFrame:
    """Read a Kafka topic as a stream; needs the Kafka connector on the class path."""
    opts = kafka_source_options(bootstrap_servers, topic, starting, max_offsets_per_trigger, partitions=partitions,
                                fail_on_data_loss=fail_on_data_loss)
    return spark.readStream.format("kafka").options(**opts).load()


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, starting: str | Mapping[int, int] = EARLIEST,
               partitions: int | None = None) -> DataFrame:
    """The records that a Kafka topic holds now, for dumps and inspection; needs the Kafka connector on the class path."""
    opts = kafka_source_options(bootstrap_servers, topic, starting, partitions=partitions)
    return spark.read.format("kafka").options(**opts).load()


def end_offsets(records: DataFrame) -> DataFrame:
    """Per partition, the next offset to be written (largest offset plus one)."""
    return records.groupBy("partition").agg((F.max("offset") + 1).alias("start_offset"))


def from_position(records: DataFrame, position: str | Mapping[int, int] = EARLIEST) -> DataFrame:
    """Records at or after a start position of a file-bound topic.

    ``earliest`` keeps every record. ``latest`` starts after the current end
    of each partition, so none of the records present now. A map from
    partition to offset keeps records whose offset is at least the one given for
    their partition; partitions missing from the map start at the earliest.
    """
    if position == EARLIEST:
        return records
    if position == LATEST:
        # The per-partition end table has one row per topic partition, a count
        # fixed by the topic's configuration, so broadcasting it is safe.
        ends = F.broadcast(end_offsets(records))
        return (records.join(ends, "partition", "left")
                .where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
                .select(*records.columns))
    if not isinstance(position, Mapping):
        raise ValueError(f"unknown start position: {position!r}")
    cond: Column = F.lit(True)
    for partition, offset in position.items():
        cond = F.when(F.col("partition") == int(partition), F.col("offset") >= int(offset)).otherwise(cond)
    return records.where(cond)


def dump(records: DataFrame) -> DataFrame:
    """Every record with its position, a ``partition_offset`` label and text.

    Key and value bytes are decoded as UTF-8 exactly; the body is neither
    reformatted nor validated.
    """
    return records.select(
        "partition", "offset",
        position_label().alias("partition_offset"),
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("body"),
    )

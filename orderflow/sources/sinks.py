"""Topic sinks: append records to a Kafka topic or to a folder of Parquet files.

Stream sinks keep one checkpoint per query. The file sink commits each
micro-batch through its own log, so a restart on the same checkpoint never adds
a row twice; a Kafka destination is at-least-once and may repeat the rows of the
batch in progress at a stop.

Every bounded append goes to an ``append=<name>`` sub-folder of its own, marked
committed only after its files are in place. An append that names its source and
batch is skipped when repeated. A new checkpoint numbers its batches from 0
again, so a stream's source is its query id, which a checkpoint keeps.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.sources.triggers import trigger_options

KEY_VALUE = ("key", "value")


def start_topic_stream(df: DataFrame, destination: str, checkpoint: str, query_name: str | None = None,
                       trigger: str | None = None, kafka_servers: str | None = None,
                       columns: tuple[str, ...] = KEY_VALUE, keep_partition: bool = False) -> StreamingQuery:
    """Append a stream's records to a topic (Kafka) or folder (Parquet).

    Only key and value are written by default. With ``keep_partition`` the
    record's ``partition`` column is written too, which a Kafka sink honours.
    ``trigger`` is ``None``/``available_now`` (process what is there, then
    stop), ``once`` or a processing-time interval such as ``5 seconds``
    (``0 seconds`` runs micro-batches back to back, for a long-running query).
    """
    cols = list(columns) + (["partition"] if keep_partition and "partition" not in columns else [])
    writer = df.select(*cols).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**trigger_options(trigger))
    if kafka_servers:
        return (writer.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
                .option("topic", destination).start())
    return writer.format("parquet").option("path", destination).start()


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the streaming query that owns a checkpoint folder."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def append_folder(destination: str, batch_id: int | str, source: str = "batch") -> str:
    """Where an append to a folder puts its files."""
    return f"{destination.rstrip('/')}/append={source}-{batch_id}"


def append_topic_batch(df: DataFrame, destination: str, batch_id: int | str | None = None, kafka_servers: str | None = None,
                       columns: tuple[str, ...] | None = KEY_VALUE, source: str = "batch") -> bool:
    """Append a bounded set of records to a topic or folder.

    Returns False when the batch id of this ``source`` was already committed and
    nothing was written. Folder writes of one batch id overwrite only that id's
    own sub-folder, so a half-written attempt is replaced, never duplicated.
    ``columns=None`` writes every column to a folder (a Kafka sink always
    takes key and value).
    """
    out = df.select(*(columns or df.columns)) if not kafka_servers else df.select(*KEY_VALUE)
    if kafka_servers:
        out.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("topic", destination).save()
        return True
    target = append_folder(destination, uuid.uuid4().hex if batch_id is None else batch_id, source)
    if path_exists(df.sparkSession, f"{target}/_SUCCESS"):
        return False
    out.write.mode("overwrite").parquet(target)
    return True


def start_console_stream(df: DataFrame, checkpoint: str, query_name: str | None = None,
                         trigger: str | None = None, rows: int = 20, truncate: bool = True) -> StreamingQuery:
    """Print the first rows of each micro-batch to the driver's console.

    Tasks read the whole micro-batch, but each hands on its first ``rows`` alone;
    Spark's own console sink would gather every row in the driver to print a few.
    """
    def show(batch: DataFrame, batch_id: int) -> None:
        line, place = "-" * 43, "__place"
        print(f"{line}\nBatch: {batch_id}\n{line}")
        numbered = batch.withColumn(place, F.monotonically_increasing_id())
        numbered.orderBy(place).limit(rows + 1).drop(place).show(rows, truncate)  # one more tells that rows were left out

    writer = (df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .trigger(**trigger_options(trigger)).foreachBatch(show))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()

"""The event archive: every event once, in a table partitioned by event day.

An event is archived from the copy that was delivered first, whatever order the
stream meets its copies in. A micro-batch compares its events with the ids that are
stored for the same days, and appends what is new there; so a late event touches
its own day alone, and a second run over the same log stores nothing. A copy that
was delivered before the stored one is stored, too, and marked to replace it.

Copies of one event may fall on different days, if they carry no time or different
ones. A second query, which remembers two dates for each event id, lists these
events. Readers take the earliest copy of replaced and listed events.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.llm.tables import written
from orderflow.operators.envelope import with_fields
from orderflow.operators.events import is_event, with_event_id
from orderflow.schemas import ENVELOPE_FIELDS, RECORD_COLUMNS
from orderflow.sources.sinks import append_folder, append_topic_batch, path_exists, query_id
from orderflow.sources.triggers import trigger_options

PARTS = 32  # of a day in one micro-batch, each held by one task
DELIVERY = ("delivered", "partition", "offset")  # microseconds, then the place in the log
ARCHIVE = ("event_id string, event_type string, event_time timestamp, customer_id string, product_id string, body string, "
           "delivered long, partition int, offset long, replaces boolean, event_day date")


def archivable(records: DataFrame) -> DataFrame:
    """Copies of events with the columns of the archive but ``replaces``."""
    decoded = with_event_id(with_fields(records.select("timestamp", "partition", "offset", "value"), ["event_id", *ENVELOPE_FIELDS]))
    day = F.to_date(F.coalesce("event_time", "timestamp"))
    return decoded.select("event_id", *ENVELOPE_FIELDS, F.col("value").cast("string").alias("body"),
                          F.unix_micros("timestamp").alias("delivered"), "partition", "offset", day.alias("event_day"))


def first_copies(copies: DataFrame) -> DataFrame:
    """The copy of each event and day that was delivered first.

    Dealt by day and part, rows are compared and later written by the same task, so bodies are shuffled once.
    """
    dealt = copies.withColumn("part", F.pmod(F.xxhash64("event_id"), F.lit(PARTS))).repartition("event_day", "part")
    in_order = Window.partitionBy("event_day", "part", "event_id").orderBy(*DELIVERY)
    return dealt.withColumn("n", F.row_number().over(in_order)).where("n = 1").drop("n", "part")


def rejected(records: DataFrame) -> DataFrame:
    """Records that are no events, with all their columns."""
    marked = with_fields(records, ["event_id"]).withColumn("row", F.struct(*RECORD_COLUMNS))
    return marked.where(~is_event()).select("row.*")


def start_archive(records: DataFrame, folder: str, checkpoints: str, trigger: str | None = None) -> list[StreamingQuery]:
    """Archive a stream's events under ``folder``, by one query for the events and one for those on several days."""
    place = F.struct(*DELIVERY)

    def started(rows: DataFrame, name: str, mode: str, store: Callable[[DataFrame, int], None]) -> StreamingQuery:
        return (rows.writeStream.outputMode(mode).option("checkpointLocation", f"{checkpoints}/{name}").trigger(**trigger_options(trigger))
                .queryName(name).foreachBatch(store).start())

    def store_events(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = append_folder(f"{folder}/events", batch_id, query_id(spark, f"{checkpoints}/event_archive"))
        if path_exists(spark, f"{target}/_SUCCESS"):
            return
        copies, known = archivable(batch), path_exists(spark, f"{folder}/events")
        if known:
            copies = copies.persist()
        try:
            firsts = first_copies(copies).withColumn("replaces", F.lit(False))
            if known:
                days = [row[0] for row in copies.select("event_day").distinct().collect()]
                stored = (spark.read.schema(ARCHIVE).parquet(f"{folder}/events").where(F.col("event_day").isin(days))
                          .groupBy("event_day", "event_id").agg(F.min(place).alias("held")))
                firsts = firsts.join(stored, ["event_day", "event_id"], "left").where(F.col("held").isNull() | (place < F.col("held")))
                firsts = firsts.withColumn("replaces", F.col("held").isNotNull()).drop("held").hint("rebalance", "event_day")
            firsts.write.mode("overwrite").partitionBy("event_day").parquet(target)
        finally:
            if known:
                copies.unpersist()

    def store_moved(batch: DataFrame, batch_id: int) -> None:
        append_topic_batch(batch, f"{folder}/on_several_days", batch_id, columns=("event_id",),
                           source=query_id(batch.sparkSession, f"{checkpoints}/events_on_several_days"))

    days = archivable(records).groupBy("event_id").agg(F.min("event_day").alias("first"), F.max("event_day").alias("last"))
    return [started(records, "event_archive", "append", store_events),
            started(days.where("first < last").select("event_id"), "events_on_several_days", "update", store_moved)]


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived event once; filters on ``event_day`` read only these days of most events."""
    if not path_exists(spark, f"{folder}/events"):
        return spark.createDataFrame([], ARCHIVE)
    columns = [part.split()[0] for part in ARCHIVE.split(", ")]
    rows = spark.read.schema(ARCHIVE).parquet(f"{folder}/events").select(*columns)
    several = rows.where("replaces").select("event_id")
    if path_exists(spark, f"{folder}/on_several_days"):
        several = several.union(spark.read.schema("event_id string").parquet(f"{folder}/on_several_days").select("event_id"))
    several = written(several.distinct(), "archived-copies")  # few, and Spark joins a small file without shuffling the archive
    earliest = (rows.join(several, "event_id", "left_semi").groupBy("event_id")
                .agg(F.min_by(F.struct(*columns), F.struct(*DELIVERY)).alias("row")).select("row.*"))
    return rows.join(several, "event_id", "left_anti").select(*columns).unionByName(earliest)

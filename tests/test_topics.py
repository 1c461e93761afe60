import json

from orderflow.sources import topics

from helpers import records


def test_kafka_options_for_positions_and_caps():
    opts = topics.kafka_source_options("broker:9092", "events", {0: 17, 2: 5}, max_offsets_per_trigger=5,
                                       min_partitions=24, partitions=3)
    assert opts["subscribe"] == "events"
    assert json.loads(opts["startingOffsets"]) == {"events": {"0": 17, "1": -2, "2": 5}}
    assert opts["failOnDataLoss"] == "true"
    assert opts["maxOffsetsPerTrigger"] == "5" and opts["minPartitions"] == "24"
    assert topics.kafka_source_options("b", "t", "earliest")["startingOffsets"] == "earliest"


def test_start_positions(spark):
    df = records(spark, ["{}"] * 4, partition=0).unionByName(records(spark, ["{}"] * 3, partition=1))
    assert topics.from_position(df, "earliest").count() == 7
    assert topics.from_position(df, "latest").count() == 0
    got = sorted((r.partition, r.offset) for r in topics.from_position(df, {0: 2}).collect())
    assert got == [(0, 2), (0, 3), (1, 0), (1, 1), (1, 2)]


def test_dump_labels_and_text(spark):
    # A corrupted value made up for the test.
    df = records(spark, ['{"a":1}', None, b"\xff\xfe"], partition=3, start_offset=17)
    rows = topics.dump(df).orderBy("offset").collect()
    assert [r.partition_offset for r in rows] == ["3_17", "3_18", "3_19"]
    assert rows[0].body == '{"a":1}' and rows[1].body is None and rows[0].key_text == '"k"'


def test_stream_glob_matches_the_same_path():
    assert topics.stream_glob("/data/event_records.parquet") == "/data/event_records.parque[t]"
    assert topics.stream_glob("/data/topic/*") == "/data/topic/*"

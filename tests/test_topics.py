"""Topic transport: Kafka options and column mapping, and the topic-folder round trip."""

import datetime as dt
import json

from aerolog.operators.messages import encode_readings
from aerolog.schemas import READING_SCHEMA
from aerolog.sources import topics


def test_kafka_options():
    src = topics.kafka_source_options("broker:9092")
    assert src["subscribe"] == "sensor-readings" and src["startingOffsets"] == "earliest"
    assert src["kafka.bootstrap.servers"] == "broker:9092"
    sink = topics.kafka_sink_options("broker:9092", "other")
    assert sink == {"kafka.bootstrap.servers": "broker:9092", "topic": "other"}


def test_kafka_rows_map_to_message_schema(spark):
    rows = spark.createDataFrame(
        [(b"k", b"{}", "sensor-readings", 3, 17, dt.datetime(2026, 3, 1, 12), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    got = topics.from_kafka_rows(rows)
    assert got.columns == ["topic", "partition", "offset", "log_ts", "value"]
    assert got.first()["log_ts"] == dt.datetime(2026, 3, 1, 12)


def test_starting_offsets_json(spark):
    starts = spark.createDataFrame([(0, 10), (1, 0), (2, 42)], "partition int, start_offset long")
    text = topics.starting_offsets_json(starts).first()[0]
    assert json.loads(text) == {"sensor-readings": {"0": 10, "1": 0, "2": 42}}


def test_publish_then_read_folder(spark, scratch):
    readings = spark.createDataFrame(
        [("sensor_1", "2024-01-01T00:00:00", 20.5, 40.0, 10.0, 400.0, None, dt.datetime(2024, 1, 1), 0, 5)],
        READING_SCHEMA,
    )
    topics.publish_messages(encode_readings(readings), f"{scratch}/topic")
    back = topics.read_topic_folder(spark, f"{scratch}/topic").first()
    assert (back["topic"], back["partition"], back["offset"]) == ("sensor-readings", 0, 5)
    assert json.loads(back["value"])["nox"] is None

"""Streaming jobs: stream equals batch, restarts resume, the strict ingest stops and stays stopped."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryException

from aerolog.operators import messages as M
from aerolog.operators import state as S
from aerolog.plans import jobs, streams, topic
from aerolog.schemas import MESSAGE_SCHEMA
from aerolog.sources import topics
from aerolog.streaming import ingest
from aerolog.streaming import state as stream_state
from tests import reference as R
from tests.compare import assert_rows
from tests.conftest import data_dir

SMALL = "sf0.001"
CELL_KEY = ["partition", "offset", "qualifier"]


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("scale", [SMALL, "odd"])
def test_stream_jobs_equal_batch_jobs(spark, scale):
    folder = data_dir(scale)
    cells = _rows(jobs.to_cells(spark, folder))
    assert_rows(streams.ingest_sensor_stream(spark, folder), cells, CELL_KEY)
    latest = _rows(topic.latest_readings(spark, folder))
    assert_rows(streams.latest_readings_stream(spark, folder), latest, ["sensor_id"])
    assert_rows(streams.upsert_latest_readings(spark, folder), latest, ["sensor_id"])
    positions = _rows(M.one_per_position(topics.read_topic_folder(spark, folder, "messages.parquet")))
    assert_rows(streams.subscribe_topic(spark, folder), positions, ["partition", "offset"])


# Streaming jobs that must read a topic landed as a folder of files.
LANDED_IN_FILES = [
    "hourly_averages_watermarked_stream",
    "ingest_sensor_stream",
    "ingest_strict_stop",
    "latest_readings_stream",
    "pm25_alerts_stream",
    "subscribe_topic",
    "upsert_latest_readings",
]


@pytest.mark.parametrize("job", LANDED_IN_FILES)
def test_topic_may_be_a_folder_of_files(spark, scratch, job):
    spark.read.parquet(f"{data_dir(SMALL)}/messages.parquet").repartition(3).write.parquet(f"{scratch}/messages.parquet")
    run = getattr(streams, job)
    got, expected = (sorted(map(repr, run(spark, folder).collect())) for folder in (scratch, data_dir(SMALL)))
    assert got and got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_count_each_position_once(spark, scale):
    folder = data_dir(scale)
    values = defaultdict(list)
    for r in R.readings(folder):
        if r["event_time"] and R.finite(r["pm25"]):
            values[(r["sensor_id"], r["event_time"].replace(minute=0, second=0, microsecond=0))].append(r["pm25"])
    exp = [{"sensor_id": s, "hour": h, "mean_pm25": sum(v) / len(v), "readings": len(v)} for (s, h), v in values.items()]
    exp = [r for r in exp if r["mean_pm25"] > 35]
    assert_rows(streams.pm25_alerts_stream(spark, folder), exp, ["sensor_id", "hour"])


def _messages(spark, readings):
    """Messages made up for the test: (offset, second of arrival, sensor, pm25)."""
    text = '{{"sensor_id": "{}", "timestamp": "2024-01-01T10:00:00", "temperature": 1, "humidity": 1, "pm25": {}, "co2": 1, "nox": 1}}'
    t0 = dt.datetime(2024, 1, 1, 10)
    rows = [("t", 0, o, t0 + dt.timedelta(seconds=s), text.format(k, v).encode() if k else b"{") for o, s, k, v in readings]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_copies_count_once_across_a_restart(spark, scratch):
    topic_dir = f"{scratch}/topic"
    for part in ([(0, 0, "a", 40), (1, 1, "a", 60), (0, 0, "a", 40)], [(1, 1, "a", 60), (2, 2, "a", 50)]):
        topics.publish_messages(_messages(spark, part), topic_dir)
        stream = topics.subscribe_topic_folder(spark, topic_dir)
        stream_state.start_pm25_alerts(stream, f"{scratch}/log", f"{scratch}/ck").awaitTermination()
    alert = stream_state.read_pm25_alerts(spark, f"{scratch}/log").first()
    assert (alert["mean_pm25"], alert["readings"]) == (50, 3)


def test_upserts_fold_changes_and_set_invalid_messages_aside(spark, scratch):
    topic_dir, table = f"{scratch}/topic", f"{scratch}/table"
    for k in range(5):
        part = [(3 * k, 3 * k, "a", k), (3 * k + 1, 3 * k + 1, f"s{k}", k), (3 * k + 2, 0, None, None)]
        topics.publish_messages(_messages(spark, part), topic_dir)
        stream = topics.subscribe_topic_folder(spark, topic_dir)
        stream_state.start_upsert_latest(stream, table, f"{scratch}/ck", fold_every=2).awaitTermination()
        got = {r["sensor_id"]: r["pm25"] for r in stream_state.read_upserted(spark, table).collect()}
        assert got == {"a": k} | {f"s{i}": i for i in range(k + 1)}
    dead = stream_state.read_upsert_dead_letters(spark, table).collect()
    assert {(r["offset"], r["value"], r["reason"]) for r in dead} == {(3 * k + 2, b"{", "malformed_json") for k in range(5)}


def test_watermarked_hourly_windows_are_final_and_consistent(spark):
    folder = data_dir(SMALL)
    got = streams.hourly_averages_watermarked_stream(spark, folder)
    full = {(r["sensor_id"], r["window_start"]): r for r in topic.hourly_sensor_averages(spark, folder).collect()}
    rows = got.collect()
    assert rows and len({(r["sensor_id"], r["window_start"]) for r in rows}) == len(rows)
    for r in rows:
        assert r["readings"] <= full[(r["sensor_id"], r["window_start"])]["readings"]


def _publish(spark, part, folder):
    topics.publish_messages(part, folder)


def test_ingest_resumes_and_strict_ingest_stops(spark, scratch):
    msgs = topics.read_topic_folder(spark, data_dir(SMALL), "messages.parquet")
    valid = M.with_reason(msgs).where("reason IS NULL").select(*MESSAGE_SCHEMA.fieldNames())
    ordered = valid.orderBy("partition", "offset").collect()
    first, second = ordered[:600], ordered[600:1000]
    topic_dir, ck = f"{scratch}/topic", f"{scratch}/ck"

    def run():
        ingest.start_ingest(topics.subscribe_topic_folder(spark, topic_dir), f"{scratch}/table", ck).awaitTermination()
        return ingest.read_ingested_cells(spark, f"{scratch}/table").count()

    _publish(spark, spark.createDataFrame(first, MESSAGE_SCHEMA), topic_dir)
    assert run() == 6 * len(first)
    _publish(spark, spark.createDataFrame(second, MESSAGE_SCHEMA), topic_dir)
    assert run() == 6 * (len(first) + len(second))
    assert run() == 6 * (len(first) + len(second))
    bad = [("sensor-readings", 99, 0, dt.datetime(2030, 1, 1), b"{bad")]
    _publish(spark, spark.createDataFrame(bad, MESSAGE_SCHEMA), topic_dir)
    assert run() == 6 * (len(first) + len(second))
    assert ingest.read_dead_letters(spark, f"{scratch}/table").select("reason").first()[0] == "malformed_json"

    strict_ck, strict_cells = f"{scratch}/strict_ck", f"{scratch}/strict_cells"
    for _ in range(2):
        q = ingest.start_strict_ingest(topics.subscribe_topic_folder(spark, topic_dir), strict_cells, strict_ck)
        with pytest.raises(StreamingQueryException, match="partition 99, offset 0: malformed_json"):
            q.awaitTermination()
    kept = spark.read.parquet(strict_cells).dropDuplicates(CELL_KEY).count()
    assert kept == 6 * (len(first) + len(second))


def test_arrival_order_rules(spark):
    """Last arrival wins even when older; every write stays as a version; repeats are kept."""
    base = '{{"sensor_id": "{s}", "timestamp": "{t}", "temperature": 21.5, "humidity": 40.0, "pm25": {p}, "co2": 415.2, "nox": 0.0}}'
    rows = [
        ("sensor_1", "2024-01-01T10:00:00", "10.0"),
        ("sensor_2", "2024-01-01T10:00:03", "20.0"),
        ("sensor_1", "2024-01-01T10:00:06", "30.0"),
        ("sensor_1", "2024-01-01T09:00:00", "40.0"),
        ("sensor_2", "2024-01-01T10:00:03", "20.0"),
    ]
    t0 = dt.datetime(2024, 1, 1, 10)
    msgs = spark.createDataFrame(
        [("t", 0, i, t0 + dt.timedelta(seconds=3 * i), base.format(s=s, t=t, p=p).encode()) for i, (s, t, p) in enumerate(rows)],
        MESSAGE_SCHEMA,
    )
    cells = M.to_cells(msgs)
    assert cells.count() == 30
    latest = {r["sensor_id"]: r["pm25"] for r in S.latest_readings(M.decode_valid(msgs)).collect()}
    assert latest == {"sensor_1": 40.0, "sensor_2": 20.0}
    history = S.cell_history(cells).where("qualifier = 'pm25'").orderBy("row_key", "version").collect()
    assert [(r["row_key"], r["value"]) for r in history] == [
        ("sensor_1", "40.0"), ("sensor_1", "30.0"), ("sensor_1", "10.0"), ("sensor_2", "20.0"), ("sensor_2", "20.0")
    ]


def test_publish_stream_and_observed_counts(spark, scratch):
    src = f"{scratch}/src"
    msgs = topics.read_topic_folder(spark, data_dir(SMALL), "messages.parquet")
    topics.publish_messages(msgs, src)
    q = topics.publish_stream(topics.subscribe_topic_folder(spark, src), f"{scratch}/copy", f"{scratch}/ck_copy")
    q.awaitTermination()
    assert spark.read.parquet(f"{scratch}/copy").count() == msgs.count()
    query = ingest.start_ingest(topics.subscribe_topic_folder(spark, f"{scratch}/copy"), f"{scratch}/table", f"{scratch}/ck")
    query.awaitTermination()
    observed = query.lastProgress["observedMetrics"]["ingest_outcomes"]
    assert observed["messages"] == msgs.count()
    dead = spark.read.parquet(f"{scratch}/table").where("kind = 'dead_letter'")
    assert observed["invalid"] == dead.count()
    assert ingest.read_dead_letters(spark, f"{scratch}/table").count() == M.invalid_messages(msgs).count()


def test_history_limited_to_current(spark):
    from aerolog.plans import table as T

    folder = data_dir(SMALL)
    current = S.cell_history(spark.read.parquet(f"{folder}/cells.parquet"), max_versions=1).drop("version")
    assert_rows(current, _rows(T.current_cells(spark, folder)), ["row_key", "family", "qualifier"])


def test_subscribe_stops_and_resumes_mid_topic(spark, scratch):
    msgs = topics.read_topic_folder(spark, data_dir(SMALL), "messages.parquet")
    topic_dir = f"{scratch}/topic"
    for p in range(4):
        topics.publish_messages(msgs.where(F.col("partition") == p), topic_dir)

    def start(**trigger):
        return (
            topics.subscribe_topic_folder(spark, topic_dir, max_files_per_trigger=1)
            .writeStream.format("parquet")
            .option("path", f"{scratch}/out")
            .option("checkpointLocation", f"{scratch}/ck")
            .trigger(**trigger)
            .start()
        )

    def run(**trigger):
        start(**trigger).awaitTermination()
        return spark.read.parquet(f"{scratch}/out").count()

    import time

    q = start(processingTime="30 seconds")
    while not any(p["numInputRows"] > 0 for p in q.recentProgress):
        time.sleep(0.2)
    q.stop()
    first = spark.read.parquet(f"{scratch}/out").count()
    assert 0 < first < msgs.count()
    assert run(availableNow=True) == msgs.count()
    assert run(availableNow=True) == msgs.count()
    got = spark.read.parquet(f"{scratch}/out")
    assert got.dropDuplicates().count() == msgs.dropDuplicates().count()


def test_current_readings_from_saved_state(spark, scratch):
    topic_dir = f"{scratch}/topic"
    for part in ([(0, 0, "a", 1), (1, 1, "b", 2)], [(2, 2, "a", 3)]):
        topics.publish_messages(_messages(spark, part), topic_dir)
        stream = topics.subscribe_topic_folder(spark, topic_dir)
        stream_state.start_latest_readings(stream, f"{scratch}/log", f"{scratch}/ck").awaitTermination()
    expected = _rows(S.latest_readings(M.decode_valid(topics.read_topic_folder(spark, topic_dir))))
    assert len(expected) == 2
    assert_rows(stream_state.read_latest_from_state(spark, f"{scratch}/ck"), expected, ["sensor_id"])

"""Parsed archive, hourly history and consumer groups against brute force."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aerolog.functions.rowkeys import repaired_key
from aerolog.operators import hourly, reconcile, state
from aerolog.operators import messages as M
from aerolog.plans import jobs, streams
from aerolog.schemas import GROUP_OFFSETS_SCHEMA, MESSAGE_SCHEMA
from aerolog.sources import topics
from aerolog.sources.tables import read_table
from aerolog.streaming import groups
from tests import reference as R
from tests.compare import assert_rows, keyed
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _stored(value):
    if value is None or isinstance(value, bool):
        return str(value)
    return str(value) if isinstance(value, (int, str)) else repr(value)


@pytest.mark.parametrize("scale", SCALES)
def test_archive_topic_fields(spark, scale):
    folder = data_dir(scale)
    expected = {}
    for r in R.positions(folder):
        if R.reason(r["value"]) is None:
            doc = json.loads(r["value"])
            for key in set(doc) - set(R.FIELDS):
                expected[(r["partition"], r["offset"], key)] = (doc["sensor_id"], doc[key], R.utc_naive(r["log_ts"]))
    got = keyed(jobs.archive_topic_fields(spark, folder).collect(), ["partition", "offset", "qualifier"])
    assert set(got) == set(expected) and expected
    for key, (sensor, value, log_ts) in expected.items():
        row = got[key]
        assert (row["row_key"], row["family"], row["log_ts"]) == (sensor, "cf1", log_ts)
        if not isinstance(value, (list, dict)) and not (isinstance(value, float) and not 0.001 <= abs(value) < 1e7):
            assert row["value"] == _stored(value)


@pytest.mark.parametrize("scale", SCALES)
def test_hourly_history_dataset(spark, scale):
    folder = data_dir(scale)
    last = {}
    for r in jobs.unified_reading_history(spark, folder).collect():
        r = r.asDict() | {"sensor_id": repaired_key(r["sensor_id"]), "log_ts": R.utc_naive(r["log_ts"])}
        key, order = (r["sensor_id"], r["event_time"]), (r["log_ts"], r["source"], r["partition"], r["offset"])
        if r["sensor_id"] and (key not in last or order > last[key][0]):
            last[key] = order, r
    hours, expected = defaultdict(list), []
    for sensor, readings in R.by_sensor([r for _, r in last.values()]).items():
        hour = R.median([(r["log_ts"] - r["event_time"]) / dt.timedelta(hours=1) for r in readings])
        shift = int(math.copysign(math.floor(abs(hour) + 0.5), hour))
        for r in readings:
            at = r["event_time"] + dt.timedelta(hours=shift)
            hours[(sensor, at.replace(minute=0, second=0, microsecond=0), shift)].append(r)
    for (sensor, hour, shift), readings in hours.items():
        row = {"sensor_id": sensor, "hour": hour, "readings": len(readings), "clock_shift_hours": shift}
        for m in R.METRICS:
            low, high = (-math.inf if m == "temperature" else 0), (100 if m == "humidity" else math.inf)
            values = [r[m] for r in readings if r[m] is not None and low <= r[m] <= high]
            row[m] = math.fsum(values) / len(values) if values else None
        expected.append(row)
    assert_rows(jobs.hourly_history_dataset(spark, folder), expected, ["sensor_id", "hour"])


def test_topic_and_table_meet_without_another_shuffle(spark):
    folder = data_dir("odd")
    topic = M.decode_valid(read_table(spark, folder, "messages"))
    stored = state.cells_to_readings(read_table(spark, folder, "cells").repartition("partition", "offset"))
    history = reconcile.unified_readings(topic.limit(0), topic, stored)
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2, plan


def test_regular_and_irregular_ids_are_repaired_alike(spark):
    ids = ["sensor_1", "Sensor_1", " sensor_1", "sensor_1\n", "sensor_\u0661", "a b", "~!@[z", " ", "", None]
    history = spark.createDataFrame([("topic", i, 0, k) for k, i in enumerate(ids)], "source string, sensor_id string, partition int, offset long")
    history = history.withColumn("event_time", F.lit(None).cast("timestamp_ntz")).withColumn("log_ts", F.lit(None).cast("timestamp"))
    got = {r["sent_id"]: r["sensor_id"] for r in hourly.repaired_readings(history).collect()}
    assert got == {i: repaired_key(i) for i in ids if repaired_key(i)}


@pytest.mark.parametrize("scale", [*SCALES, "sf0.001"])
def test_subscribe_consumer_groups(spark, scale):
    folder = data_dir(scale)
    messages, newest = defaultdict(list), {}
    for r in R.positions(folder):
        messages[r["partition"]].append(r)
    for c in R.rows(folder, "group_offsets"):
        key, order = (c["group_id"], c["partition"]), (c["commit_ts"], c["committed_offset"])
        newest[key] = max(order, newest.get(key, order))
    expected = []
    for group in {g for g, _ in newest}:
        for partition, rows in messages.items():
            low, high = min(r["offset"] for r in rows), max(r["offset"] for r in rows) + 1
            start = newest.get((group, partition), (None, low))[1]
            start = start if low <= start <= high else low
            expected += [r | {"group_id": group, "log_ts": R.utc_naive(r["log_ts"])} for r in rows if r["offset"] >= start]
    columns = ["log_ts", "value"]
    assert_rows(streams.subscribe_consumer_groups(spark, folder), expected, ["group_id", "partition", "offset"], columns=columns)


def test_groups_resume_inside_a_file_and_commit(spark, scratch):
    t0 = dt.datetime(2024, 1, 1)

    def publish(rows):
        frame = spark.createDataFrame([("t", p, o, t0, f"{p}-{o}".encode()) for p, o in rows], MESSAGE_SCHEMA)
        topics.publish_messages(frame.coalesce(1).sortWithinPartitions("partition", "offset"), f"{scratch}/topic")

    def serve():
        groups.start_group(spark, f"{scratch}/topic", f"{scratch}/commits", "g", "g", scratch).awaitTermination()
        return {(r["partition"], r["offset"]) for r in groups.read_delivered(spark, scratch).collect()}

    commits = spark.createDataFrame([("g", "t", 0, 4, t0, None)], GROUP_OFFSETS_SCHEMA)
    commits.write.parquet(f"{scratch}/commits")
    publish([(0, o) for o in range(10)] + [(1, o) for o in range(3)])
    first = {(0, o) for o in range(4, 10)} | {(1, o) for o in range(3)}
    assert serve() == first and serve() == first
    publish([(0, 10), (2, 5)])
    assert serve() == first | {(0, 10), (2, 5)}
    newest = groups.read_commits(spark, f"{scratch}/commits").groupBy("partition").agg(F.max_by("committed_offset", "commit_ts")).collect()
    assert {tuple(r) for r in newest} == {(0, 11), (1, 3), (2, 6)}

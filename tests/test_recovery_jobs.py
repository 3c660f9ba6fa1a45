"""Unified history, delivery audit, rekeyed topic, calibration and repaired keys against brute force."""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections import Counter, defaultdict

import pytest

from aerolog.functions.rowkeys import repaired_key
from aerolog.operators.offsets import start_positions
from aerolog.plans import jobs
from tests import reference as R
from tests.compare import assert_rows, keyed
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]
NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


@pytest.mark.parametrize("scale", SCALES)
def test_unified_reading_history(spark, scale):
    folder = data_dir(scale)
    gateway = [r.asDict() | {"source": "gateway"} for r in jobs.backfill_clean_readings(spark, folder).collect()]
    messages = R.readings(folder)
    sent = {(r["partition"], r["offset"]) for r in messages}
    writes = defaultdict(dict)
    for c in R.rows(folder, "cells"):
        if (c["partition"], c["offset"]) not in sent:
            write = writes[(c["row_key"], c["partition"], c["offset"])]
            write[c["qualifier"]], write["log_ts"] = c["value"], R.utc_naive(c["log_ts"])
    stored = []
    for (key, p, o), w in writes.items():
        row = {"sensor_id": key, "timestamp": w.get("timestamp"), "event_time": R.wall_clock(w.get("timestamp"))}
        row |= {m: float(w[m]) if NUMBER.match(w.get(m) or "") else None for m in R.METRICS}
        stored.append(row | {"log_ts": w["log_ts"], "partition": p, "offset": o})
    topic = [r | {"source": "topic"} for r in messages + stored if r["sensor_id"] and r["event_time"]]
    assert_rows(jobs.unified_reading_history(spark, folder), gateway + topic, ["source", "sensor_id", "partition", "offset"])


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_delivery_audit(spark, scale):
    folder = data_dir(scale)
    stored = {(c["partition"], c["offset"]) for c in R.rows(folder, "cells")}
    commits = defaultdict(list)
    for c in R.rows(folder, "group_offsets"):
        if c["group_id"] == "cell-ingest":
            commits[c["partition"]].append((c["commit_ts"], c["committed_offset"]))
    by_partition = defaultdict(list)
    for r in R.positions(folder):
        by_partition[r["partition"]].append(r)
    expected = []
    for p, rows in by_partition.items():
        low, high = min(r["offset"] for r in rows), max(r["offset"] for r in rows) + 1
        start = max(commits[p])[1] if commits[p] else low
        start = start if low <= start <= high else low
        counts = Counter()
        for r in rows:
            held = (p, r["offset"]) in stored
            if r["offset"] >= start:
                counts["repeated" if held else "pending"] += 1
            elif held:
                counts["delivered"] += 1
            else:
                counts["rejected" if R.reason(r["value"]) else "lost"] += 1
        names = ("delivered", "lost", "rejected", "repeated", "pending")
        expected.append({"partition": p, "start_offset": start} | {n: counts[n] for n in names})
    assert_rows(jobs.ingest_delivery_audit(spark, folder), expected, ["partition"])


def test_group_without_commits_starts_at_the_smallest_offset(spark):
    commits = spark.createDataFrame([], "group_id string, partition int, commit_ts timestamp, committed_offset long")
    messages = spark.createDataFrame([(0, 5), (0, 9), (1, 2)], "partition int, offset long")
    got = start_positions(commits, messages, "cell-ingest").collect()
    assert sorted(map(tuple, got)) == [(0, 5), (1, 2)]


@pytest.mark.parametrize("scale", SCALES)
def test_rekey_topic_by_sensor(spark, scale):
    folder = data_dir(scale)
    got = keyed(jobs.rekey_topic_by_sensor(spark, folder).collect(), ["partition", "offset"])
    messages = R.positions(folder)
    assert len(got) == len(messages)
    places, order = defaultdict(set), defaultdict(list)
    for m in messages:
        row = got[(m["partition"], m["offset"])]
        key = None if R.reason(m["value"]) else json.loads(m["value"])["sensor_id"]
        assert (row["message_key"], row["value"], row["log_ts"]) == (key, m["value"], R.utc_naive(m["log_ts"]))
        if key is not None:
            places[key].add(row["new_partition"])
        order[row["new_partition"]].append((R.seq(row), row["new_offset"]))
    assert all(len(p) == 1 for p in places.values())
    assert set(order) <= set(range(len({m["partition"] for m in messages})))
    for rows in order.values():
        assert [offset for _, offset in sorted(rows)] == list(range(len(rows)))


@pytest.mark.parametrize("scale", SCALES)
def test_calibrate_to_reference_station(spark, scale):
    folder = data_dir(scale)
    values = defaultdict(list)
    for r in R.readings(folder):
        if r["event_time"] and R.finite(r["pm25"]):
            values[(r["sensor_id"], r["event_time"].replace(minute=0, second=0, microsecond=0))].append(r["pm25"])
    means = {k: sum(v) / len(v) for k, v in values.items()}
    shared = defaultdict(list)
    for (sensor, hour), mean in means.items():
        if ("sensor_7", hour) in means:
            shared[sensor].append((mean, means[("sensor_7", hour)]))
    expected = []
    for (sensor, hour), mean in means.items():
        if sensor == "sensor_7":
            continue
        xs, ys, line = [x for x, _ in shared[sensor]], [y for _, y in shared[sensor]], None
        if xs and max(xs) - min(xs) >= 1e-6:
            mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
            b = sum((x - mx) * (y - my) for x, y in shared[sensor]) / sum((x - mx) ** 2 for x in xs)
            line = my + b * (mean - mx)
        expected.append({"sensor_id": sensor, "hour": hour, "pm25": mean, "calibrated": line})
    assert_rows(jobs.calibrate_to_reference_station(spark, folder), expected, ["sensor_id", "hour"], rel=1e-6, abs_=1e-6)


@pytest.mark.parametrize("scale", SCALES)
def test_repair_row_keys(spark, scale):
    folder = data_dir(scale)
    cells = {(c["partition"], c["offset"], c["qualifier"]): c for c in R.rows(folder, "cells")}
    expected = [
        c | {"old_row_key": c["row_key"], "row_key": repaired_key(c["row_key"]), "log_ts": R.utc_naive(c["log_ts"])}
        for c in cells.values()
    ]
    assert_rows(jobs.repair_row_keys(spark, folder), expected, ["partition", "offset", "qualifier"])


def test_repaired_key():
    spellings = ["Sensor_12", "sensor_12 ", "\u3000SENSOR_12\u2003\n", "sensor_\u0661\u0662", "sensor_\uff11\uff12"]
    assert {repaired_key(s) for s in spellings} == {"sensor_12"}
    assert repaired_key("Sensor_5_CAFE\u0301") == repaired_key("sensor_5_caf\u00e9") == "sensor_5_caf\u00e9"
    assert repaired_key("\u03a3\u0391\u03a3") == repaired_key("\u03c3\u03b1\u03c3") == repaired_key("\u03c3\u03b1\u03c2")
    assert repaired_key("a  b") == "a  b"
    assert repaired_key(None) is None
    for code in range(sys.maxunicode + 1):
        if not 0xD800 <= code < 0xE000:
            once = repaired_key(f"x{chr(code)}y")
            assert repaired_key(once) == once == repaired_key(unicodedata.normalize("NFD", f"x{chr(code)}y")), hex(code)

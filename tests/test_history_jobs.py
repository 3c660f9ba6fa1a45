"""Change feed, rebuilt topic, drift, companions and confusable ids against brute force."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import numpy as np
import pytest

from aerolog.operators import drift, lookalikes
from aerolog.plans import jobs
from tests import reference as R
from tests.compare import assert_rows, keyed
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]
CELL = ["partition", "offset", "qualifier"]


@pytest.mark.parametrize("scale", SCALES)
def test_table_change_feed(spark, scale):
    folder = data_dir(scale)
    sent = [c.asDict() for c in jobs.to_cells(spark, folder).collect()]
    positions = {(c["partition"], c["offset"]) for c in sent}
    stored = {(c["partition"], c["offset"], c["qualifier"]): c for c in R.rows(folder, "cells")}
    writes = [(c, True) for c in sent] + [(c, False) for k, c in stored.items() if k[:2] not in positions]
    history = defaultdict(list)
    for cell, is_sent in writes:
        cell["log_ts"] = R.utc_naive(cell["log_ts"])
        history[(cell["row_key"], cell["qualifier"])].append((R.seq(cell), cell, is_sent))
    expected = []
    for (key, qualifier), cells in history.items():
        old = {"value": None, "log_ts": None}
        for _, cell, is_sent in sorted(cells, key=lambda c: c[0]):
            if is_sent:
                row = {"row_key": key, "qualifier": qualifier, "old_value": old["value"], "new_value": cell["value"], "old_log_ts": old["log_ts"]}
                expected.append(row | {c: cell[c] for c in ("log_ts", "partition", "offset")})
            old = cell
    assert_rows(jobs.table_change_feed(spark, folder), expected, CELL)


@pytest.mark.parametrize("scale", SCALES)
def test_restore_topic_from_table(spark, scale):
    folder = data_dir(scale)
    expected = {(r["partition"], r["offset"]): (R.utc_naive(r["log_ts"]), r["value"], False) for r in R.positions(folder)}
    writes = defaultdict(dict)
    for c in R.rows(folder, "cells"):
        write = writes[(c["partition"], c["offset"])]
        write.setdefault("keys", set()).add(c["row_key"])
        write[c["qualifier"]], write["log_ts"] = c["value"], R.utc_naive(c["log_ts"])
    number = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?")
    for position, write in writes.items():
        if position in expected or len(write["keys"]) > 1 or "" in write["keys"] or not all(q in write for q in R.FIELDS[1:]):
            continue
        parts = [f'"sensor_id": {json.dumps(*write["keys"])}', f'"timestamp": {json.dumps(write["timestamp"])}']
        for m in R.METRICS:
            v = write[m]
            parts.append(f'"{m}": ' + (v if number.fullmatch(v) else {"None": "null", "True": "true", "False": "false"}.get(v) or json.dumps(v)))
        expected[position] = (write["log_ts"], ("{" + ", ".join(parts) + "}").encode(), True)
    got = keyed(jobs.restore_topic_from_table(spark, folder).collect(), ["partition", "offset"])
    assert {k: (r["log_ts"], r["value"], r["restored"]) for k, r in got.items()} == expected
    assert any(restored for *_, restored in expected.values())


@pytest.mark.parametrize("scale", SCALES)
def test_pm25_drift_episodes(spark, scale):
    folder = data_dir(scale)
    expected = []
    for sensor, readings in R.by_sensor([r for r in R.readings(folder) if r["event_time"] and R.finite(r["pm25"])]).items():
        readings.sort(key=lambda r: (r["event_time"], *R.seq(r)))
        values = [r["pm25"] for r in readings]
        if min(values) == max(values):
            continue
        m = math.fsum(values) / len(values)
        s = math.sqrt(math.fsum((v - m) ** 2 for v in values) / len(values))
        for direction, sign in (("up", 1), ("down", -1)):
            level, run = 0.0, None
            for r in readings:
                level = max(0.0, level + sign * max(-3.0, min(3.0, (r["pm25"] - m) / s)) - 0.5)
                if level <= 5:
                    run = None
                    continue
                if run is None:
                    run = {"sensor_id": sensor, "direction": direction, "first_time": r["event_time"], "readings": 0, "peak": 0.0}
                    run |= {"partition": r["partition"], "offset": r["offset"]}
                    expected.append(run)
                run["last_time"], run["readings"], run["peak"] = r["event_time"], run["readings"] + 1, max(run["peak"], level)
    assert expected
    assert_rows(jobs.pm25_drift_episodes(spark, folder), expected, ["direction", "partition", "offset"], rel=1e-7)


@pytest.mark.parametrize("options", [{}, {"most_rows": 10, "task_rows": 1000}])
def test_level_at_the_limit_is_no_drift(spark, options):
    """Two spikes, cut to 3 deviations each, raise the sum to 5 and not above, whatever was summed before."""
    t0 = dt.datetime(2024, 1, 1, 10)
    rows = [
        (f"s{n}", t0 + dt.timedelta(seconds=40 * k), t0, 0, 100 * n + k, 1000.0 if k in (1, 2) else 10.0 + n * (k == 0))
        for n in range(160) for k in range(40)
    ]
    schema = "sensor_id string, event_time timestamp_ntz, log_ts timestamp, partition int, offset long, pm25 double"
    assert drift.pm25_drift_episodes(spark.createDataFrame(rows, schema), **options).collect() == []


def _similarities(series):
    """All pairs' similarities, sensors by sensors, from {sensor: {day: mean}}."""
    days = sorted({d for s in series.values() for d in s})
    matrix = np.zeros((len(series), len(days)))
    for row, means in enumerate(series.values()):
        average = sum(means.values()) / len(means)
        for day, mean in means.items():
            matrix[row, days.index(day)] = mean - average
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    alike = matrix @ matrix.T
    np.fill_diagonal(alike, -2)
    return alike


@pytest.mark.parametrize("scale", SCALES)
def test_closest_companion_sensors(spark, scale):
    folder = data_dir(scale)
    values = defaultdict(lambda: defaultdict(list))
    for r in R.readings(folder):
        if r["event_time"] and R.finite(r["pm25"]):
            values[r["sensor_id"]][r["event_time"].date()].append(r["pm25"])
    series = {s: {d: sum(v) / len(v) for d, v in days.items()} for s, days in values.items()}
    series = {s: m for s, m in series.items() if len(m) >= 14 and len(set(m.values())) > 1}
    alike, names = _similarities(series), list(series)
    got = {r["sensor_id"]: r for r in jobs.closest_companion_sensors(spark, folder).collect()}
    assert set(got) == set(series)
    for i, name in enumerate(names):
        row = got[name]
        assert math.isclose(row["similarity"], alike[i, names.index(row["companion"])], abs_tol=1e-9)
        assert row["shared_days"] == len(set(series[name]) & set(series[row["companion"]]))
        assert row["similarity"] >= alike[i].max() - 1e-9


def test_companions_among_many_sensors(spark):
    """Series made up for the test, of sensors that follow a few hundred common courses."""
    rng = np.random.default_rng(4)
    courses = rng.normal(size=(300, 28))
    means = courses[rng.integers(0, 300, 3000)] + 0.5 * rng.normal(size=(3000, 28))
    rows = [(f"s{i}", f"2024-01-{d + 1:02d}T10:00:00", float(v)) for i, course in enumerate(means) for d, v in enumerate(course)]
    readings = spark.createDataFrame(rows, "sensor_id string, t string, pm25 double").selectExpr("sensor_id", "CAST(t AS timestamp_ntz) AS event_time", "pm25")
    alike = _similarities({f"s{i}": dict(enumerate(course)) for i, course in enumerate(means)})
    got = {r["sensor_id"]: r["similarity"] for r in lookalikes.companions(readings, block=128).collect()}
    good = [got[f"s{i}"] >= alike[i].max() - 0.05 for i in range(len(means))]
    assert sum(good) >= 0.9 * len(good)


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


@pytest.mark.parametrize("scale", SCALES)
def test_confusable_sensor_ids(spark, scale):
    folder = data_dir(scale)
    groups = R.by_sensor(R.readings(folder))
    days = {s: {r["log_ts"].date() for r in g} for s, g in groups.items()}
    order = sorted(groups, key=lambda s: (len(groups[s]), s.encode()))
    expected = [
        {"rare_id": a, "common_id": b, "rare_messages": len(groups[a]), "common_messages": len(groups[b]), "shared_days": len(days[a] & days[b])}
        for i, a in enumerate(order)
        for b in order[i + 1 :]
        if _one_edit(a, b)
    ]
    assert expected
    assert_rows(jobs.confusable_sensor_ids(spark, folder), expected, ["rare_id", "common_id"])

"""Profile clusters and next-hour forecasts against brute-force computations."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np

from aerolog.operators import messages, models
from aerolog.plans import topic
from aerolog.sources.tables import read_messages
from tests import reference as R
from tests.conftest import data_dir


def _hourly(recs):
    h = defaultdict(list)
    for r in recs:
        if r["event_time"] is not None and R.finite(r["pm25"]):
            h[(r["sensor_id"], r["event_time"].replace(minute=0, second=0, microsecond=0))].append(r["pm25"])
    return {k: sum(v) / len(v) for k, v in h.items()}


def test_forecast_matches_least_squares(spark):
    folder = data_dir("sf0.01")
    hourly = _hourly(R.readings(folder))
    one, day = dt.timedelta(hours=1), dt.timedelta(hours=24)
    rows = [(y, hourly[(s, h - one)], hourly[(s, h - day)]) for (s, h), y in hourly.items()
            if (s, h - one) in hourly and (s, h - day) in hourly]
    a = np.array(rows)
    X = np.column_stack([np.ones(len(a)), a[:, 1], a[:, 2]])
    b, *_ = np.linalg.lstsq(X, a[:, 0], rcond=None)
    got = {r["sensor_id"]: r for r in topic.pm25_next_hour_forecast(spark, folder).collect()}
    per_sensor = defaultdict(dict)
    for (s, h), y in hourly.items():
        per_sensor[s][h] = y
    assert set(got) == set(per_sensor)
    for s, hs in per_sensor.items():
        last = max(hs)
        seasonal = hs.get(last - dt.timedelta(hours=23), sum(hs.values()) / len(hs))
        want = b[0] + b[1] * hs[last] + b[2] * seasonal
        assert got[s]["training_pairs"] == len(rows)
        assert got[s]["last_hour"] == last and got[s]["forecast_hour"] == last + one
        assert math.isclose(got[s]["forecast_pm25"], want, rel_tol=1e-6, abs_tol=1e-9)


def test_clusters_are_repeatable_and_complete(spark):
    folder = data_dir("sf0.01")
    first = {r["sensor_id"]: r for r in topic.sensor_profile_clusters(spark, folder).collect()}
    second = {r["sensor_id"]: r["cluster"] for r in topic.sensor_profile_clusters(spark, folder).collect()}
    timed = {r["sensor_id"] for r in R.readings(folder) if r["event_time"] is not None and R.finite(r["pm25"])}
    assert set(first) == timed
    assert {s: r["cluster"] for s, r in first.items()} == second
    assert all(0 <= r["cluster"] < 4 and r["distance"] >= 0 for r in first.values())
    assert len({r["cluster"] for r in first.values()}) > 1


def test_clustering_reads_the_topic_for_the_profiles_only(spark):
    rows = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    readings = messages.decode_readings(read_messages(spark, data_dir("sf0.001")))
    readings = readings.mapInArrow(counted, readings.schema)
    models.daily_profiles(readings).write.format("noop").mode("overwrite").save()
    for_profiles = rows.value
    models.sensor_profile_clusters(readings)
    assert 0 < rows.value <= 2 * for_profiles

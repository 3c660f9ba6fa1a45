"""Decoding undoes encoding, for generated readings (property test)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aerolog.operators import messages as M
from aerolog.schemas import READING_SCHEMA

metric = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))
text = st.text(min_size=1, max_size=30)
row = st.tuples(text, text, metric, metric, metric, metric, metric)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_decode_undoes_encode(spark, rows):
    t0 = dt.datetime(2024, 1, 1)
    data = [(*r, t0, 0, i) for i, r in enumerate(rows)]
    readings = spark.createDataFrame(data, READING_SCHEMA)
    messages = M.encode_readings(readings).selectExpr("'t' AS topic", "*")
    decoded = {r["offset"]: r for r in M.decode_valid(messages).collect()}
    assert len(decoded) == len(rows)
    for i, r in enumerate(rows):
        got = decoded[i]
        assert (got["sensor_id"], got["timestamp"]) == (r[0], r[1])
        assert [got[m] for m in ("temperature", "humidity", "pm25", "co2", "nox")] == list(r[2:])


def test_results_ignore_partition_count(spark):
    from aerolog.plans import table, topic
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    jobs = [topic.latest_readings, topic.late_arrivals, topic.sensor_sessions, table.cell_history]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(job(spark, folder).collect()) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]

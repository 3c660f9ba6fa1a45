"""The synthetic reading generator: ranges, repeatability, and its reference SQL."""

import duckdb
import pytest

from aerolog.plans import jobs
from aerolog.schemas import METRIC_RANGES
from aerolog.sources.generate import generate_readings
from tests.compare import assert_rows
from tests.conftest import data_dir


def test_values_in_range_and_independent_of_partitioning(spark):
    positions = spark.range(0, 5000).selectExpr("CAST(id % 3 AS INT) AS partition", "id AS offset")
    one = generate_readings(positions.coalesce(1)).collect()
    many = generate_readings(positions.repartition(7)).collect()
    assert sorted(one) == sorted(many)
    for r in one:
        for m, (lo, hi) in METRIC_RANGES.items():
            assert lo <= r[m] <= hi and abs(r[m] * 100 - round(r[m] * 100)) < 1e-6
        assert 1 <= int(r["sensor_id"].removeprefix("sensor_")) <= 100
    stamps = {r["offset"]: r["timestamp"] for r in one}
    assert stamps[0] == "2024-01-01T00:00:00" and stamps[1] == "2024-01-01T00:00:03"
    assert len({r["sensor_id"] for r in one}) == 100


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, scale):
    folder = data_dir(scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW messages AS SELECT * FROM read_parquet('{folder}/messages.parquet')")
    rel = con.sql(jobs.GENERATE_READINGS_SQL)
    expected = [dict(zip(rel.columns, row)) for row in rel.fetchall()]
    got = jobs.generate_readings(spark, folder)
    assert_rows(got, expected, ["partition", "offset"])

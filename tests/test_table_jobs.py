"""Cell-table, backfill and consumer-group jobs against their reference SQL in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from aerolog.operators import state
from aerolog.plans import jobs, table
from aerolog.sources.tables import read_cells
from tests import reference as R
from tests.compare import assert_rows
from tests.conftest import data_dir

TABLES = ("messages", "cells", "readings", "group_offsets")

# (job, reference SQL, key columns)
CASES = [
    (table.current_cells, table.CURRENT_CELLS_SQL, ["row_key", "family", "qualifier"]),
    (table.cell_history, table.CELL_HISTORY_SQL, ["row_key", "family", "qualifier", "partition", "offset"]),
    (table.cells_as_of, table.CELLS_AS_OF_SQL, ["row_key", "qualifier"]),
    (table.row_prefix_scan, table.ROW_PREFIX_SCAN_SQL, ["row_key", "qualifier"]),
    (table.point_lookup_hot_sensor, table.POINT_LOOKUP_HOT_SENSOR_SQL, ["qualifier", "partition", "offset"]),
    (table.cell_write_audit, table.CELL_WRITE_AUDIT_SQL, ["row_key", "partition", "offset"]),
    (table.sensor_history_wide, table.SENSOR_HISTORY_WIDE_SQL, ["row_key", "partition", "offset"]),
    (table.cells_to_readings, table.CELLS_TO_READINGS_SQL, ["sensor_id", "partition", "offset"]),
    (jobs.compact_cell_versions, jobs.COMPACT_CELL_VERSIONS_SQL, ["row_key", "family", "qualifier", "partition", "offset"]),
    (table.backfill_latest_readings, table.BACKFILL_LATEST_READINGS_SQL, ["sensor_id"]),
    (table.resume_positions, table.RESUME_POSITIONS_SQL, ["group_id", "partition"]),
    (table.consumer_lag, table.CONSUMER_LAG_SQL, ["group_id", "partition"]),
    (table.offset_rewinds, table.OFFSET_REWINDS_SQL, ["group_id", "partition", "commit_ts", "to_offset"]),
]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def run_sql(con, sql: str) -> list[dict]:
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, row)) for row in rel.fetchall()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql, key):
    folder = data_dir(scale)
    expected = run_sql(duck(folder), sql)
    assert_rows(job(spark, folder), expected, key)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_laid_out_table_gives_current_cells_without_a_shuffle(spark, scale):
    newest = {}
    for c in R.rows(data_dir(scale), "cells"):
        c["log_ts"] = R.utc_naive(c["log_ts"])
        key = (c["row_key"], c["family"], c["qualifier"])
        newest[key] = max(newest.get(key, c), c, key=R.seq)
    current = jobs.lay_out_cell_table(spark, data_dir(scale))
    assert "Exchange" not in current._jdf.queryExecution().executedPlan().toString()
    assert_rows(current, list(newest.values()), ["row_key", "family", "qualifier"])


def test_versions_of_busy_rows_split_by_hour(spark):
    cells = read_cells(spark, data_dir("sf0.001"))
    whole, split = (sorted(map(repr, state.cell_history(cells.union(cells), most_rows=most).collect())) for most in (10**9, 5))
    assert whole == split and len(whole) == cells.distinct().count()

"""Jobs over the cell table, the backfill and the consumer-group log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.functions.timetext import iso_wall_clock
from aerolog.operators import offsets, state
from aerolog.schemas import DECODED_COLUMNS
from aerolog.session import apply_required_conf
from aerolog.sources.tables import read_cells, read_group_offsets, read_messages, read_readings

# Instant for the point-in-time view of the table.
AS_OF = "2026-02-21 00:00:00"
# Row-key prefix for the prefix scan.
ROW_PREFIX = "sensor_12"
# The busiest sensor, for the single-row history lookup.
HOT_ROW_KEY = "sensor_7"


def _cells(spark: SparkSession, root: str) -> DataFrame:
    apply_required_conf(spark)
    return read_cells(spark, root)


def cell_history(spark: SparkSession, root: str) -> DataFrame:
    return state.cell_history(_cells(spark, root))


def current_cells(spark: SparkSession, root: str) -> DataFrame:
    return state.current_cells(_cells(spark, root))


def cells_as_of(spark: SparkSession, root: str) -> DataFrame:
    return state.cells_as_of(_cells(spark, root), AS_OF)


def row_prefix_scan(spark: SparkSession, root: str) -> DataFrame:
    return state.row_prefix_scan(_cells(spark, root), ROW_PREFIX)


def point_lookup_hot_sensor(spark: SparkSession, root: str) -> DataFrame:
    return state.point_lookup(_cells(spark, root), HOT_ROW_KEY)


def sensor_history_wide(spark: SparkSession, root: str) -> DataFrame:
    return state.sensor_history_wide(_cells(spark, root))


def cell_write_audit(spark: SparkSession, root: str) -> DataFrame:
    return state.cell_write_audit(_cells(spark, root))


def cells_to_readings(spark: SparkSession, root: str) -> DataFrame:
    return state.cells_to_readings(_cells(spark, root))


def backfill_latest_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's latest backfill row by the gateway log's own position."""
    apply_required_conf(spark)
    readings = read_readings(spark, root).where(F.col("sensor_id").isNotNull())
    readings = readings.withColumn("event_time", iso_wall_clock(F.col("timestamp")))
    return state.latest_readings(readings).select(*DECODED_COLUMNS)


def resume_positions(spark: SparkSession, root: str) -> DataFrame:
    apply_required_conf(spark)
    return offsets.resume_positions(read_group_offsets(spark, root), read_messages(spark, root)).drop(
        "high"
    )


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    apply_required_conf(spark)
    return offsets.consumer_lag(read_group_offsets(spark, root), read_messages(spark, root))


def offset_rewinds(spark: SparkSession, root: str) -> DataFrame:
    apply_required_conf(spark)
    return offsets.offset_rewinds(read_group_offsets(spark, root))


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what the jobs above return; the tests compare each job with it. It
# uses whole-group windows where the jobs split hot keys.

# Arrival order of a cell or message: (log_ts, partition, offset).
_NEWEST_FIRST = 'log_ts DESC, "partition" DESC, "offset" DESC'

CURRENT_CELLS_SQL = f"""
SELECT row_key, family, qualifier, value, log_ts, "partition", "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                   ORDER BY {_NEWEST_FIRST}) AS rn
      FROM (SELECT DISTINCT * FROM cells))
WHERE rn = 1
"""

CELL_HISTORY_SQL = f"""
SELECT row_key, family, qualifier, value, log_ts, "partition", "offset",
       CAST(row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY {_NEWEST_FIRST}) AS INTEGER) AS version
FROM (SELECT DISTINCT * FROM cells)
"""

CELLS_AS_OF_SQL = f"""
SELECT row_key, qualifier, value, log_ts, "partition", "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY row_key, qualifier ORDER BY {_NEWEST_FIRST}) AS rn
      FROM (SELECT DISTINCT * FROM cells WHERE log_ts < TIMESTAMPTZ '2026-02-21 00:00:00+00'))
WHERE rn = 1
"""

ROW_PREFIX_SCAN_SQL = f"""
SELECT row_key, qualifier, value, log_ts, "partition", "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY row_key, qualifier ORDER BY {_NEWEST_FIRST}) AS rn
      FROM (SELECT DISTINCT * FROM cells WHERE starts_with(row_key, 'sensor_12')))
WHERE rn = 1
"""

POINT_LOOKUP_HOT_SENSOR_SQL = f"""
SELECT qualifier, value, log_ts, "partition", "offset",
       CAST(row_number() OVER (PARTITION BY qualifier ORDER BY {_NEWEST_FIRST}) AS INTEGER) AS version
FROM (SELECT DISTINCT * FROM cells WHERE row_key = 'sensor_7')
"""

CELL_WRITE_AUDIT_SQL = """
SELECT row_key, "partition", "offset", count(*) AS cell_rows,
       CAST(count(DISTINCT qualifier) FILTER (WHERE qualifier IN
            ('timestamp', 'temperature', 'humidity', 'pm25', 'co2', 'nox')) AS INTEGER) AS qualifiers,
       CAST(count(DISTINCT qualifier) FILTER (WHERE qualifier NOT IN
            ('timestamp', 'temperature', 'humidity', 'pm25', 'co2', 'nox')) AS INTEGER) AS other_qualifiers
FROM cells
GROUP BY row_key, "partition", "offset"
HAVING NOT (cell_rows = 6 AND qualifiers = 6 AND other_qualifiers = 0)
"""

_WIDE_WRITES = """
SELECT row_key, "partition", "offset", max(log_ts) AS log_ts,
       max(CASE WHEN qualifier = 'timestamp' THEN value END) AS "timestamp",
       max(CASE WHEN qualifier = 'temperature' THEN value END) AS temperature,
       max(CASE WHEN qualifier = 'humidity' THEN value END) AS humidity,
       max(CASE WHEN qualifier = 'pm25' THEN value END) AS pm25,
       max(CASE WHEN qualifier = 'co2' THEN value END) AS co2,
       max(CASE WHEN qualifier = 'nox' THEN value END) AS nox
FROM (SELECT DISTINCT * FROM cells)
GROUP BY row_key, "partition", "offset"
"""

SENSOR_HISTORY_WIDE_SQL = f"""
SELECT row_key, "partition", "offset", log_ts,
       CAST(row_number() OVER (PARTITION BY row_key ORDER BY {_NEWEST_FIRST}) AS INTEGER) AS version,
       "timestamp", temperature, humidity, pm25, co2, nox
FROM ({_WIDE_WRITES})
"""

# Plain decimal or exponent number with optional sign; ISO-8601 wall clock with optional zone.
_NUMBER = r"'^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'"
_ISO = r"'^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}:\d{2})?$'"


def _num(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {_NUMBER}) THEN TRY_CAST({col} AS DOUBLE) END"


def _iso(col: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({col}, {_ISO}, 1), '') AS TIMESTAMP)"


CELLS_TO_READINGS_SQL = f"""
SELECT row_key AS sensor_id, "timestamp",
       {_num('temperature')} AS temperature, {_num('humidity')} AS humidity,
       {_num('pm25')} AS pm25, {_num('co2')} AS co2, {_num('nox')} AS nox,
       {_iso('"timestamp"')} AS event_time, log_ts, "partition", "offset"
FROM ({_WIDE_WRITES})
"""

BACKFILL_LATEST_READINGS_SQL = f"""
SELECT sensor_id, "timestamp", temperature, humidity, pm25, co2, nox,
       {_iso('"timestamp"')} AS event_time, log_ts, "partition", "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY {_NEWEST_FIRST}) AS rn
      FROM (SELECT DISTINCT * FROM readings WHERE sensor_id IS NOT NULL))
WHERE rn = 1
"""

_LATEST_COMMITS = """
SELECT group_id, "partition",
       arg_max(committed_offset, (commit_ts, committed_offset)) AS committed
FROM group_offsets GROUP BY group_id, "partition"
"""

_POSITIONS = f"""
SELECT g.group_id, b."partition", c.committed, b.low, b.high,
       coalesce(c.committed BETWEEN b.low AND b.high, false) AS in_range
FROM (SELECT DISTINCT group_id FROM group_offsets) g
CROSS JOIN (SELECT "partition", min("offset") AS low, max("offset") + 1 AS high
            FROM messages GROUP BY "partition") b
LEFT JOIN ({_LATEST_COMMITS}) c ON c.group_id = g.group_id AND c."partition" = b."partition"
"""

RESUME_POSITIONS_SQL = f"""
SELECT group_id, "partition", committed,
       CASE WHEN in_range THEN committed ELSE low END AS start_offset,
       NOT in_range AS reset
FROM ({_POSITIONS})
"""

CONSUMER_LAG_SQL = f"""
SELECT group_id, "partition", CASE WHEN in_range THEN committed ELSE low END AS start_offset,
       high AS end_offset, high - CASE WHEN in_range THEN committed ELSE low END AS lag
FROM ({_POSITIONS})
"""

OFFSET_REWINDS_SQL = """
SELECT group_id, "partition", commit_ts, from_offset, committed_offset AS to_offset
FROM (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, "partition"
                                            ORDER BY commit_ts, committed_offset) AS from_offset
      FROM (SELECT DISTINCT group_id, "partition", commit_ts, committed_offset FROM group_offsets))
WHERE committed_offset < from_offset
"""

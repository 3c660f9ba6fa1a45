"""Synthetic sensor readings, as the producer invents them, for a table of positions.

Each (partition, offset) gives one reading; each partition acts as one
producer sending a reading every ``step`` seconds. Values come from a hash of
(seed, field, position), not from a random stream, so a run repeats exactly
whatever the partitioning, and any engine with MD5 can recompute it: ``h`` is
the first eight hex digits of ``md5("<seed>:<field>:<partition>:<offset>")``
read as an integer.

* ``sensor_id`` is ``sensor_<n>`` with n in 1..sensors.
* ``timestamp`` is ``start + offset * step`` as ISO-8601 text without zone,
  omitting a zero fraction as Python's ``isoformat`` does.
* Metrics are whole hundredths drawn uniformly from the producer's ranges:
  temperature 15-35, humidity 30-90, pm25 5-50, co2 300-800, nox 0-100.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolog.schemas import METRIC_RANGES

GENERATED_START = "2024-01-01 00:00:00"


def field_hash(seed: int, name: str, partition: Column, offset: Column) -> Column:
    key = F.concat(F.lit(f"{seed}:{name}:"), partition.cast("string"), F.lit(":"), offset.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")


def generate_readings(
    positions: DataFrame,
    sensors: int = 100,
    start: str = GENERATED_START,
    step_seconds: int = 3,
    seed: int = 42,
) -> DataFrame:
    """One synthetic reading per row of ``positions`` (columns partition, offset).

    ``log_ts`` is the reading's own time, read as UTC.
    """
    p, o = F.col("partition"), F.col("offset")
    when = F.timestamp_add("SECOND", o * step_seconds, F.lit(start).cast("timestamp_ntz"))
    text = F.regexp_replace(F.date_format(when, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), r"\.000000$", "")
    metrics = []
    for name, (lo, hi) in METRIC_RANGES.items():
        span = int(round((hi - lo) * 100)) + 1
        hundredths = int(round(lo * 100)) + F.pmod(field_hash(seed, name, p, o), F.lit(span))
        metrics.append((hundredths / 100.0).alias(name))
    sensor = F.pmod(field_hash(seed, "sensor_id", p, o), F.lit(sensors)) + 1
    return positions.select(
        F.concat(F.lit("sensor_"), sensor.cast("string")).alias("sensor_id"),
        text.alias("timestamp"),
        *metrics,
        when.cast("timestamp").alias("log_ts"),
        p.alias("partition"),
        o.alias("offset"),
    )

"""Sensors whose level drifts away from the usual one for a while."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolog.functions.timetext import wall_clock_micros
from aerolog.operators import ordered
from aerolog.operators.timeseries import finite

ORDER = ["event_time", "log_ts", "partition", "offset"]
# The sign with which a deviation counts in each direction.
DIRECTIONS = {"up": 1, "down": -1}
UNIT = 2.0**34


def pm25_drift_episodes(
    readings: DataFrame,
    slack: float = 0.5,
    limit: float = 5.0,
    most: float = 3.0,
    chunk_us: int = ordered.HOUR_US,
    most_rows: int = 100_000,
    task_rows: int = 500_000,
) -> DataFrame:
    """Runs of readings in which a cumulative sum of a sensor's deviations lies above ``limit``.

    A deviation is a reading's distance from the sensor's mean in standard
    deviations, at most ``most``. Per direction, the sum adds each deviation
    less ``slack`` and never falls below 0. With S the plain running sum, that is

        max(S - lowest S so far in the chunk, carry + S)

    so each hour of a sensor with more than ``most_rows`` readings is scanned
    alone, and only its plain sum and lowest value cross to later hours. Other
    sensors are one chunk. A reading is one row for both directions, and a task
    scans about ``task_rows`` of them however many there are. Steps are summed as
    whole multiples of 1 / ``UNIT``, so no rounding moves a level across ``limit``.
    """
    timed = readings.select("sensor_id", *ORDER, finite("pm25").alias("pm25")).where("event_time IS NOT NULL AND pm25 IS NOT NULL")
    # Written once: the levels and the rows both read it.
    timed = timed.checkpoint(eager=True)
    levels = timed.groupBy("sensor_id").agg(
        F.avg("pm25").alias("_m"), F.stddev_pop("pm25").alias("_s"), F.min("pm25").alias("_lo"), F.max("pm25").alias("_hi"), F.count(F.lit(1)).alias("_n")
    )
    levels = levels.where("_lo < _hi").select("sensor_id", "_m", "_s", (F.col("_n") > most_rows).alias("_busy"))
    z = F.greatest(F.lit(-most), F.least(F.lit(most), (F.col("pm25") - F.col("_m")) / F.col("_s")))
    chunk = F.when(F.col("_busy"), F.floor(wall_clock_micros(F.col("event_time")) / chunk_us))
    # Hashing the levels spares sorting all readings by sensor.
    rows = timed.join(levels.hint("shuffle_hash"), "sensor_id").select("sensor_id", *ORDER, chunk.alias("_chunk"), z.alias("_z"))
    rows = rows.select("sensor_id", *ORDER, "_chunk", *(F.round((sign * F.col("_z") - slack) * UNIT).cast("long").alias(f"_{d}_step") for d, sign in DIRECTIONS.items()))
    rows = ordered.spread_by(rows, ["sensor_id", "_chunk"], timed.count(), task_rows)

    scan = Window.partitionBy("sensor_id", "_chunk").orderBy(*ORDER)
    so_far = scan.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("*", *(F.sum(f"_{d}_step").over(so_far).alias(f"_{d}_sum") for d in DIRECTIONS))
    rows = rows.select("*", *(F.min(f"_{d}_sum").over(so_far).alias(f"_{d}_lowest") for d in DIRECTIONS))
    carries = _carries(rows.where("_chunk IS NOT NULL"))
    rows = rows.join(carries, ["sensor_id", "_chunk"], "left").fillna(0, [f"_{d}_carry" for d in DIRECTIONS])
    rows = rows.select("sensor_id", *ORDER, "_chunk", *(f"_{d}_carry" for d in DIRECTIONS), *(_level(d).alias(f"_{d}") for d in DIRECTIONS))
    before = {d: F.coalesce(F.lag(f"_{d}").over(scan), F.col(f"_{d}_carry") / UNIT) for d in DIRECTIONS}
    rows = rows.select("*", *(before[d].alias(f"_{d}_before") for d in DIRECTIONS))
    both = [F.struct(F.lit(d).alias("direction"), F.col(f"_{d}").alias("_level"), F.col(f"_{d}_before").alias("_previous")) for d in DIRECTIONS]
    above = F.filter(F.array(*both), lambda x: x["_level"] > limit)
    rows = rows.select("sensor_id", *ORDER, "_chunk", F.inline(above))

    # Every reading of a run gets the run's first one.
    keys = ["sensor_id", "direction"]
    first = F.when(F.col("_previous") <= limit, F.struct(*ORDER))
    runs = ordered.running_max_start(rows.withColumn("_first", first), keys, "_chunk", ORDER, "_first", "_run")
    return runs.groupBy(*keys, "_run").agg(
        F.max("event_time").alias("last_time"), F.count(F.lit(1)).alias("readings"), F.max("_level").alias("peak")
    ).select(*keys, F.col("_run.event_time").alias("first_time"), "last_time", "readings", "peak", "_run.partition", "_run.offset")


def _level(direction: str) -> Column:
    total = F.col(f"_{direction}_sum")
    return F.greatest(total - F.col(f"_{direction}_lowest"), F.col(f"_{direction}_carry") + total) / UNIT


def _carries(rows: DataFrame) -> DataFrame:
    """Per direction the sum at each chunk's start: the plain sum of all chunks before it, less its lowest value or 0."""
    sums = [F.sum(f"_{d}_step").alias(f"_{d}_all") for d in DIRECTIONS]
    chunks = rows.groupBy("sensor_id", "_chunk").agg(*sums, *(F.min(f"_{d}_sum").alias(f"_{d}_lowest_sum") for d in DIRECTIONS))
    before = Window.partitionBy("sensor_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)

    def earlier(column: Column) -> Column:
        return F.coalesce(column.over(before), F.lit(0))

    chunks = chunks.select("*", *(earlier(F.sum(f"_{d}_all")).alias(f"_{d}_start") for d in DIRECTIONS))
    chunks = chunks.select("*", *((F.col(f"_{d}_start") + F.col(f"_{d}_lowest_sum")).alias(f"_{d}_low") for d in DIRECTIONS))
    carry = {d: F.col(f"_{d}_start") - F.least(earlier(F.min(f"_{d}_low")), F.lit(0)) for d in DIRECTIONS}
    return chunks.select("sensor_id", "_chunk", *(carry[d].alias(f"_{d}_carry") for d in DIRECTIONS))

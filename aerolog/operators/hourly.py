"""One cleaned hourly history of the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.functions.rowkeys import repaired_keys
from aerolog.functions.timetext import wall_clock_micros
from aerolog.operators.ordered import HOUR_US
from aerolog.operators.stats import exact_median
from aerolog.operators.timeseries import event_hour
from aerolog.schemas import METRICS

# Metrics that can't be below 0, and their highest possible value.
NOT_NEGATIVE = {"humidity": 100.0, "pm25": None, "co2": None, "nox": None}


def repaired_readings(history: DataFrame) -> DataFrame:
    """The readings under their repaired sensor ids; all but the last of those equal in id and time are marked ``repeated``."""
    named = history.withColumn("sent_id", F.col("sensor_id"))
    # Visible ASCII without capitals needs no repair, which spares most readings the way through Python.
    regular = F.col("sensor_id").rlike(r"\A[!-@\[-~]+\z")
    repaired = named.where(~regular).withColumn("sensor_id", repaired_keys(F.col("sensor_id"))).where("sensor_id != ''")
    named = named.where(regular).unionByName(repaired)
    last = Window.partitionBy("event_time", "sensor_id").orderBy(*(F.desc(c) for c in ("log_ts", "source", "partition", "offset")))
    return named.withColumn("repeated", F.row_number().over(last) > 1)


def _possible(metric: str):
    value = F.col(metric)
    if metric not in NOT_NEGATIVE:
        return F.lit(True)
    most = NOT_NEGATIVE[metric]
    return (value >= 0) if most is None else value.between(0, most)


def left_out(readings: DataFrame) -> DataFrame:
    """Repeated readings, and the impossible values of others, each with its reason."""
    reason = [F.when(F.col("repeated"), F.struct(F.lit("repeated").alias("reason"), F.lit(None).cast("string").alias("metric"), F.lit(None).cast("double").alias("value")))]
    for metric in METRICS:
        found = F.struct(F.lit("impossible").alias("reason"), F.lit(metric).alias("metric"), F.col(metric).alias("value"))
        reason.append(F.when(~F.col("repeated") & ~_possible(metric), found))
    return readings.select("source", "partition", "offset", "sent_id", "sensor_id", "event_time", F.inline(F.array_compact(F.array(*reason))))


def hourly_history(readings: DataFrame) -> DataFrame:
    """Per sensor and hour: the number of readings and the mean of each metric, with skewed clocks set right.

    ``clock_shift_hours`` is the median delay between event and arrival in
    whole hours; it is added to the sensor's event times.
    """
    kept = readings.where("NOT repeated")
    delay = F.unix_micros("log_ts") - wall_clock_micros(F.col("event_time"))
    shifts = exact_median(kept.select("sensor_id", delay.cast("double").alias("delay")), ["sensor_id"], "delay")
    shifts = shifts.select("sensor_id", F.round(F.col("median") / HOUR_US).cast("int").alias("clock_shift_hours"))
    moved = kept.join(shifts, "sensor_id").withColumn("event_time", F.expr("event_time + clock_shift_hours * INTERVAL '1' HOUR"))
    means = [F.avg(F.when(_possible(m), F.col(m))).alias(m) for m in METRICS]
    hours = moved.groupBy("sensor_id", event_hour().alias("hour")).agg(F.count(F.lit(1)).alias("readings"), *means, F.max("clock_shift_hours").alias("clock_shift_hours"))
    return hours.select("sensor_id", "hour", "readings", *METRICS, "clock_shift_hours")

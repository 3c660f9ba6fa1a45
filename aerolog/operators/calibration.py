"""Calibrating sensors against a reference station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.operators.timeseries import event_hour, finite


def hourly_pm25(readings: DataFrame) -> DataFrame:
    """Mean PM2.5 per sensor and event hour, of the readings that have both."""
    timed = readings.select("sensor_id", event_hour().alias("hour"), finite("pm25").alias("pm25"))
    timed = timed.where(F.col("hour").isNotNull() & F.col("pm25").isNotNull())
    return timed.groupBy("sensor_id", "hour").agg(F.avg("pm25").alias("pm25"))


def fit_to_reference(hourly: DataFrame, reference: str, min_span: float = 1e-6) -> DataFrame:
    """Per other sensor the least-squares line reference = a + b * sensor over their shared hours.

    Columns: sensor_id, a, b, shared_hours. ``a`` and ``b`` are null when the
    sensor's means in shared hours span less than ``min_span`` or none is
    shared. The reference side has one row per hour of the time span.
    """
    is_reference = F.col("sensor_id") == reference
    truth = hourly.where(is_reference).select("hour", F.col("pm25").alias("truth"))
    paired = hourly.where(~is_reference).join(truth, "hour", "left")
    x, y = F.when(F.col("truth").isNotNull(), F.col("pm25")), F.col("truth")
    moments = paired.groupBy("sensor_id").agg(
        F.count(y).alias("shared_hours"),
        (F.max(x) - F.min(x)).alias("_span"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.var_pop(x).alias("_vx"),
        F.covar_pop(x, y).alias("_cxy"),
    )
    b = F.when(F.col("_span") >= min_span, F.col("_cxy") / F.col("_vx"))
    return moments.select("sensor_id", (F.col("_my") - b * F.col("_mx")).alias("a"), b.alias("b"), "shared_hours")


def calibrate(hourly: DataFrame, fits: DataFrame) -> DataFrame:
    """The hourly means of every fitted sensor with their calibrated value (null without a line)."""
    return hourly.join(fits, "sensor_id").select(
        "sensor_id", "hour", "pm25", (F.col("a") + F.col("b") * F.col("pm25")).alias("calibrated")
    )

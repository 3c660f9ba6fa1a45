"""The typed backfill from the legacy gateway: cleaning it and moving it into the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.functions.timetext import iso_wall_clock
from aerolog.schemas import DECODED_COLUMNS, METRICS, READING_SCHEMA


def with_backfill_reason(readings: DataFrame) -> DataFrame:
    """Distinct backfill rows with ``event_time`` and a rejection ``reason`` (null when kept).

    ``bad_sensor_id`` for a null or empty sensor id, else ``bad_timestamp``
    when the timestamp is null or not an ISO-8601 wall clock.
    """
    distinct = readings.select(*READING_SCHEMA.fieldNames()).distinct()
    timed = distinct.withColumn("event_time", iso_wall_clock(F.col("timestamp")))
    reason = (
        F.when(F.col("sensor_id").isNull() | (F.col("sensor_id") == ""), "bad_sensor_id")
        .when(F.col("event_time").isNull(), "bad_timestamp")
    )
    return timed.withColumn("reason", reason)


def clean_backfill(checked: DataFrame) -> DataFrame:
    """Kept rows of ``with_backfill_reason``, NaN metrics turned into null."""
    kept = checked.where(F.col("reason").isNull())
    return kept.select(
        "sensor_id",
        "timestamp",
        *[F.when(~F.isnan(m), F.col(m)).alias(m) for m in METRICS],
        "event_time",
        "log_ts",
        "partition",
        "offset",
    ).select(*DECODED_COLUMNS)


def rejected_backfill(checked: DataFrame) -> DataFrame:
    """Rejected rows of ``with_backfill_reason`` with their reason."""
    return checked.where(F.col("reason").isNotNull()).select(*READING_SCHEMA.fieldNames(), "reason")

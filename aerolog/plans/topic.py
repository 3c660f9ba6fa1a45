"""Jobs over the topic as landed (``messages``) and the readings decoded from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolog.operators import messages as msg
from aerolog.operators import models, quality, sketches, state, stats, timeseries
from aerolog.session import apply_required_conf
from aerolog.sources.tables import read_messages


def _messages(spark: SparkSession, root: str) -> DataFrame:
    apply_required_conf(spark)
    return read_messages(spark, root)


def _readings(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages decoded, one row per topic position."""
    return msg.decode_readings(_messages(spark, root))


def _arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages decoded, copies of a position kept (for idempotent aggregates)."""
    return msg.decode_valid(_messages(spark, root))


def decode_readings(spark: SparkSession, root: str) -> DataFrame:
    return _readings(spark, root)


def to_wide_rows(spark: SparkSession, root: str) -> DataFrame:
    return msg.to_wide_rows(_messages(spark, root))


def latest_readings(spark: SparkSession, root: str) -> DataFrame:
    return state.latest_readings(_arrivals(spark, root))


def newest_readings_by_event_time(spark: SparkSession, root: str) -> DataFrame:
    return state.newest_readings_by_event_time(_arrivals(spark, root))


def dedup_readings(spark: SparkSession, root: str) -> DataFrame:
    return state.dedup_readings(_arrivals(spark, root))


def stale_overwrites(spark: SparkSession, root: str) -> DataFrame:
    return state.stale_overwrites(_arrivals(spark, root))


def reason_counts_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return quality.reason_counts_by_hour(_messages(spark, root))


def partition_throughput_hourly(spark: SparkSession, root: str) -> DataFrame:
    return quality.partition_throughput_hourly(_messages(spark, root))


def oversized_messages(spark: SparkSession, root: str) -> DataFrame:
    return quality.oversized_messages(_messages(spark, root))


def irregular_sensor_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.irregular_sensor_ids(_messages(spark, root))


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.range_violations(_readings(spark, root))


def schema_drift_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.schema_drift_keys(_messages(spark, root))


def field_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.field_quality_profile(_messages(spark, root))


def duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_payloads(_messages(spark, root))


def partition_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.partition_summary(_messages(spark, root))


def hourly_sensor_averages(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.hourly_sensor_averages(_readings(spark, root))


def daily_sensor_summary(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.daily_sensor_summary(_readings(spark, root))


def pm25_daily_exceedances(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.pm25_daily_exceedances(_readings(spark, root))


def exceedance_streaks(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.exceedance_streaks(_readings(spark, root))


def pm25_aqi_daily(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.pm25_aqi_daily(_readings(spark, root))


def rolling_24h_pm25(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.rolling_24h_pm25(_readings(spark, root))


def hourly_gap_filled_pm25(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.hourly_gap_filled_pm25(_readings(spark, root))


def time_weighted_daily_pm25(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.time_weighted_daily_pm25(_readings(spark, root))


def ewma_pm25(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.ewma_pm25(_arrivals(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.late_arrivals(_arrivals(spark, root))


def sensor_outages(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.sensor_outages(_arrivals(spark, root))


def sensor_sessions(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.sensor_sessions(_arrivals(spark, root))


def sensor_activity(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.sensor_activity(_readings(spark, root))


def stale_sensors(spark: SparkSession, root: str) -> DataFrame:
    messages = _messages(spark, root)
    return timeseries.stale_sensors(msg.decode_valid(messages), messages)


def clock_skew_sensors(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.clock_skew_sensors(_readings(spark, root))


def arrival_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.arrival_delay_quantiles(_readings(spark, root))


def metric_correlations(spark: SparkSession, root: str) -> DataFrame:
    return stats.metric_correlations(_readings(spark, root))


def zscore_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return stats.zscore_anomalies(_readings(spark, root))


def pm25_trend_per_sensor(spark: SparkSession, root: str) -> DataFrame:
    return stats.pm25_trend_per_sensor(_readings(spark, root))


def pm25_weather_regression(spark: SparkSession, root: str) -> DataFrame:
    return stats.pm25_weather_regression(_readings(spark, root))


def hourly_fleet_median_pm25(spark: SparkSession, root: str) -> DataFrame:
    return stats.hourly_fleet_median_pm25(_readings(spark, root))


def approx_hourly_pm25_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_hourly_pm25_quantiles(_readings(spark, root))


def approx_distinct_sensors_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_distinct_sensors_per_hour(_readings(spark, root))


def hot_sensors(spark: SparkSession, root: str) -> DataFrame:
    return stats.hot_sensors(_readings(spark, root))


def approx_top_sensors(spark: SparkSession, root: str) -> DataFrame:
    """The twenty sensors with most valid messages, from a bounded-memory Misra-Gries summary."""
    return sketches.top_frequent(_readings(spark, root), "sensor_id", 20)


def top_polluted_sensors(spark: SparkSession, root: str) -> DataFrame:
    return stats.top_polluted_sensors(_readings(spark, root))


def daily_co2_rank(spark: SparkSession, root: str) -> DataFrame:
    return stats.daily_co2_rank(_readings(spark, root))


def sensor_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.sensor_profile_clusters(_readings(spark, root))


def pm25_next_hour_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.pm25_next_hour_forecast(_readings(spark, root))

"""Time-series views of decoded readings: windows, rollups, gaps, sessions.

Readings are valid messages decoded (``aerolog.operators.messages``). The
ordered scans (EWMA, late arrivals, outages, sessions) accept readings that
still hold copies of a position and drop them inside their own partitioning;
the other views expect one row per position (``decode_readings``). Aggregations group by (sensor, time bucket) with partial
aggregation, so a busy sensor is reduced map-side. Ordered scans per sensor
go through ``aerolog.operators.ordered``, which splits a sensor's history into
time chunks instead of sending it to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolog.functions.timetext import wall_clock_micros
from aerolog.operators import ordered
from aerolog.schemas import METRICS

ARRIVAL = ["log_ts", "partition", "offset"]


def finite(c: str | Column) -> Column:
    """The value unless it is NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def event_hour(col: str = "event_time") -> Column:
    return F.date_trunc("hour", F.col(col)).cast("timestamp_ntz")


def event_day(col: str = "event_time") -> Column:
    return F.to_date(F.col(col))


def hourly_sensor_averages(readings: DataFrame) -> DataFrame:
    """Per sensor and event hour (tumbling one-hour windows): count and metric means."""
    timed = readings.where(F.col("event_time").isNotNull())
    return timed.groupBy("sensor_id", event_hour().alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"), *[F.avg(finite(m)).alias(m) for m in METRICS]
    )


def daily_sensor_summary(readings: DataFrame) -> DataFrame:
    """Per sensor and event day: count, metric means, and the day's PM2.5 and CO2 peaks."""
    timed = readings.where(F.col("event_time").isNotNull())
    return timed.groupBy("sensor_id", event_day().alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.avg(m).alias(m) for m in METRICS],
        F.max("pm25").alias("pm25_max"),
        F.max("co2").alias("co2_max"),
    )


def daily_pm25_means(readings: DataFrame) -> DataFrame:
    """Per sensor and event day: mean of the non-null PM2.5 values and their count."""
    timed = readings.where(F.col("event_time").isNotNull() & F.col("pm25").isNotNull())
    return timed.groupBy("sensor_id", event_day().alias("day")).agg(
        F.avg("pm25").alias("mean_pm25"), F.count("pm25").alias("readings")
    )


def pm25_daily_exceedances(readings: DataFrame, limit: float = 15.0) -> DataFrame:
    """Sensor-days whose mean PM2.5 exceeds the 24-hour guideline (15 by default)."""
    return daily_pm25_means(readings).where(F.col("mean_pm25") > limit)


def exceedance_streaks(readings: DataFrame, limit: float = 15.0) -> DataFrame:
    """Maximal runs of consecutive calendar days that are all exceedance days.

    Gaps-and-islands: consecutive days minus their rank share one anchor. The
    window holds one row per exceedance day of a sensor, bounded by the span.
    """
    days = pm25_daily_exceedances(readings, limit).select("sensor_id", "day")
    w = Window.partitionBy("sensor_id").orderBy("day")
    anchored = days.withColumn("_anchor", F.date_sub(F.col("day"), F.row_number().over(w)))
    return anchored.groupBy("sensor_id", "_anchor").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days"),
    ).drop("_anchor")


# Daily PM2.5 index breakpoints: (C_lo, C_hi, I_lo, I_hi, category).
AQI_BREAKPOINTS = (
    (0.0, 9.0, 0, 50, "Good"),
    (9.1, 35.4, 51, 100, "Moderate"),
    (35.5, 55.4, 101, 150, "Unhealthy for Sensitive Groups"),
    (55.5, 125.4, 151, 200, "Unhealthy"),
    (125.5, 225.4, 201, 300, "Very Unhealthy"),
    (225.5, 325.4, 301, 500, "Hazardous"),
)


def pm25_aqi_daily(readings: DataFrame) -> DataFrame:
    """Each sensor-day's 0-500 pollution index and category from its mean PM2.5.

    The mean is truncated to one decimal (negatives count as 0), placed in its
    breakpoint segment and interpolated linearly, rounding half up; above the
    last segment the index is 500.
    """
    timed = readings.where(F.col("event_time").isNotNull() & F.col("pm25").isNotNull())
    exact = F.col("pm25").try_cast("decimal(38,10)")
    means = timed.groupBy("sensor_id", event_day().alias("day")).agg(
        F.try_avg(exact).alias("_exact"),
        F.count(exact).alias("_exact_n"),
        F.count(F.lit(1)).alias("_n"),
        F.avg("pm25").alias("_float"),
    )
    # The mean is summed in decimal so that truncating it is exact: a mean of
    # 26.7 must not come out as 26.699999... from the order of float additions.
    # Values beyond the decimal's range (or NaN) fall back to the float mean.
    decimal_ok = F.col("_exact").isNotNull() & (F.col("_exact_n") == F.col("_n"))
    truncated = F.when(
        decimal_ok, F.floor(F.col("_exact") * 10).cast("double") / 10
    ).otherwise(F.floor(F.col("_float") * 10) / 10)
    c = F.greatest(truncated, F.lit(0.0))
    aqi = None
    category = None
    for c_lo, c_hi, i_lo, i_hi, name in AQI_BREAKPOINTS:
        inside = F.col("pm25_trunc") <= c_hi
        value = F.round((i_hi - i_lo) / (c_hi - c_lo) * (F.col("pm25_trunc") - c_lo) + i_lo)
        aqi = F.when(inside, value) if aqi is None else aqi.when(inside, value)
        category = F.when(inside, name) if category is None else category.when(inside, name)
    aqi = aqi.otherwise(F.lit(500))
    category = category.otherwise(F.lit(AQI_BREAKPOINTS[-1][4]))
    return means.withColumn("pm25_trunc", c).select(
        "sensor_id", "day", "pm25_trunc", aqi.cast("int").alias("aqi"), category.alias("category")
    )


def rolling_24h_pm25(readings: DataFrame) -> DataFrame:
    """At each timed reading: mean and count of the sensor's PM2.5 over (t - 24 h, t].

    The window is the reading's own hour up to t, the 23 hours before it as
    whole sums, and what the hour before those holds after t - 24 h. For the
    last part every reading comes a second time, a day later. Nothing is
    subtracted, so one huge value spoils no window but its own, and all scans
    run per (sensor, hour).
    """
    timed = readings.where(F.col("event_time").isNotNull()).select(
        "sensor_id", "event_time", "partition", "offset", wall_clock_micros(F.col("event_time")).alias("_t"), "pm25"
    )
    copies = F.array(
        F.struct(F.lit(0).alias("days"), F.col("pm25").alias("new"), F.lit(None).cast("double").alias("old")),
        F.struct(F.lit(1).alias("days"), F.lit(None).cast("double").alias("new"), F.col("pm25").alias("old")),
    )
    both = timed.select("sensor_id", "event_time", "partition", "offset", "_t", F.inline(copies))
    both = both.withColumn("_t", F.col("_t") + F.col("days") * ordered.DAY_US)
    both = both.withColumn("_hour", F.floor(F.col("_t") / ordered.HOUR_US)).repartition("sensor_id", "_hour")
    hour = Window.partitionBy("sensor_id", "_hour")
    up_to_now = hour.orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    still_inside = hour.orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, -1)
    rows = both.select(
        "*",
        *(agg("new").over(up_to_now).alias(f"_new_{name}") for name, agg in (("sum", F.sum), ("count", F.count))),
        *(agg("old").over(still_inside).alias(f"_old_{name}") for name, agg in (("sum", F.sum), ("count", F.count))),
    ).where("days = 0")
    hours = both.groupBy("sensor_id", "_hour").agg(F.sum("new").alias("_sum"), F.count("new").alias("_count"))
    before = Window.partitionBy("sensor_id").orderBy("_hour").rangeBetween(-23, -1)
    hours = hours.select("sensor_id", "_hour", F.sum("_sum").over(before).alias("_mid_sum"), F.sum("_count").over(before).alias("_mid_count"))
    parts = ("new", "mid", "old")
    joined = rows.join(hours, ["sensor_id", "_hour"])
    total = sum(F.coalesce(f"_{part}_sum", F.lit(0.0)) for part in parts)
    n24 = sum(F.coalesce(f"_{part}_count", F.lit(0)) for part in parts)
    return joined.select(
        "sensor_id", "event_time", "partition", "offset", F.when(n24 > 0, total / n24).alias("mean24"), n24.cast("long").alias("n24")
    )


def hourly_gap_filled_pm25(readings: DataFrame) -> DataFrame:
    """A complete hourly PM2.5 series per sensor, carrying the last known hourly mean.

    Hours come from ``sequence`` between the sensor's first and last hour with
    data; the carry-forward window holds one row per hour of that span.
    """
    valid = readings.where(F.col("event_time").isNotNull()).withColumn("_p", finite("pm25"))
    valid = valid.where(F.col("_p").isNotNull())
    hourly = valid.groupBy("sensor_id", event_hour().alias("hour")).agg(F.avg("_p").alias("_mean"))
    spans = hourly.groupBy("sensor_id").agg(F.min("hour").alias("_lo"), F.max("hour").alias("_hi"))
    grid = spans.select(
        "sensor_id",
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"),
    )
    series = grid.join(hourly, ["sensor_id", "hour"], "left")
    w = Window.partitionBy("sensor_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return series.select(
        "sensor_id",
        "hour",
        F.last("_mean", ignorenulls=True).over(w).alias("pm25"),
        F.col("_mean").isNull().alias("filled"),
    )


def time_weighted_daily_pm25(readings: DataFrame, chunk_us: int = ordered.HOUR_US) -> DataFrame:
    """Each sensor-day's time-weighted mean PM2.5, each value holding until the next.

    Readings sharing an event time act as one with their mean. A value holds
    from its event time to the sensor's next event time, cut at midnight; the
    day's last value holds to midnight. The next event time comes from an
    ordered scan per (sensor, day) split into hour chunks, and the day's
    integral is a partial aggregation.
    """
    valid = readings.where(F.col("event_time").isNotNull() & F.col("pm25").isNotNull())
    valid = valid.where(~F.isnan("pm25"))
    points = valid.groupBy("sensor_id", "event_time").agg(F.avg("pm25").alias("_v"))
    points = points.withColumn("day", event_day()).withColumn(
        "_t", wall_clock_micros(F.col("event_time"))
    )
    points = points.withColumn("_chunk", F.floor(F.col("_t") / chunk_us).cast("long"))
    # Written once below spark.checkpoint.dir: the ordered scan's row and
    # carry branches both read it, so the input is decoded once.
    points = points.checkpoint(eager=True)
    midnight = wall_clock_micros(F.date_add(F.col("day"), 1).cast("timestamp_ntz"))
    held = ordered.next_value(points, ["sensor_id", "day"], "_chunk", ["_t"], "_t", "_next")
    held = held.withColumn("_dur", (F.coalesce(F.col("_next"), midnight) - F.col("_t")) / 1e6)
    per_day = held.groupBy("sensor_id", "day").agg(
        F.sum(F.col("_v") * F.col("_dur")).alias("_area"),
        F.min("_t").alias("_start"),
    )
    covered = (midnight - F.col("_start")) / 1e6
    return per_day.select(
        "sensor_id", "day", (F.col("_area") / covered).alias("twa"), covered.alias("covered_seconds")
    )


def ewma_pm25(readings: DataFrame, alpha: float = 0.1, chunk_us: int = ordered.HOUR_US) -> DataFrame:
    """Exponentially weighted moving average of PM2.5 per sensor in event-time order.

    Ties in event time are ordered by arrival. The first reading's average is
    its own value.
    """
    valid = readings.where(
        F.col("event_time").isNotNull() & F.col("pm25").isNotNull() & ~F.isnan("pm25")
    )
    valid = valid.select("sensor_id", "event_time", *ARRIVAL, "pm25").withColumn(
        "_chunk", ordered.chunk_index(F.col("event_time"), chunk_us, ntz=True)
    )
    valid = ordered.chunked_once(valid, ["sensor_id"], "_chunk")
    smoothed = ordered.exponential_smoothing(
        valid, ["sensor_id"], "_chunk", ["event_time", *ARRIVAL], "pm25", "ewma", alpha
    )
    return smoothed.select("sensor_id", "event_time", "partition", "offset", "pm25", "ewma")


def late_arrivals(readings: DataFrame, chunk_us: int = ordered.HOUR_US) -> DataFrame:
    """Readings that arrive after a reading of the same sensor with a newer event time.

    ``behind_us`` is how far the reading's event time lies behind the newest
    event time seen from that sensor before it arrived.
    """
    timed = readings.where(F.col("event_time").isNotNull()).select(
        "sensor_id", "event_time", *ARRIVAL
    )
    timed = timed.withColumn("_chunk", ordered.chunk_index(F.col("log_ts"), chunk_us))
    timed = ordered.chunked_once(timed, ["sensor_id"], "_chunk")
    seen = ordered.max_before(timed, ["sensor_id"], "_chunk", ARRIVAL, "event_time", "_newest")
    late = seen.where(F.col("event_time") < F.col("_newest"))
    behind = wall_clock_micros(F.col("_newest")) - wall_clock_micros(F.col("event_time"))
    return late.select("sensor_id", "event_time", behind.alias("behind_us"), *ARRIVAL)


def _previous_arrival(readings: DataFrame, chunk_us: int) -> DataFrame:
    rows = readings.select("sensor_id", *ARRIVAL).withColumn(
        "_chunk", ordered.chunk_index(F.col("log_ts"), chunk_us)
    )
    rows = ordered.chunked_once(rows, ["sensor_id"], "_chunk")
    return ordered.previous_value(rows, ["sensor_id"], "_chunk", ARRIVAL, "log_ts", "_prev_ts")


def _seconds(later: str, earlier: str) -> Column:
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / 1e6


def sensor_outages(
    readings: DataFrame, gap_seconds: float = 3600.0, chunk_us: int = ordered.HOUR_US
) -> DataFrame:
    """Gaps longer than ``gap_seconds`` between a sensor's consecutive arrivals."""
    paired = _previous_arrival(readings, chunk_us)
    gaps = paired.where(F.col("_prev_ts").isNotNull()).withColumn(
        "gap_seconds", _seconds("log_ts", "_prev_ts")
    )
    return gaps.where(F.col("gap_seconds") > gap_seconds).select(
        "sensor_id",
        F.col("_prev_ts").alias("gap_start"),
        F.col("log_ts").alias("gap_end"),
        "gap_seconds",
    )


def sensor_sessions(
    readings: DataFrame, idle_seconds: float = 1800.0, chunk_us: int = ordered.HOUR_US
) -> DataFrame:
    """Sessions of arrivals per sensor, split by idle periods of ``idle_seconds`` or more."""
    paired = _previous_arrival(readings, chunk_us)
    starts = F.col("_prev_ts").isNull() | (_seconds("log_ts", "_prev_ts") >= idle_seconds)
    flagged = paired.withColumn("_start", F.when(starts, F.col("log_ts")))
    sessions = ordered.running_max_start(
        flagged, ["sensor_id"], "_chunk", ARRIVAL, "_start", "session_start"
    )
    return sessions.groupBy("sensor_id", "session_start").agg(
        F.max("log_ts").alias("session_end"), F.count(F.lit(1)).alias("messages")
    )


def sensor_activity(readings: DataFrame) -> DataFrame:
    """Per sensor: messages, first and last arrival, distinct event days, null metric values."""
    nulls = sum((F.col(m).isNull().cast("long") for m in METRICS), F.lit(0))
    return readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("log_ts").alias("first_arrival"),
        F.max("log_ts").alias("last_arrival"),
        F.count_distinct(F.to_date("event_time")).alias("event_days"),
        F.sum(nulls).cast("long").alias("invalid_metrics"),
    )


def stale_sensors(readings: DataFrame, messages: DataFrame, silent_hours: float = 24.0) -> DataFrame:
    """Sensors with no valid message in the ``silent_hours`` before the topic's newest arrival.

    The topic's newest arrival is a scalar subquery over all message rows.
    """
    newest = messages.select(F.max("log_ts")).scalar()
    last = readings.groupBy("sensor_id").agg(F.max("log_ts").alias("last_arrival"))
    silent = (F.unix_micros(newest) - F.unix_micros(F.col("last_arrival"))) / 3.6e9
    return last.select("sensor_id", "last_arrival", silent.alias("silent_hours")).where(
        F.col("silent_hours") > silent_hours
    )


def clock_skew_sensors(readings: DataFrame, limit_seconds: float = 1800.0) -> DataFrame:
    """Sensors whose median arrival delay lies beyond ``limit_seconds`` either way.

    Delay is the arrival time read as a UTC wall clock minus the event time.
    The median is exact, computed in two passes so that no task holds a
    sensor's delays together (see ``aerolog.operators.stats.exact_median``).
    """
    from aerolog.operators.stats import exact_median

    delays = readings.where(F.col("event_time").isNotNull()).select(
        "sensor_id", arrival_delay_seconds().alias("_d")
    )
    per_sensor = exact_median(delays, ["sensor_id"], "_d").withColumnRenamed("median", "median_delay")
    return per_sensor.where(F.abs(F.col("median_delay")) > limit_seconds)


def arrival_delay_seconds() -> Column:
    """Seconds from a reading's event time to its arrival (may be negative)."""
    return (F.unix_micros(F.col("log_ts")) - wall_clock_micros(F.col("event_time"))) / 1e6


def arrival_delay_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of each sensor's arrival delay (bounded-memory sketch)."""
    delays = readings.where(F.col("event_time").isNotNull()).select(
        "sensor_id", arrival_delay_seconds().alias("_d")
    )
    q = F.percentile_approx("_d", [0.5, 0.9, 0.99], accuracy)
    return delays.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "sensor_id", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


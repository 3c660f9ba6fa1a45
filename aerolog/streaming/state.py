"""Keyed state kept up to date from the topic stream.

* ``start_latest_readings`` keeps one state entry per sensor in Spark's
  state store (no watermark: a late message still wins if it arrived last)
  and emits the sensors updated in each micro-batch to a change log.
* ``start_upsert_latest`` keeps a keyed table instead: each micro-batch adds its
  sensors' latest readings to the table's changes, and every so many batches
  these are folded into its next version (see ``aerolog.sources.versioned``).
  Invalid messages are set aside with their reason.
* ``start_pm25_alerts`` keeps running sums per (sensor, event hour), with no
  reading dropped as late, and logs every changed hour, so an hour's alert
  can be raised or withdrawn by a late reading.
* ``start_hourly_averages`` is the watermarked variant: hourly windows are
  finalized once, two hours of event time after they close, and later
  readings for them are dropped.

Sums and averages count a position once, however often the topic delivers it.

Change logs are appended per micro-batch into ``batch_id=<n>`` folders. A
batch replayed after a failure appends the same rows again under the same
batch id, and readers fold the log into the current table by key, so a
restart from the checkpoint has no double effect and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolog.operators.messages import POSITION_COLUMNS, decode_valid, decoded_readings, field_columns, parse_messages
from aerolog.operators.state import latest_by, latest_readings
from aerolog.operators.timeseries import finite
from aerolog.schemas import DECODED_COLUMNS, METRICS
from aerolog.sources import versioned
from aerolog.streaming.ingest import trigger_options


def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/batch_id={batch_id}")

    return write


def start_latest_readings(
    stream: DataFrame, changelog_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Streams each sensor's latest reading by arrival, emitting updated sensors per batch."""
    latest = latest_readings(decode_valid(stream))
    return (
        latest.writeStream.outputMode("update")
        .foreachBatch(_changelog_writer(changelog_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now))
        .start()
    )


def read_latest_readings(spark: SparkSession, changelog_path: str) -> DataFrame:
    """The current table folded from the change log: last arrival per sensor."""
    log = spark.read.parquet(changelog_path)
    return latest_readings(log.select(*DECODED_COLUMNS))


def read_latest_from_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The current table as the state of ``start_latest_readings`` holds it, without its change log."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.sensor_id", "value.valueWithExtremumOrdering.*").select(*DECODED_COLUMNS)


def upsert_writer(table_root: str, fold_every: int = 50):
    """``foreachBatch`` function merging a micro-batch's latest readings into the keyed table.

    Version ``n`` holds the batches before ``n``; later ones lie in the
    changes. A replayed batch adds the same rows again, which changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch, [*POSITION_COLUMNS, "value", "reason", *field_columns()]).persist()
        try:
            latest_readings(decoded_readings(parsed)).write.mode("append").parquet(f"{table_root}/changes/batch_id={batch_id}")
            dead = parsed.where(F.col("reason").isNotNull()).select("partition", "offset", "log_ts", "value", "reason")
            dead.write.mode("append").parquet(f"{table_root}/dead_letters/batch_id={batch_id}")
        finally:
            parsed.unpersist()
        if (batch_id + 1) % fold_every == 0:
            versioned.write_version(read_upserted(batch.sparkSession, table_root), table_root, batch_id + 1)

    return write


def read_upserted(spark: SparkSession, table_root: str) -> DataFrame:
    """The keyed table: its current version and the changes since."""
    changes = spark.read.parquet(f"{table_root}/changes")
    version = versioned.current_version(spark, table_root)
    if version is None:
        return latest_readings(changes)
    folded = spark.read.parquet(versioned.version_path(spark, table_root, version))
    changes = changes.where(F.col("batch_id") >= version)
    return latest_readings(folded.select(*DECODED_COLUMNS).unionByName(changes.select(*DECODED_COLUMNS)))


def read_upsert_dead_letters(spark: SparkSession, table_root: str) -> DataFrame:
    """The invalid messages set aside, with their reason, one per position."""
    return spark.read.parquet(f"{table_root}/dead_letters").drop("batch_id").dropDuplicates(["partition", "offset"])


def start_upsert_latest(
    stream: DataFrame, table_root: str, checkpoint: str, available_now: bool = True, fold_every: int = 50
) -> StreamingQuery:
    """Starts the query that upserts each micro-batch into the keyed table."""
    return (
        stream.writeStream.foreachBatch(upsert_writer(table_root, fold_every))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now))
        .start()
    )


def once_per_position(stream: DataFrame, delay: str = "7 days") -> DataFrame:
    """The stream without copies of a position it has delivered before, also across restarts.

    Copies share their arrival time. The state remembers positions that arrived
    within ``delay`` of the newest one; a topic partition may lag behind the
    others by as much, what lags more is dropped.
    """
    return stream.withWatermark("log_ts", delay).dropDuplicatesWithinWatermark(["partition", "offset"])


def start_pm25_alerts(
    stream: DataFrame, changelog_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Streams running PM2.5 sums per (sensor, event hour); every changed hour is logged."""
    readings = decode_valid(once_per_position(stream)).where(F.col("event_time").isNotNull())
    hourly = readings.groupBy(
        "sensor_id", F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("hour")
    ).agg(F.sum(finite("pm25")).alias("pm25_sum"), F.count(finite("pm25")).alias("readings"))
    return (
        hourly.writeStream.outputMode("update")
        .foreachBatch(_changelog_writer(changelog_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now))
        .start()
    )


def read_pm25_alerts(spark: SparkSession, changelog_path: str, limit: float = 35.0) -> DataFrame:
    """Current alerts: sensor-hours whose mean PM2.5 exceeds ``limit``."""
    log = spark.read.parquet(changelog_path)
    current = latest_by(
        log, ["sensor_id", "hour"], F.col("batch_id"), ["sensor_id", "hour", "pm25_sum", "readings"]
    )
    mean = F.col("pm25_sum") / F.col("readings")
    return current.where((F.col("readings") > 0) & (mean > limit)).select(
        "sensor_id", "hour", mean.alias("mean_pm25"), "readings"
    )


def start_hourly_averages(
    stream: DataFrame,
    output_path: str,
    checkpoint: str,
    delay: str = "2 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Streams hourly per-sensor averages, each window written once after the watermark passes."""
    readings = decode_valid(stream).where(F.col("event_time").isNotNull())
    readings = readings.withColumn("_event", F.col("event_time").cast("timestamp"))
    hourly = (
        readings.withWatermark("_event", delay)
        .dropDuplicates(["partition", "offset", "_event"])
        .groupBy(F.window("_event", "1 hour").alias("w"), "sensor_id")
        .agg(F.count(F.lit(1)).alias("readings"), *[F.avg(finite(m)).alias(m) for m in METRICS])
        .select(
            "sensor_id",
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            "readings",
            *METRICS,
        )
    )
    return (
        hourly.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger_options(available_now))
        .start()
    )


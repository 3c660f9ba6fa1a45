"""Jobs that write: audit and dead-letter tables, topic publishing, backfill, table maintenance.

Each job writes below a fresh folder under the session's checkpoint root
(``spark.checkpoint.dir``, a shared file system on a cluster) and returns the
written table read back, so the result is what readers of that table see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.functions.rowkeys import repaired_keys
from aerolog.operators import archive, backfill, calibration, changes, drift, hourly, lookalikes, messages as msg, offsets, reconcile, rekey, state
from aerolog.schemas import CELL_SCHEMA, TOPIC
from aerolog.session import apply_required_conf, fresh_folder
from aerolog.sources import generate, topics, versioned
from aerolog.sources.tables import lay_out_cells, read_cells, read_group_offsets, read_messages, read_readings
from aerolog.streaming.ingest import cells_from_parsed

INGEST_GROUP = "cell-ingest"
# The station whose PM2.5 the other sensors are calibrated against.
REFERENCE_STATION = "sensor_7"


def _messages(spark: SparkSession, root: str) -> DataFrame:
    apply_required_conf(spark)
    return read_messages(spark, root)


def generate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Synthetic readings, one per retained topic position, each partition sending every 3 s."""
    positions = msg.one_per_position(_messages(spark, root).select("partition", "offset"))
    return generate.generate_readings(positions)


def validate_messages(spark: SparkSession, root: str) -> DataFrame:
    """The topic's messages, failing at the first invalid one found."""
    return msg.validate_messages(_messages(spark, root))


def to_cells(spark: SparkSession, root: str) -> DataFrame:
    return msg.to_cells(_messages(spark, root))


def replay_topic(spark: SparkSession, root: str) -> DataFrame:
    """The whole topic in one batch as JSON payloads; no read position is saved."""
    return topics.replay_topic(_messages(spark, root))


def audit_messages(spark: SparkSession, root: str) -> DataFrame:
    """Writes one audit record per message as a table and returns it."""
    out = fresh_folder(spark, "audit")
    msg.audit_messages(_messages(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def quarantine_invalid_messages(spark: SparkSession, root: str) -> DataFrame:
    """Writes the invalid messages with their reason to a dead-letter folder and returns them."""
    out = fresh_folder(spark, "dead-letters")
    msg.invalid_messages(_messages(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def overlap_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.overlap_reconciliation(read_cells(spark, root), _messages(spark, root))


def publish_readings(spark: SparkSession, root: str) -> DataFrame:
    """Encodes the backfill readings as messages, appends them to a topic folder, reads it back."""
    apply_required_conf(spark)
    folder = fresh_folder(spark, "topic")
    topics.publish_messages(msg.encode_readings(read_readings(spark, root)), folder)
    return topics.read_topic_folder(spark, folder).select("partition", "offset", "log_ts", "value")


def backfill_to_cells(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the backfill as messages, quarantines invalid ones, and stores six cells per valid one.

    Repeated backfill rows are separate messages and give their cells twice.
    """
    apply_required_conf(spark)
    base = fresh_folder(spark, "backfill")
    topics.publish_messages(msg.encode_readings(read_readings(spark, root)), f"{base}/topic")
    published = topics.read_topic_folder(spark, f"{base}/topic")
    parsed = msg.parse_messages(
        published, ["partition", "offset", "log_ts", "value", "reason", *msg.field_columns()]
    )
    dead = parsed.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "log_ts", "value", "reason"
    )
    dead.write.parquet(f"{base}/dead_letters")
    cells_from_parsed(parsed).write.parquet(f"{base}/cells")
    return spark.read.parquet(f"{base}/cells").select(*CELL_SCHEMA.fieldNames())


def backfill_clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Writes rejected backfill rows with their reason to a quarantine table; returns the kept rows."""
    apply_required_conf(spark)
    base = fresh_folder(spark, "backfill-clean")
    checked = backfill.with_backfill_reason(read_readings(spark, root))
    backfill.rejected_backfill(checked).write.parquet(f"{base}/rejected")
    backfill.clean_backfill(checked).write.parquet(f"{base}/clean")
    return spark.read.parquet(f"{base}/clean")


def compact_cell_versions(spark: SparkSession, root: str) -> DataFrame:
    """Rewrites the cell table keeping the newest three versions of each cell.

    The compacted table is written as the table's next version and becomes
    visible to readers at once when its write commits.
    """
    apply_required_conf(spark)
    table = fresh_folder(spark, "cell-table")
    versioned.write_version(read_cells(spark, root), table, 1)
    current = versioned.read_current(spark, table)
    versioned.replace_table(spark, state.compact_cell_versions(current, 3), table)
    return versioned.read_current(spark, table).select(*CELL_SCHEMA.fieldNames())


def merge_cells_into_table(spark: SparkSession, root: str) -> DataFrame:
    """Appends the topic's new cells to the cell table and returns its current values.

    The merged table, all versions kept, is written as the table's next
    version; current values are the newest cell per (row_key, qualifier).
    """
    apply_required_conf(spark)
    table = fresh_folder(spark, "cell-table")
    wide = msg.to_wide_rows(_messages(spark, root), dedupe=False)
    versioned.write_version(state.merged_cells(read_cells(spark, root), wide), table, 1)
    return state.newest_cells(versioned.read_current(spark, table))


def resume_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Restarts the ingest from the ingest group's committed positions.

    Cells are written for messages at or after each partition's start
    offset; then the group's new positions (one past the last offset read)
    are committed. The start table has one row per topic partition, a
    bound set by the topic's configuration, so it is broadcast.
    """
    apply_required_conf(spark)
    base = fresh_folder(spark, "resume")
    messages = _messages(spark, root)
    group_offsets = read_group_offsets(spark, root)
    starts = offsets.start_positions(group_offsets, messages, INGEST_GROUP)
    pending = messages.join(F.broadcast(starts), "partition").where(
        F.col("offset") >= F.col("start_offset")
    )
    cells = msg.to_cells(pending.drop("start_offset"))
    cells.write.parquet(f"{base}/cells")
    written = spark.read.parquet(f"{base}/cells")
    commits = pending.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset"))
    commits.select(
        F.lit(INGEST_GROUP).alias("group_id"),
        F.lit(TOPIC).alias("topic"),
        "partition",
        "committed_offset",
        F.current_timestamp().alias("commit_ts"),
        F.lit("resume_ingest").alias("metadata"),
    ).write.parquet(f"{base}/group_offsets")
    return written.select(*CELL_SCHEMA.fieldNames())


def unified_reading_history(spark: SparkSession, root: str) -> DataFrame:
    """Writes one typed history of the backfill, the cell table and the topic, each reading once."""
    out = fresh_folder(spark, "reading-history")
    gateway = backfill.clean_backfill(backfill.with_backfill_reason(read_readings(spark, root)))
    topic = msg.decode_valid(_messages(spark, root))
    stored = state.cells_to_readings(read_cells(spark, root).repartition("partition", "offset"))
    reconcile.unified_readings(gateway, topic, stored).write.parquet(out)
    return spark.read.parquet(out)


def ingest_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Counts per topic partition what the ingest delivered, lost, rejected and still has to read.

    The lost messages are written, bytes untouched, to a table for replay.
    """
    base = fresh_folder(spark, "delivery-audit")
    messages = _messages(spark, root)
    starts = offsets.start_positions(read_group_offsets(spark, root), messages, INGEST_GROUP)
    reconcile.delivery_outcomes(messages, read_cells(spark, root), starts).write.parquet(f"{base}/outcomes")
    outcomes = spark.read.parquet(f"{base}/outcomes")
    lost = outcomes.where(F.col("outcome") == "lost").select("partition", "offset")
    replay = msg.one_per_position(messages.join(lost, ["partition", "offset"], "left_semi"))
    replay.select(*messages.columns).write.parquet(f"{base}/lost")
    return reconcile.delivery_counts(outcomes)


def rekey_topic_by_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Writes the topic keyed by sensor, with as many partitions as before, and returns it."""
    out = fresh_folder(spark, "keyed-topic")
    messages = _messages(spark, root)
    partitions = messages.select(F.count_distinct("partition")).scalar()
    rekey.rekey_by_sensor(messages, partitions).write.parquet(out)
    return spark.read.parquet(out)


def calibrate_to_reference_station(spark: SparkSession, root: str) -> DataFrame:
    """Every sensor's hourly PM2.5, corrected by its least-squares line to the reference station.

    The lines are written as a table: sensor_id, a, b, shared_hours.
    """
    base = fresh_folder(spark, "calibration")
    calibration.hourly_pm25(msg.decode_readings(_messages(spark, root))).write.parquet(f"{base}/hourly")
    hourly = spark.read.parquet(f"{base}/hourly")
    calibration.fit_to_reference(hourly, REFERENCE_STATION).write.parquet(f"{base}/lines")
    return calibration.calibrate(hourly, spark.read.parquet(f"{base}/lines"))


def repair_row_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rewrites the cell table under one spelling of each sensor's key; no cell is merged away.

    The changed keys are written as a table of their old and new spelling.
    """
    apply_required_conf(spark)
    base = fresh_folder(spark, "repaired-keys")
    cells = read_cells(spark, root).distinct().withColumnRenamed("row_key", "old_row_key")
    columns = [c for c in CELL_SCHEMA.fieldNames() if c != "row_key"]
    repaired = cells.select(repaired_keys(F.col("old_row_key")).alias("row_key"), "old_row_key", *columns)
    repaired.write.parquet(f"{base}/cells")
    written = spark.read.parquet(f"{base}/cells")
    changed = written.where(F.col("row_key") != F.col("old_row_key")).select("old_row_key", "row_key").distinct()
    changed.write.parquet(f"{base}/changed_keys")
    return written


def archive_topic_fields(spark: SparkSession, root: str) -> DataFrame:
    """Writes all parsed messages to an archive, and the fields that the ingest drops as cells, which it returns."""
    base = fresh_folder(spark, "topic-archive")
    archive.parsed_messages(_messages(spark, root)).write.parquet(f"{base}/messages")
    archive.extra_cells(spark.read.parquet(f"{base}/messages")).write.mode("append").parquet(f"{base}/cells")
    return spark.read.parquet(f"{base}/cells").select(*CELL_SCHEMA.fieldNames())


def hourly_history_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Writes the fleet's cleaned hourly history from all three stores, and with their reasons what was left out."""
    base = fresh_folder(spark, "hourly-history")
    hourly.repaired_readings(unified_reading_history(spark, root)).write.parquet(f"{base}/readings")
    readings = spark.read.parquet(f"{base}/readings")
    hourly.left_out(readings).write.parquet(f"{base}/left_out")
    hourly.hourly_history(readings).write.parquet(f"{base}/hours")
    return spark.read.parquet(f"{base}/hours")


def lay_out_cell_table(spark: SparkSession, root: str) -> DataFrame:
    """Writes the cell table bucketed by row key and qualifier; returns its current cells, found without a shuffle."""
    apply_required_conf(spark)
    folder = fresh_folder(spark, "cells")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = lay_out_cells(read_cells(spark, root), folder.rpartition("/")[2].replace("-", "_"), folder, buckets)
    return state.current_cells(table)


def table_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Writes what each message changed in the stored table: the old value of every cell and the new one."""
    out = fresh_folder(spark, "change-feed")
    changes.table_changes(_messages(spark, root), read_cells(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def restore_topic_from_table(spark: SparkSession, root: str) -> DataFrame:
    """Writes the topic back to the first stored write, with lost messages made anew from their cells.

    Stored writes that make up no whole message are written with the reason.
    """
    base = fresh_folder(spark, "restored-topic")
    changes.stored_writes(read_cells(spark, root)).write.parquet(f"{base}/writes")
    writes = spark.read.parquet(f"{base}/writes")
    changes.rebuilt_topic(_messages(spark, root), writes).write.parquet(f"{base}/topic")
    writes.where("problem IS NOT NULL").write.parquet(f"{base}/not_restored")
    return spark.read.parquet(f"{base}/topic")


def pm25_drift_episodes(spark: SparkSession, root: str) -> DataFrame:
    """When each sensor's PM2.5 drifted up or down from its usual level."""
    return drift.pm25_drift_episodes(msg.decode_readings(_messages(spark, root)))


def closest_companion_sensors(spark: SparkSession, root: str) -> DataFrame:
    """For each sensor the one whose daily PM2.5 rises and falls most alike."""
    return lookalikes.companions(msg.decode_readings(_messages(spark, root)))


def confusable_sensor_ids(spark: SparkSession, root: str) -> DataFrame:
    """Sensor ids one typing error apart, with how often and on how many common days they speak."""
    return lookalikes.confusable_ids(msg.decode_readings(_messages(spark, root)))


# Reference SQL (DuckDB dialect) for the cells a keep-newest-three policy retains.
COMPACT_CELL_VERSIONS_SQL = """
SELECT row_key, family, qualifier, value, log_ts, "partition", "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                   ORDER BY log_ts DESC, "partition" DESC, "offset" DESC) AS rn
      FROM (SELECT DISTINCT * FROM cells))
WHERE rn <= 3
"""

# Reference SQL (DuckDB dialect) for the synthetic readings of the topic's positions.
GENERATE_READINGS_SQL = """
WITH p AS (SELECT DISTINCT "partition", "offset" FROM messages),
h AS (
  SELECT "partition", "offset",
         CAST(('0x' || substr(md5('42:' || f || ':' || "partition" || ':' || "offset"), 1, 8)) AS BIGINT) AS v, f
  FROM p, (VALUES ('sensor_id'), ('temperature'), ('humidity'), ('pm25'), ('co2'), ('nox')) t(f)
),
w AS (
  SELECT "partition", "offset",
         max(v) FILTER (WHERE f = 'sensor_id') AS s, max(v) FILTER (WHERE f = 'temperature') AS t,
         max(v) FILTER (WHERE f = 'humidity') AS hu, max(v) FILTER (WHERE f = 'pm25') AS p25,
         max(v) FILTER (WHERE f = 'co2') AS c, max(v) FILTER (WHERE f = 'nox') AS n
  FROM h GROUP BY "partition", "offset"
)
SELECT 'sensor_' || (s % 100 + 1) AS sensor_id,
       regexp_replace(strftime(TIMESTAMP '2024-01-01 00:00:00' + "offset" * INTERVAL 3 SECOND, '%Y-%m-%dT%H:%M:%S.%f'),
                      '\\.000000$', '') AS "timestamp",
       (1500 + t % 2001) / 100 AS temperature, (3000 + hu % 6001) / 100 AS humidity,
       (500 + p25 % 4501) / 100 AS pm25, (30000 + c % 50001) / 100 AS co2, (n % 10001) / 100 AS nox,
       "partition", "offset"
FROM w
"""

"""Streaming jobs run to completion over the topic as it stands.

Each job reads the landed topic as a stream from the earliest message, runs
with an ``availableNow`` trigger (every retained message, then stop), keeps
its checkpoint and output under a fresh folder below the session's
checkpoint root, and returns its output table read back in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryException

from aerolog.operators.messages import one_per_position
from aerolog.schemas import CELL_SCHEMA, MESSAGE_SCHEMA
from aerolog.session import apply_required_conf, fresh_folder, parallelism
from aerolog.sources import topics
from aerolog.sources.tables import read_group_offsets, table_path
from aerolog.streaming import groups, ingest, state


def _stream(spark: SparkSession, root: str) -> DataFrame:
    """The landed topic as a stream, each micro-batch spread over the cluster's cores."""
    apply_required_conf(spark)
    # A file stream takes no single file by its plain path; a pattern finds the table as a file and as a folder of files.
    landed = table_path(root, "messages").removesuffix("t") + "[t]"
    return topics.subscribe_topic_folder(spark, landed, min_partitions=parallelism(spark))


def subscribe_topic(spark: SparkSession, root: str) -> DataFrame:
    """Every message of the topic exactly once, as read by a checkpointed stream."""
    base = fresh_folder(spark, "subscribe")
    query = (
        _stream(spark, root)
        .writeStream.format("parquet")
        .option("path", f"{base}/out")
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return one_per_position(spark.read.parquet(f"{base}/out")).select(*MESSAGE_SCHEMA.fieldNames())


def ingest_sensor_stream(spark: SparkSession, root: str) -> DataFrame:
    """The cell table after the restartable ingest has consumed the whole topic."""
    base = fresh_folder(spark, "ingest")
    ingest.start_ingest(_stream(spark, root), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return ingest.read_ingested_cells(spark, f"{base}/table").select(*CELL_SCHEMA.fieldNames())


def ingest_strict_stop(spark: SparkSession, root: str) -> DataFrame:
    """Cells kept after the strict ingest stops at its first invalid message."""
    base = fresh_folder(spark, "strict")
    query = ingest.start_strict_ingest(_stream(spark, root), f"{base}/cells", f"{base}/checkpoint")
    try:
        query.awaitTermination()
    except StreamingQueryException as stop:
        if ingest.InvalidMessageError.__name__ not in str(stop):
            raise
    return spark.read.parquet(f"{base}/cells").select(*CELL_SCHEMA.fieldNames())


def latest_readings_stream(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_folder(spark, "latest")
    state.start_latest_readings(
        _stream(spark, root), f"{base}/changelog", f"{base}/checkpoint"
    ).awaitTermination()
    return state.read_latest_readings(spark, f"{base}/changelog")


def upsert_latest_readings(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_folder(spark, "upsert")
    state.start_upsert_latest(_stream(spark, root), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return state.read_upserted(spark, f"{base}/table")


def pm25_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_folder(spark, "alerts")
    state.start_pm25_alerts(_stream(spark, root), f"{base}/changelog", f"{base}/checkpoint").awaitTermination()
    return state.read_pm25_alerts(spark, f"{base}/changelog")


def hourly_averages_watermarked_stream(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_folder(spark, "hourly")
    state.start_hourly_averages(_stream(spark, root), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/out")


def subscribe_consumer_groups(spark: SparkSession, root: str) -> DataFrame:
    """What every consumer group reads of the topic from its committed positions, which then move on."""
    apply_required_conf(spark)
    base = fresh_folder(spark, "groups")
    commits = read_group_offsets(spark, root)
    commits.write.parquet(f"{base}/commits")
    groups.serve_groups(spark, table_path(root, "messages"), f"{base}/commits", base)
    return groups.read_delivered(spark, base)

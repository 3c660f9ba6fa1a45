"""Consumer groups served from the topic, each from its own committed positions.

Every group is a query of its own: it starts where the group's newest commits
stand, appends what it reads, and commits its new positions after each
delivery. A stopped query resumes from its checkpoint; a group whose checkpoint
is gone resumes from its commits. Groups run side by side, so each batch's
commits go to a folder of their own below the commit log. A batch delivered again after a failure adds
the same messages under the same group, and readers keep one of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolog.operators.offsets import start_positions
from aerolog.schemas import GROUP_OFFSETS_SCHEMA, TOPIC
from aerolog.sources.positions import subscribe_from
from aerolog.streaming.ingest import trigger_options


def read_commits(spark: SparkSession, commits: str) -> DataFrame:
    """The commit log: the table it began with and what the groups have added."""
    return spark.read.schema(GROUP_OFFSETS_SCHEMA).option("recursiveFileLookup", "true").parquet(commits)


def _deliver(group_id: str, delivered: str, commits: str):
    """A ``foreachBatch`` function that appends a batch for the group, then commits the positions after it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{delivered}/batch_id={batch_id}"
        messages = batch.dropDuplicates(["partition", "offset"])
        messages.select(F.lit(group_id).alias("group_id"), "partition", "offset", "log_ts", "value").write.mode("append").parquet(path)
        ends = spark.read.parquet(path).groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset"))
        values = {"group_id": F.lit(group_id), "topic": F.lit(TOPIC), "commit_ts": F.current_timestamp(), "metadata": F.lit(None).cast("string")}
        ends.select(*(values.get(c, F.col(c)).alias(c) for c in GROUP_OFFSETS_SCHEMA.fieldNames())).write.mode("append").parquet(f"{commits}/batch_id={batch_id}")

    return write


def start_group(
    spark: SparkSession, topic_path: str, commits: str, group_id: str, name: str, base: str, available_now: bool = True
) -> StreamingQuery:
    """Starts the group's query; ``name`` is its folder below ``base``."""
    messages = spark.read.parquet(topic_path).select("partition", "offset")
    # One row for each partition of the topic.
    starts = start_positions(read_commits(spark, commits), messages, group_id).collect()
    stream = subscribe_from(spark, topic_path, {r["partition"]: r["start_offset"] for r in starts})
    return (
        stream.writeStream.foreachBatch(_deliver(group_id, f"{base}/delivered/{name}", f"{commits}/{name}"))
        .option("checkpointLocation", f"{base}/checkpoints/{name}")
        .trigger(**trigger_options(available_now))
        .start()
    )


def serve_groups(spark: SparkSession, topic_path: str, commits: str, base: str) -> None:
    """Serves all groups that have ever committed with what the topic holds now."""
    groups = [r[0] for r in read_commits(spark, commits).select("group_id").distinct().collect()]
    queries = [start_group(spark, topic_path, commits, group, group.encode().hex(), base) for group in groups]
    for query in queries:
        query.awaitTermination()


def read_delivered(spark: SparkSession, base: str) -> DataFrame:
    """What the groups have read: group_id, partition, offset, log_ts, value, each message once per group."""
    schema = "group_id string, partition int, offset long, log_ts timestamp, value binary"
    delivered = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{base}/delivered")
    return delivered.dropDuplicates(["group_id", "partition", "offset"])

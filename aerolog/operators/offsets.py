"""Consumer-group positions over the topic: resume points, lag and rewinds.

A group's position in a partition is its latest commit by ``commit_ts``.
A reader resumes there when the position lies within the partition's
retained offsets, and from the partition's earliest offset otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def partition_bounds(messages: DataFrame) -> DataFrame:
    """Per partition: smallest offset (low) and largest offset + 1 (high)."""
    return messages.groupBy("partition").agg(
        F.min("offset").alias("low"), (F.max("offset") + 1).alias("high")
    )


def latest_commits(group_offsets: DataFrame) -> DataFrame:
    """Each (group, partition)'s latest commit by commit_ts; offset breaks ties upward."""
    order = F.struct(F.col("commit_ts"), F.col("committed_offset"))
    return group_offsets.groupBy("group_id", "partition").agg(
        F.max_by("committed_offset", order).alias("committed")
    )


def resume_positions(group_offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """For every group and topic partition: committed offset, start offset, and whether it reset.

    The grid of (group, partition) pairs comes from exploding the set of group
    ids, a scalar subquery, over the per-partition bounds; both are small.
    """
    groups = group_offsets.select(F.array_sort(F.collect_set("group_id"))).scalar()
    grid = partition_bounds(messages).select(
        F.explode(groups).alias("group_id"), "partition", "low", "high"
    )
    joined = grid.join(latest_commits(group_offsets), ["group_id", "partition"], "left")
    return joined.select(
        "group_id",
        "partition",
        "committed",
        F.when(_in_range(), F.col("committed")).otherwise(F.col("low")).alias("start_offset"),
        (~_in_range()).alias("reset"),
        "high",
    )


def _in_range() -> Column:
    """Whether the committed offset lies within the retained ones (false without a commit)."""
    return F.coalesce(F.col("committed").between(F.col("low"), F.col("high")), F.lit(False))


def consumer_lag(group_offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Each group's lag behind the end of each topic partition."""
    positions = resume_positions(group_offsets, messages)
    return positions.select(
        "group_id",
        "partition",
        "start_offset",
        F.col("high").alias("end_offset"),
        (F.col("high") - F.col("start_offset")).alias("lag"),
    )


def offset_rewinds(group_offsets: DataFrame) -> DataFrame:
    """Commits that moved a group's position backwards in a partition."""
    commits = group_offsets.select("group_id", "partition", "commit_ts", "committed_offset").distinct()
    w = Window.partitionBy("group_id", "partition").orderBy("commit_ts", "committed_offset")
    paired = commits.withColumn("from_offset", F.lag("committed_offset").over(w))
    return paired.where(F.col("committed_offset") < F.col("from_offset")).select(
        "group_id",
        "partition",
        "commit_ts",
        "from_offset",
        F.col("committed_offset").alias("to_offset"),
    )


def start_positions(group_offsets: DataFrame, messages: DataFrame, group_id: str) -> DataFrame:
    """Per partition of the topic, the offset one group resumes from.

    A group that never committed starts at each partition's smallest offset.
    """
    commits = latest_commits(group_offsets.where(F.col("group_id") == group_id)).drop("group_id")
    joined = partition_bounds(messages).join(commits, "partition", "left")
    start = F.when(_in_range(), F.col("committed")).otherwise(F.col("low"))
    return joined.select("partition", start.alias("start_offset"))

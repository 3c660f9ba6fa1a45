"""Bringing the stored cell table, the retained topic and the backfill together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.operators.messages import decoded_columns, field_columns, one_per_position, parse_messages
from aerolog.operators.state import cells_to_readings
from aerolog.schemas import DECODED_COLUMNS, METRICS


def overlap_reconciliation(cells: DataFrame, messages: DataFrame) -> DataFrame:
    """Positions held by both the table and the topic whose contents disagree.

    ``invalid_message`` when the topic's message is not valid, else
    ``different_values`` when the row key, the timestamp text or any typed
    metric differs (null equal to null). Each side is shuffled once, on
    (partition, offset), and the join reuses that partitioning (or broadcasts
    a side that adaptive execution measures as small).
    """
    # Partitioned on the position first, the per-write pivot, the topic's
    # de-duplication and the join all use one partitioning: no reshuffle.
    stored = cells_to_readings(cells.repartition("partition", "offset"))
    parsed = parse_messages(messages, ["partition", "offset", "reason", *field_columns()])
    topic = one_per_position(
        parsed.select(
            "partition",
            "offset",
            F.col("reason").isNotNull().alias("_invalid"),
            *[c.alias(f"m_{n}") for c, n in zip(decoded_columns(), ["sensor_id", "timestamp", *METRICS])],
        )
    )
    joined = stored.join(topic, ["partition", "offset"])
    differs = ~F.col("sensor_id").eqNullSafe(F.col("m_sensor_id")) | ~F.col("timestamp").eqNullSafe(
        F.col("m_timestamp")
    )
    for m in METRICS:
        differs = differs | ~F.col(m).eqNullSafe(F.col(f"m_{m}"))
    issue = F.when(F.col("_invalid"), "invalid_message").when(differs, "different_values")
    flagged = joined.select("partition", "offset", issue.alias("issue")).where(F.col("issue").isNotNull())
    return flagged.groupBy("partition", "offset").agg(F.max("issue").alias("issue"))


def unified_readings(gateway: DataFrame, topic: DataFrame, stored: DataFrame) -> DataFrame:
    """All readings as one typed history, each once, with their ``source``.

    ``gateway`` has its own log, so its positions never meet the others'.
    ``topic`` (decoded messages) and ``stored`` (writes of the cell table)
    share positions: where the topic has a valid message, it alone counts.
    Both meet on the position; ``stored`` made from cells partitioned by it is
    not shuffled again. Readings with an empty sensor
    id or no event time are left out afterwards, so an unusable message still
    replaces what the table stored for it.
    """
    topic = topic.repartition("partition", "offset")
    both = topic.select(*DECODED_COLUMNS, F.lit(True).alias("_sent")).unionByName(
        stored.select(*DECODED_COLUMNS, F.lit(False).alias("_sent"))
    )
    # Messages come first at a position; copies of one share its sensor id, so they are neighbours.
    at_position = Window.partitionBy("offset", "partition").orderBy(F.desc("_sent"), "sensor_id")
    both = both.withColumn("_any_sent", F.first("_sent").over(at_position))
    both = both.withColumn("_before", F.lag(F.struct("sensor_id")).over(at_position))
    both = both.where((F.col("_sent") == F.col("_any_sent")) & ~F.col("_before").eqNullSafe(F.struct("sensor_id")))
    usable = (F.col("sensor_id") != "") & F.col("event_time").isNotNull()
    return (
        gateway.select(F.lit("gateway").alias("source"), *DECODED_COLUMNS)
        .unionByName(both.select(F.lit("topic").alias("source"), *DECODED_COLUMNS))
        .where(usable)
    )


def delivery_outcomes(messages: DataFrame, cells: DataFrame, starts: DataFrame) -> DataFrame:
    """What became of each message: partition, offset, start_offset and ``outcome``.

    Before the ingest's start offset a message is ``delivered`` when the table
    holds its position, else ``lost`` if valid and ``rejected`` if not. From
    the start on it is ``repeated`` when stored (a restart writes it again),
    else ``pending``. ``starts`` has one row per topic partition, a bound set
    by the topic's configuration, so it is broadcast. Message bytes are not
    shuffled.
    """
    checked = parse_messages(messages, ["partition", "offset", "reason"])
    stored = cells.select("partition", "offset").distinct().withColumn("_stored", F.lit(True))
    joined = one_per_position(checked).join(stored, ["partition", "offset"], "left")
    joined = joined.join(F.broadcast(starts), "partition")
    is_stored, consumed = F.col("_stored").isNotNull(), F.col("offset") < F.col("start_offset")
    outcome = (
        F.when(consumed & is_stored, "delivered")
        .when(consumed & F.col("reason").isNull(), "lost")
        .when(consumed, "rejected")
        .when(is_stored, "repeated")
        .otherwise("pending")
    )
    return joined.select("partition", "offset", "start_offset", outcome.alias("outcome"))


OUTCOMES = ("delivered", "lost", "rejected", "repeated", "pending")


def delivery_counts(outcomes: DataFrame) -> DataFrame:
    """Messages per partition and outcome; the outcomes add up to the partition's messages."""
    counts = [F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES]
    return outcomes.groupBy("partition", "start_offset").agg(*counts)

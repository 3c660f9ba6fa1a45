"""Laying an unkeyed topic out anew, keyed by sensor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolog.functions import jsonfields as J
from aerolog.operators.messages import field_columns, parse_messages
from aerolog.operators.ordered import HOUR_US, chunk_index, chunked_once, row_number_by


def rekey_by_sensor(messages: DataFrame, partitions: int | Column, chunk_us: int = HOUR_US) -> DataFrame:
    """Every message with its key and its place in a topic of ``partitions`` partitions.

    ``message_key`` is the sensor id of a valid message and decides the new
    partition by hash. Messages without a valid sensor id have no key and
    spread by their old position. ``new_offset`` counts from 0 in arrival
    order. It is numbered per arrival hour and the counts of earlier hours
    added, so a partition with a busy sensor splits over many tasks.
    """
    columns = ["partition", "offset", "log_ts", "value"]
    parsed = parse_messages(messages, [*columns, "reason", *field_columns(["sensor_id"])])
    key = F.when(F.col("reason").isNull(), J.as_string(F.col("_v_sensor_id"), F.col("_k_sensor_id")))
    keyed = parsed.select(key.alias("message_key"), *columns)
    place = F.when(F.col("message_key").isNotNull(), F.xxhash64("message_key")).otherwise(
        F.xxhash64("partition", "offset")
    )
    placed = keyed.select(
        F.pmod(place, partitions).cast("int").alias("new_partition"),
        "*",
        chunk_index(F.col("log_ts"), chunk_us).alias("_chunk"),
    )
    once = chunked_once(placed, ["new_partition"], "_chunk")
    order = ["log_ts", "partition", "offset"]
    numbered = row_number_by(once, ["new_partition"], "_chunk", order, "_nth", descending=False, out_type="long")
    return numbered.select("new_partition", (F.col("_nth") - 1).alias("new_offset"), "message_key", *columns)

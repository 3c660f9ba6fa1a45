"""The topic as a transport: publish, replay in one batch, subscribe as a stream.

Two transports carry the same message schema (topic, partition, offset,
log_ts, value):

* a Kafka topic, through Spark's ``kafka`` source and sink, where ``log_ts``
  is the broker's append time (the source's ``timestamp`` column);
* a Parquet folder, written by append and read by path, which keeps the
  position columns the caller supplies, so publishing needs no global sort.

Addresses and folders are arguments. A streaming read's position lives in the
query's checkpoint, which plays the part of a consumer group's commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.functions import jsonfields as J
from aerolog.functions.jsontext import keys_once
from aerolog.operators.messages import fence, one_per_position
from aerolog.schemas import MESSAGE_SCHEMA, TOPIC


def kafka_source_options(
    bootstrap_servers: str,
    topic: str = TOPIC,
    starting_offsets: str = "earliest",
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options for reading a topic with Spark's Kafka source.

    ``starting_offsets`` applies only when the query has no checkpoint yet;
    afterwards the checkpoint's offsets win, so a restart resumes.
    ``min_partitions`` splits busy topic partitions into more tasks.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
        "includeHeaders": "false",
    }
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    return options


def kafka_sink_options(bootstrap_servers: str, topic: str = TOPIC) -> dict[str, str]:
    """Options for appending unkeyed messages to a topic with Spark's Kafka sink."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def from_kafka_rows(kafka_rows: DataFrame) -> DataFrame:
    """Kafka source rows in the message schema; broker append time becomes log_ts."""
    return kafka_rows.select(
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("log_ts"),
        F.col("value"),
    )


def starting_offsets_json(starts: DataFrame, topic: str = TOPIC) -> DataFrame:
    """A one-row frame with the Kafka ``startingOffsets`` JSON for per-partition starts.

    ``starts`` has (partition, start_offset), one row per topic partition.
    """
    entries = F.map_from_entries(
        F.collect_list(F.struct(F.col("partition").cast("string"), F.col("start_offset")))
    )
    return starts.agg(F.to_json(F.create_map(F.lit(topic), entries)).alias("startingOffsets"))


def read_topic_folder(spark: SparkSession, folder: str, file_glob: str | None = None) -> DataFrame:
    """The messages in a topic folder, as one batch."""
    reader = spark.read.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def subscribe_topic_folder(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """The topic folder as an unbounded stream of messages, in file arrival order.

    Started with a fresh checkpoint the query reads everything retained;
    restarted from its checkpoint it continues after the last committed batch.
    ``min_partitions`` spreads each micro-batch round-robin over that many
    tasks, for topics landed as a few large files (a micro-batch of many
    files already has enough splits).
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(folder)
    return stream.repartition(min_partitions) if min_partitions else stream


def subscribe_topic_kafka(spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC) -> DataFrame:
    """The Kafka topic as an unbounded stream of messages (needs the Kafka connector)."""
    rows = spark.readStream.format("kafka").options(**kafka_source_options(bootstrap_servers, topic)).load()
    return from_kafka_rows(rows)


def replay_topic(messages: DataFrame) -> DataFrame:
    """Every retained message as JSON text of its parsed value, one row per position.

    ``payload`` is null when the value is null, not UTF-8, or not exactly one
    JSON document; any document counts, objects or not. The document's own
    text is the payload, so key order and number spelling are kept; where an
    object repeats a key, at any depth, the key keeps its first place and its
    last value. No position is saved.
    """
    text = J.message_text(F.col("value"))
    staged = messages.select("partition", "offset", "log_ts", text.alias("_text"))
    staged = staged.withColumn("_elems", J.document_array(F.col("_text")))
    single = F.when(J.single_document(F.col("_text"), F.col("_elems")).isNotNull(), F.btrim("_text", F.lit(J.JSON_WHITESPACE)))
    staged = one_per_position(fence(staged.select("partition", "offset", "log_ts", single.alias("_text"))))
    return staged.select("partition", "offset", "log_ts", keys_once(F.col("_text")).alias("payload"))


def publish_messages(messages: DataFrame, folder: str) -> None:
    """Appends a batch of messages to a topic folder, positions as given."""
    cols = [c for c in MESSAGE_SCHEMA.fieldNames() if c in messages.columns]
    out = messages.select(*cols)
    if "topic" not in out.columns:
        out = out.withColumn("topic", F.lit(TOPIC))
    out.select(*MESSAGE_SCHEMA.fieldNames()).write.mode("append").parquet(folder)


def publish_stream(messages: DataFrame, folder: str, checkpoint: str, available_now: bool = True):
    """Appends a stream of messages to a topic folder; returns the running query.

    The file sink commits each micro-batch's files together, and the
    checkpoint makes a restart continue without writing a batch twice.
    """
    cols = [c for c in MESSAGE_SCHEMA.fieldNames() if c in messages.columns]
    out = messages.select(*cols)
    if "topic" not in out.columns:
        out = out.withColumn("topic", F.lit(TOPIC))
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (
        out.select(*MESSAGE_SCHEMA.fieldNames())
        .writeStream.format("parquet")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def publish_messages_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = TOPIC) -> None:
    """Appends a batch of unkeyed messages to a Kafka topic (needs the Kafka connector)."""
    messages.select("value").write.format("kafka").options(
        **kafka_sink_options(bootstrap_servers, topic)
    ).save()

"""The ingest job as Structured Streaming queries.

``start_ingest`` is the restartable ingest: every valid message becomes its
six cells and every invalid one a dead letter with its reason and position,
both appended through one file sink partitioned by kind. A micro-batch's
files become visible together when the sink commits the batch, so a
message's six cells appear together or not at all; the checkpoint records
which input was consumed, so a restart resumes without loss or duplicates.

``start_strict_ingest`` is stricter: the first invalid message in arrival order
stops the job with an error. Cells of the messages before it in the failing
micro-batch are written first, and every restart meets the same message again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolog.operators.messages import (
    field_columns,
    invalid_message_error,
    parse_messages,
    stored_columns,
    wide_rows_to_cells,
)
from aerolog.functions import jsonfields as J
from aerolog.schemas import QUALIFIERS


def cells_from_parsed(parsed: DataFrame, family: str = "cf1") -> DataFrame:
    """Cells of the valid rows of a ``parse_messages`` frame."""
    valid = parsed.where(F.col("reason").isNull())
    wide = valid.select(
        J.as_string(F.col("_v_sensor_id"), F.col("_k_sensor_id")).alias("row_key"),
        *stored_columns(),
        "log_ts",
        "partition",
        "offset",
    )
    return wide_rows_to_cells(wide, family)


def trigger_options(available_now: bool = True, interval: str | None = None) -> dict:
    if available_now:
        return {"availableNow": True}
    return {"processingTime": interval or "10 seconds"}


def ingest_rows(stream: DataFrame, family: str = "cf1") -> DataFrame:
    """Both outputs of the ingest as one frame, told apart by ``kind``.

    ``kind = 'cell'`` rows are the six cells of each valid message;
    ``kind = 'dead_letter'`` rows carry an invalid message's position, its
    bytes untouched (``raw``) and its ``reason``. Each message is parsed once
    and expanded by one generator into its six cells or its dead letter.
    """
    parsed = parse_messages(stream, ["log_ts", "partition", "offset", "value", "reason", *field_columns()])
    # Per-batch outcome counts, reported in the query's progress as observed metrics.
    parsed = parsed.observe(
        "ingest_outcomes",
        F.count(F.lit(1)).alias("messages"),
        F.count(F.col("reason")).alias("invalid"),
    )
    row_key = J.as_string(F.col("_v_sensor_id"), F.col("_k_sensor_id"))
    texts = dict(zip(QUALIFIERS, stored_columns()))

    def out(kind, key, fam, qualifier, text, raw, reason):
        return F.struct(
            F.lit(kind).alias("kind"),
            key.cast("string").alias("row_key"),
            fam.cast("string").alias("family"),
            qualifier.cast("string").alias("qualifier"),
            text.cast("string").alias("value"),
            raw.cast("binary").alias("raw"),
            reason.cast("string").alias("reason"),
        )

    none = F.lit(None)
    cells = F.array(*[out("cell", row_key, F.lit(family), F.lit(q), texts[q], none, none) for q in QUALIFIERS])
    dead = F.array(out("dead_letter", none, none, none, none, F.col("value"), F.col("reason")))
    rows = parsed.select(
        "log_ts", "partition", "offset", F.inline(F.when(F.col("reason").isNull(), cells).otherwise(dead))
    )
    return rows.select(
        "kind", "row_key", "family", "qualifier", "value", "log_ts", "partition", "offset", "raw", "reason"
    )


def start_ingest(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Starts the ingest: one file-sink query writing cells and dead letters.

    The sink is partitioned by ``kind``, so cells and dead letters land in
    their own folders; a micro-batch's files of both kinds become visible in
    one commit.
    """
    return (
        ingest_rows(stream)
        .writeStream.format("parquet")
        .partitionBy("kind")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def read_ingested_cells(spark: SparkSession, table_path: str) -> DataFrame:
    """The cell table the ingest wrote, one cell per (partition, offset, qualifier).

    Copies of a position in the topic are one message; the sink may hold
    their cells more than once, so readers keep one.
    """
    cells = spark.read.parquet(table_path).where(F.col("kind") == "cell")
    cells = cells.select("row_key", "family", "qualifier", "value", "log_ts", "partition", "offset")
    return cells.dropDuplicates(["partition", "offset", "qualifier"])


def read_dead_letters(spark: SparkSession, table_path: str) -> DataFrame:
    """The invalid messages the ingest set aside, with their reason, one per position."""
    dead = spark.read.parquet(table_path).where(F.col("kind") == "dead_letter")
    dead = dead.select("partition", "offset", "log_ts", F.col("raw").alias("value"), "reason")
    return dead.dropDuplicates(["partition", "offset"])


class InvalidMessageError(RuntimeError):
    """Raised by the strict ingest at the first invalid message."""


def strict_batch_writer(cells_path: str):
    """A ``foreachBatch`` function that writes cells up to the first invalid message.

    Each micro-batch's cells are appended to its own ``batch_id=<n>`` folder;
    a replayed batch appends the same cells again, and readers keep one cell
    per (partition, offset, qualifier).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(
            batch, ["log_ts", "partition", "offset", "reason", *field_columns()]
        ).persist()
        try:
            order = F.struct("log_ts", "partition", "offset")
            first_bad = (
                parsed.where(F.col("reason").isNotNull())
                .agg(F.min(F.struct(order.alias("pos"), F.col("reason"))).alias("bad"))
                .first()["bad"]
            )
            keep = parsed
            if first_bad is not None:
                pos = first_bad["pos"]
                before = F.struct(
                    F.lit(pos["log_ts"]).alias("log_ts"),
                    F.lit(pos["partition"]).alias("partition"),
                    F.lit(pos["offset"]).alias("offset"),
                )
                keep = parsed.where(order < before)
            cells_from_parsed(keep).write.mode("append").parquet(
                f"{cells_path}/batch_id={batch_id}"
            )
            if first_bad is not None:
                pos = first_bad["pos"]
                message = invalid_message_error(
                    F.lit(pos["partition"]), F.lit(pos["offset"]), F.lit(first_bad["reason"])
                )
                text = batch.sparkSession.range(1).select(message).first()[0]
                raise InvalidMessageError(text)
        finally:
            parsed.unpersist()

    return write


def start_strict_ingest(
    stream: DataFrame,
    cells_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Starts the strict ingest, which stops at the first invalid message."""
    return (
        stream.writeStream.foreachBatch(strict_batch_writer(cells_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )

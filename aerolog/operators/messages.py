"""Validating and decoding topic messages.

Every message-reading job starts here. ``parse_messages`` parses each message
once into a VARIANT and derives, per message, the validation ``reason`` (null
when valid) and each reading key's value and JSON type. The projections below
(decoded readings, stored text, audit records) all read those columns, so the
parse is shared and runs map-side, before any shuffle.

All operators here are row-wise: they work unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolog.functions import jsonfields as J
from aerolog.functions.timetext import iso_wall_clock
from aerolog.schemas import DECODED_COLUMNS, FIELDS, METRICS, QUALIFIERS


def _v(name: str) -> str:
    return f"_v_{name}"


def _k(name: str) -> str:
    return f"_k_{name}"


def parse_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds the parsed document and the validation outcome to each message.

    Added columns: ``doc`` (the single JSON document as VARIANT, null unless
    the bytes are UTF-8 text of exactly one JSON document), ``is_object``,
    ``reason`` (null when valid, else the first failing check in
    ``aerolog.schemas.REASONS``), and for each reading key ``_v_<key>``
    (its VARIANT value) and ``_k_<key>`` (its JSON type name).

    The stages are separate projections so that the parse is computed once
    per row and referenced by later expressions, not re-evaluated. ``keep``
    names the columns the caller reads; only those cross the plan boundary
    after the parse (all of them when omitted).
    """
    staged = messages.withColumn("_text", J.message_text(F.col("value")))
    staged = staged.withColumn("_elems", J.document_array(F.col("_text")))
    staged = staged.withColumn("doc", J.single_document(F.col("_text"), F.col("_elems")))
    staged = staged.withColumn(
        "is_object", F.col("doc").isNotNull() & J.is_object_text(F.col("_text"))
    )
    obj = F.when(F.col("is_object"), F.col("doc"))
    staged = staged.select("*", *[J.field(obj, f).alias(_v(f)) for f in FIELDS])
    staged = staged.select("*", *[J.kind(F.col(_v(f))).alias(_k(f)) for f in FIELDS])
    missing = F.lit(False)
    for f in FIELDS:
        missing = missing | F.col(_v(f)).isNull()
    sensor_ok = (F.col(_k("sensor_id")) == "STRING") & (
        F.col(_v("sensor_id")).cast("string") != ""
    )
    reason = (
        F.when(F.col("value").isNull(), "malformed_json")
        .when(F.col("_text").isNull(), "invalid_utf8")
        .when(F.col("doc").isNull(), "malformed_json")
        .when(~F.col("is_object"), "not_an_object")
        .when(missing, "missing_field")
        .when(~sensor_ok, "bad_sensor_id")
        .when(F.col(_k("timestamp")) != "STRING", "bad_timestamp")
    )
    staged = staged.withColumn("reason", reason).drop("_elems")
    return fence(staged.select(*keep) if keep else staged)


def fence(df: DataFrame) -> DataFrame:
    """The same rows, behind a plan boundary that filters cannot cross.

    Catalyst pushes a filter below the projections it reads by substituting
    their expressions; over the parse this would re-run the JSON parse in
    every branch of the predicate. A one-element ``inline`` is evaluated once
    per row and keeps later filters above it, so each message is parsed once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def field_columns(names=FIELDS) -> list[str]:
    """The per-key value and type columns ``parse_messages`` adds."""
    return [c for f in names for c in (_v(f), _k(f))]


POSITION_COLUMNS = ["log_ts", "partition", "offset"]


def with_reason(messages: DataFrame) -> DataFrame:
    """The messages with their validation ``reason`` column (null when valid)."""
    return parse_messages(messages, [*messages.columns, "reason"])


def decoded_columns() -> list[Column]:
    """Typed reading columns over a ``parse_messages`` frame."""
    cols = [
        J.as_string(F.col(_v("sensor_id")), F.col(_k("sensor_id"))).alias("sensor_id"),
        J.as_string(F.col(_v("timestamp")), F.col(_k("timestamp"))).alias("timestamp"),
    ]
    cols += [J.as_double(F.col(_v(m)), F.col(_k(m))).alias(m) for m in METRICS]
    return cols


def decode_valid(messages: DataFrame) -> DataFrame:
    """Typed readings of the valid messages, one row per message row.

    Copies of a position (whole repeated rows) are not removed here; see
    ``decode_readings``.
    """
    return decoded_readings(parse_messages(messages, [*POSITION_COLUMNS, "reason", *field_columns()]))


def decoded_readings(parsed: DataFrame) -> DataFrame:
    """Typed readings of the valid rows of a ``parse_messages`` frame."""
    typed = parsed.where(F.col("reason").isNull()).select(*decoded_columns(), *POSITION_COLUMNS)
    return typed.withColumn("event_time", iso_wall_clock(F.col("timestamp"))).select(
        *DECODED_COLUMNS
    )


def one_per_position(df: DataFrame) -> DataFrame:
    """Keeps one row per (partition, offset); rows sharing one are copies.

    The hash shuffle on the position spreads evenly whatever the sensor mix.
    """
    return df.dropDuplicates(["partition", "offset"])


def decode_readings(messages: DataFrame) -> DataFrame:
    """Valid messages as typed readings, one row per (partition, offset).

    Columns: sensor_id, timestamp, the five metrics (JSON numbers as DOUBLE,
    anything else null), event_time (the timestamp as an ISO-8601 wall clock,
    zone ignored, null if unreadable) and the position. Extra keys are
    dropped; a repeated key keeps its last value.
    """
    return one_per_position(decode_valid(messages))


def stored_columns() -> list[Column]:
    """The six stored text values over a ``parse_messages`` frame."""
    return [
        J.stored_text(F.col(_v(q)), F.col(_k(q))).alias(q) for q in QUALIFIERS
    ]


def to_wide_rows(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Each valid message as its row key and six stored text values.

    The row key is the sensor id. Values are rendered as the ingest job stores
    them (see ``aerolog.functions.jsonfields.stored_text``).
    """
    parsed = parse_messages(messages, [*POSITION_COLUMNS, "reason", *field_columns()])
    wide = parsed.where(F.col("reason").isNull()).select(
        J.as_string(F.col(_v("sensor_id")), F.col(_k("sensor_id"))).alias("row_key"),
        *stored_columns(),
        "log_ts",
        "partition",
        "offset",
    )
    return one_per_position(wide) if dedupe else wide


def json_value_text(col: Column, numeric: bool) -> Column:
    """A column's value as JSON text, the way the producer's encoder writes it.

    Strings are quoted and escaped, null is ``null``; doubles print as JSON
    numbers, and NaN and the infinities as the bare tokens ``NaN``,
    ``Infinity`` and ``-Infinity``, which strict JSON readers reject.
    """
    quoted = F.to_json(F.array(col))
    inner = F.substring(quoted, F.lit(2), F.length(quoted) - 2)
    if not numeric:
        return inner
    return (
        F.when(F.isnan(col), F.lit("NaN"))
        .when(col == float("inf"), F.lit("Infinity"))
        .when(col == float("-inf"), F.lit("-Infinity"))
        .otherwise(inner)
    )


def encode_readings(readings: DataFrame) -> DataFrame:
    """Typed readings as UTF-8 JSON messages, keys in the producer's order.

    Nulls are written as JSON null. A NaN metric is written as the bare token
    ``NaN``, as the producer's encoder does, so such a message is rejected as
    malformed when read back. The position columns are kept.
    """
    parts = [
        F.concat(F.lit(f'"{f}":'), json_value_text(F.col(f), f in METRICS)) for f in FIELDS
    ]
    text = F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))
    return readings.select("partition", "offset", "log_ts", F.encode(text, "UTF-8").alias("value"))


def to_cells(messages: DataFrame, family: str = "cf1", dedupe: bool = True) -> DataFrame:
    """Each valid message's wide row fanned out to six cells of one family.

    Null text never drops a cell: a null metric is stored as ``None``. The
    fan-out runs after the position de-duplication, so the shuffle carries one
    wide row per message rather than six cells.
    """
    wide = to_wide_rows(messages, dedupe=dedupe)
    return wide_rows_to_cells(wide, family)


def wide_rows_to_cells(wide: DataFrame, family: str = "cf1") -> DataFrame:
    """Six (row_key, family, qualifier, value) cells per wide row, keeping the position."""
    # Unlike unpivot, inline keeps the rows' partitioning by position.
    cells = F.array(*[F.struct(F.lit(q).alias("qualifier"), F.col(q).alias("value")) for q in QUALIFIERS])
    return wide.select("row_key", "log_ts", "partition", "offset", F.inline(cells)).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "value", "log_ts", "partition", "offset"
    )


def audit_messages(messages: DataFrame) -> DataFrame:
    """One audit record per message: INFO when it would be stored, else ERROR and the reason."""
    parsed = with_reason(messages)
    level = F.when(F.col("reason").isNull(), "INFO").otherwise("ERROR")
    audit = parsed.select("partition", "offset", "log_ts", "value", level.alias("level"), "reason")
    return one_per_position(audit)


def invalid_messages(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """The invalid messages with their reason, bytes untouched: the dead letters."""
    dead = with_reason(messages).where(F.col("reason").isNotNull())
    dead = dead.select("partition", "offset", "log_ts", "value", "reason")
    return one_per_position(dead) if dedupe else dead


def invalid_message_error(partition: Column, offset: Column, reason: Column) -> Column:
    return F.concat(
        F.lit("invalid message at partition "),
        partition.cast("string"),
        F.lit(", offset "),
        offset.cast("string"),
        F.lit(": "),
        reason,
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """The messages unchanged, one per position, failing the query at any invalid one.

    The check is a filter on ``assert_true``, so even counting the result
    evaluates it; the error names the message's partition, offset and reason.
    """
    parsed = with_reason(messages)
    error = invalid_message_error(F.col("partition"), F.col("offset"), F.col("reason"))
    checked = parsed.where(F.assert_true(F.col("reason").isNull(), error).isNull())
    return one_per_position(checked.select("topic", "partition", "offset", "log_ts", "value"))

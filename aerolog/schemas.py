"""Schemas and fixed names shared by every job."""

from pyspark.sql import types as T

TOPIC = "sensor-readings"
FAMILY = "cf1"

# The seven keys of a reading, in the order a producer writes them.
FIELDS = ("sensor_id", "timestamp", "temperature", "humidity", "pm25", "co2", "nox")
# The five numeric metrics of a reading.
METRICS = ("temperature", "humidity", "pm25", "co2", "nox")
# The six qualifiers written per reading in family cf1, in write order.
QUALIFIERS = ("timestamp", "temperature", "humidity", "pm25", "co2", "nox")

# Validation outcomes, in the order they are tested: the first that applies wins.
REASONS = (
    "invalid_utf8",
    "malformed_json",
    "not_an_object",
    "missing_field",
    "bad_sensor_id",
    "bad_timestamp",
)

# Specified sensor output ranges, inclusive.
METRIC_RANGES = {
    "temperature": (15.0, 35.0),
    "humidity": (30.0, 90.0),
    "pm25": (5.0, 50.0),
    "co2": (300.0, 800.0),
    "nox": (0.0, 100.0),
}

# Arrival-order columns: (log_ts, partition, offset) orders messages totally.
POSITION = ("log_ts", "partition", "offset")

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("log_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("log_ts", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

READING_SCHEMA = T.StructType(
    [T.StructField("sensor_id", T.StringType()), T.StructField("timestamp", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in METRICS]
    + [
        T.StructField("log_ts", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

GROUP_OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_ts", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

DECODED_COLUMNS = (
    "sensor_id",
    "timestamp",
    *METRICS,
    "event_time",
    "log_ts",
    "partition",
    "offset",
)

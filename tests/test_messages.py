"""Validation, decoding and stored text of single messages, one case per rule.

The messages are made up for the tests, around one base reading.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from aerolog.operators import messages as M
from aerolog.schemas import MESSAGE_SCHEMA

BASE = (
    '{"sensor_id": "sensor_7", "timestamp": "2024-01-01T00:00:03.250000", "temperature": 21.5, '
    '"humidity": 40.0, "pm25": 12.34, "co2": 415.2, "nox": 0.0}'
)


def with_pm25(text: str) -> str:
    return BASE.replace('"pm25": 12.34', f'"pm25": {text}')


# (case, message bytes, expected reason, expected stored pm25 text, expected typed pm25)
CASES = [
    ("plain", BASE, None, "12.34", 12.34),
    ("extra key", BASE[:-1] + ', "o3": 1}', None, "12.34", 12.34),
    ("integer", with_pm25("20"), None, "20", 20.0),
    ("trailing zero", with_pm25("20.50"), None, "20.5", 20.5),
    ("negative", with_pm25("-1.5"), None, "-1.5", -1.5),
    ("null", with_pm25("null"), None, "None", None),
    ("true", with_pm25("true"), None, "True", None),
    ("false", with_pm25("false"), None, "False", None),
    ("text", with_pm25('"high"'), None, "high", None),
    ("repeated key", BASE[:-1] + ', "pm25": 99.5}', None, "99.5", 99.5),
    ("whole float", with_pm25("40.0"), None, "40.0", 40.0),
    ("exponent", with_pm25("1.5e2"), None, "150.0", 150.0),
    ("missing nox", BASE.replace(', "nox": 0.0', ""), "missing_field", None, None),
    ("NOX in other case", BASE.replace('"nox"', '"NOX"'), "missing_field", None, None),
    ("numeric sensor", BASE.replace('"sensor_7"', "7"), "bad_sensor_id", None, None),
    ("null sensor", BASE.replace('"sensor_7"', "null"), "bad_sensor_id", None, None),
    ("empty sensor", BASE.replace('"sensor_7"', '""'), "bad_sensor_id", None, None),
    ("numeric timestamp", BASE.replace('"2024-01-01T00:00:03.250000"', "5"), "bad_timestamp", None, None),
    ("null timestamp", BASE.replace('"2024-01-01T00:00:03.250000"', "null"), "bad_timestamp", None, None),
    ("truncated", BASE[:40], "malformed_json", None, None),
    ("single quotes", BASE.replace('"', "'"), "malformed_json", None, None),
    ("empty", "", "malformed_json", None, None),
    ("blank", "  \n", "malformed_json", None, None),
    ("trailing junk", BASE + " junk", "malformed_json", None, None),
    ("trailing bracket", BASE + "]", "malformed_json", None, None),
    ("two documents", BASE + " " + BASE, "malformed_json", None, None),
    ("NaN", with_pm25("NaN"), "malformed_json", None, None),
    ("Infinity", with_pm25("Infinity"), "malformed_json", None, None),
    ("array", "[1]", "not_an_object", None, None),
    ("json null", "null", "not_an_object", None, None),
    ("number", "42", "not_an_object", None, None),
    ("surrounding space", "  " + BASE + "\n", None, "12.34", 12.34),
]


@pytest.fixture(scope="module")
def parsed(spark):
    data = [
        ("sensor-readings", 0, i, dt.datetime(2024, 1, 1, 0, 0, i), text.encode("utf-8"))
        for i, (_, text, *_rest) in enumerate(CASES)
    ]
    n = len(data)
    data.append(("sensor-readings", 0, n, dt.datetime(2024, 1, 1, 0, 1), b'{"sensor_id": "\xff"}'))
    data.append(("sensor-readings", 0, n + 1, dt.datetime(2024, 1, 1, 0, 2), None))
    df = spark.createDataFrame(data, MESSAGE_SCHEMA)
    reasons = {r["offset"]: r["reason"] for r in M.with_reason(df).collect()}
    wide = {r["offset"]: r for r in M.to_wide_rows(df).collect()}
    typed = {r["offset"]: r for r in M.decode_readings(df).collect()}
    return reasons, wide, typed, n


@pytest.mark.parametrize("index", range(len(CASES)), ids=[c[0] for c in CASES])
def test_case(parsed, index):
    reasons, wide, typed, _ = parsed
    _, text, reason, stored, value = CASES[index]
    assert reasons[index] == reason
    if reason is None:
        assert wide[index]["pm25"] == stored
        assert typed[index]["pm25"] == value
        assert wide[index]["row_key"] == json.loads(text)["sensor_id"]
    else:
        assert index not in wide and index not in typed


def test_bad_utf8_and_null_value(parsed):
    reasons, _, _, n = parsed
    assert reasons[n] == "invalid_utf8"
    assert reasons[n + 1] == "malformed_json"


def test_stored_text_of_other_fields(parsed):
    _, wide, typed, _ = parsed
    row = wide[0]
    assert (row["timestamp"], row["temperature"], row["humidity"], row["co2"], row["nox"]) == (
        "2024-01-01T00:00:03.250000",
        "21.5",
        "40.0",
        "415.2",
        "0.0",
    )
    assert typed[0]["event_time"] == dt.datetime(2024, 1, 1, 0, 0, 3, 250000)


def test_event_time_forms(spark):
    from aerolog.functions.timetext import iso_wall_clock

    texts = [
        ("2026-03-01T18:04:48.394577", dt.datetime(2026, 3, 1, 18, 4, 48, 394577)),
        ("2026-03-01T18:04:48.394", dt.datetime(2026, 3, 1, 18, 4, 48, 394000)),
        ("2026-03-01T18:04:48", dt.datetime(2026, 3, 1, 18, 4, 48)),
        ("2026-03-01T18:04:48.394577+01:00", dt.datetime(2026, 3, 1, 18, 4, 48, 394577)),
        ("2026-03-01T18:04:48Z", dt.datetime(2026, 3, 1, 18, 4, 48)),
        ("soon", None),
        ("N/A", None),
        ("03/01/2026 18:04:48", None),
        ("", None),
        ("2026-02-30T00:00:00", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(iso_wall_clock(F.col("t"))).collect()]
    assert got == [e for _, e in texts]


def test_encode_then_decode_round_trips(spark):
    from aerolog.schemas import READING_SCHEMA

    rows = [
        ("sensor_1", "2024-01-01T10:00:00", 20.0, 40.5, 0.001, 415.25, None, dt.datetime(2024, 1, 1), 0, 0),
        ("sensor_é", None, -1.5, 1e-05, 12345678.5, 0.0, 99.99, dt.datetime(2024, 1, 1), 0, 1),
        (None, "soon", None, None, None, None, None, dt.datetime(2024, 1, 1), 0, 2),
    ]
    readings = spark.createDataFrame(rows, READING_SCHEMA)
    messages = M.encode_readings(readings).withColumn("topic", F.lit("t"))
    decoded = {r["offset"]: r for r in M.decode_valid(messages).collect()}
    reasons = {r["offset"]: r["reason"] for r in M.with_reason(messages).collect()}
    assert reasons == {0: None, 1: "bad_timestamp", 2: "bad_sensor_id"}
    first = decoded[0]
    assert (first["sensor_id"], first["timestamp"], first["temperature"], first["pm25"], first["nox"]) == (
        "sensor_1",
        "2024-01-01T10:00:00",
        20.0,
        0.001,
        None,
    )
    text = messages.where("offset = 1").first()["value"].decode("utf-8")
    assert list(json.loads(text)) == ["sensor_id", "timestamp", "temperature", "humidity", "pm25", "co2", "nox"]
    assert json.loads(text)["humidity"] == 1e-05


def test_validate_fails_even_when_counted(spark):
    df = spark.createDataFrame(
        [("t", 0, 0, dt.datetime(2024, 1, 1), BASE.encode()), ("t", 0, 1, dt.datetime(2024, 1, 1), b"{bad")],
        MESSAGE_SCHEMA,
    )
    with pytest.raises(Exception, match="partition 0, offset 1: malformed_json"):
        M.validate_messages(df).count()
    good = df.where("offset = 0").unionByName(df.where("offset = 0"))
    assert M.validate_messages(good).count() == 1

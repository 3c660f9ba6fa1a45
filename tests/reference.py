"""Brute-force reference computations in plain Python, for comparing the Spark jobs.

Each function reads table rows with pyarrow and computes a job's result the
obvious way: one message at a time with ``json.loads``, whole groups sorted
in memory. They only serve small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

FIELDS = ("sensor_id", "timestamp", "temperature", "humidity", "pm25", "co2", "nox")
METRICS = FIELDS[2:]
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}:\d{2})?$")


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _reject_constant(text):
    raise ValueError(f"non-finite number {text}")


def reason(value: bytes | None) -> str | None:
    if value is None:
        return "malformed_json"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "malformed_json"
    if not isinstance(doc, dict):
        return "not_an_object"
    if any(k not in doc for k in FIELDS):
        return "missing_field"
    if not isinstance(doc["sensor_id"], str) or doc["sensor_id"] == "":
        return "bad_sensor_id"
    if not isinstance(doc["timestamp"], str):
        return "bad_timestamp"
    return None


def number(x) -> float | None:
    if isinstance(x, bool) or not isinstance(x, (int, float)):
        return None
    return float(x)


def wall_clock(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    m = ISO.match(text)
    if not m:
        return None
    try:
        return dt.datetime.fromisoformat(m.group(1)[:26])
    except ValueError:
        return None


def utc_naive(ts: dt.datetime) -> dt.datetime:
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def positions(folder: str) -> list[dict]:
    """One message per (partition, offset)."""
    seen = {}
    for r in rows(folder, "messages"):
        seen.setdefault((r["partition"], r["offset"]), r)
    return list(seen.values())


def readings(folder: str) -> list[dict]:
    """Valid messages decoded, one per position."""
    out = []
    for r in positions(folder):
        if reason(r["value"]) is not None:
            continue
        doc = json.loads(r["value"].decode("utf-8"))
        rec = {"sensor_id": doc["sensor_id"], "timestamp": doc["timestamp"]}
        rec.update({m: number(doc[m]) for m in METRICS})
        rec["event_time"] = wall_clock(doc["timestamp"])
        rec["log_ts"] = utc_naive(r["log_ts"])
        rec["partition"], rec["offset"] = r["partition"], r["offset"]
        out.append(rec)
    return out


def seq(r: dict):
    return (r["log_ts"], r["partition"], r["offset"])


def by_sensor(recs: list[dict]) -> dict[str, list[dict]]:
    groups = defaultdict(list)
    for r in recs:
        groups[r["sensor_id"]].append(r)
    return groups


def latest_readings(recs: list[dict]) -> dict[str, dict]:
    return {s: max(g, key=seq) for s, g in by_sensor(recs).items()}


def median(values: list[float]) -> float:
    v = sorted(values)
    n = len(v)
    return v[n // 2] if n % 2 else (v[n // 2 - 1] + v[n // 2]) / 2


def finite(x) -> bool:
    return x is not None and not (isinstance(x, float) and math.isnan(x))

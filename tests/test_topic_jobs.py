"""Every topic job against a brute-force computation over the real test tables."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest

from aerolog.operators import timeseries
from aerolog.plans import jobs, topic
from tests import reference as R
from tests.compare import assert_rows
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    folder = data_dir(request.param)
    return folder, R.readings(folder)


def _day(t: dt.datetime) -> dt.date:
    return t.date()


def _hour(t: dt.datetime) -> dt.datetime:
    return t.replace(minute=0, second=0, microsecond=0)


def test_decode_readings(spark, case):
    folder, recs = case
    assert_rows(topic.decode_readings(spark, folder), recs, ["partition", "offset"])


def test_audit_and_quarantine(spark, case):
    folder, _ = case
    exp = []
    for r in R.positions(folder):
        why = R.reason(r["value"])
        exp.append({"partition": r["partition"], "offset": r["offset"], "level": "INFO" if why is None else "ERROR", "reason": why})
    assert_rows(jobs.audit_messages(spark, folder), exp, ["partition", "offset"], columns=["level", "reason"])
    dead = [e for e in exp if e["reason"] is not None]
    assert_rows(jobs.quarantine_invalid_messages(spark, folder), dead, ["partition", "offset"], columns=["reason"])


def test_to_cells(spark, case):
    folder, recs = case
    exp = []
    for r in R.positions(folder):
        if R.reason(r["value"]) is None:
            doc = json.loads(r["value"])
            for q in ("timestamp", "temperature", "humidity", "pm25", "co2", "nox"):
                v = doc[q]
                text = v if isinstance(v, str) else str(v)
                if isinstance(v, (list, dict)) or (isinstance(v, float) and (abs(v) < 1e-3 or abs(v) >= 1e7) and v != 0):
                    text = None  # rendering of these values is left open
                exp.append({"row_key": doc["sensor_id"], "qualifier": q, "value": text, "partition": r["partition"], "offset": r["offset"]})
    got = jobs.to_cells(spark, folder)
    open_keys = {(e["partition"], e["offset"], e["qualifier"]) for e in exp if e["value"] is None}
    got = got.collect()
    assert len(got) == len(exp)
    want = {(e["partition"], e["offset"], e["qualifier"]): e for e in exp}
    for g in got:
        k = (g["partition"], g["offset"], g["qualifier"])
        assert g["family"] == "cf1" and g["row_key"] == want[k]["row_key"]
        if k not in open_keys:
            assert g["value"] == want[k]["value"], (k, g["value"], want[k]["value"])


def test_latest_and_newest(spark, case):
    folder, recs = case
    latest = list(R.latest_readings(recs).values())
    assert_rows(topic.latest_readings(spark, folder), latest, ["sensor_id"])
    timed = [r for r in recs if r["event_time"] is not None]
    newest = [max(g, key=lambda r: (r["event_time"], R.seq(r))) for g in R.by_sensor(timed).values()]
    assert_rows(topic.newest_readings_by_event_time(spark, folder), newest, ["sensor_id"])


def test_dedup_readings(spark, case):
    folder, recs = case
    groups = defaultdict(list)
    for r in recs:
        groups[(r["sensor_id"], r["timestamp"])].append(r)
    exp = [max(g, key=R.seq) for g in groups.values()]
    assert_rows(topic.dedup_readings(spark, folder), exp, ["sensor_id", "timestamp"])


def test_stale_overwrites(spark, case):
    folder, recs = case
    exp = []
    for s, g in R.by_sensor(recs).items():
        last = max(g, key=R.seq)["event_time"]
        times = [r["event_time"] for r in g if r["event_time"] is not None]
        newest = max(times) if times else None
        if newest is not None and (last is None or last < newest):
            exp.append({"sensor_id": s, "last_event_time": last, "newest_event_time": newest})
    assert_rows(topic.stale_overwrites(spark, folder), exp, ["sensor_id"])


def test_reason_counts_and_throughput(spark, case):
    folder, _ = case
    counts = Counter()
    through = defaultdict(lambda: [0, 0])
    for r in R.positions(folder):
        h = _hour(R.utc_naive(r["log_ts"]))
        counts[(h, R.reason(r["value"]) or "ok")] += 1
        through[(r["partition"], h)][0] += 1
        through[(r["partition"], h)][1] += len(r["value"]) if r["value"] is not None else 0
    exp = [{"hour": h, "reason": w, "messages": n} for (h, w), n in counts.items()]
    assert_rows(topic.reason_counts_by_hour(spark, folder), exp, ["hour", "reason"])
    exp = [{"partition": p, "hour": h, "messages": v[0], "bytes": v[1]} for (p, h), v in through.items()]
    assert_rows(topic.partition_throughput_hourly(spark, folder), exp, ["partition", "hour"])


def _object(value):
    try:
        doc = json.loads(value.decode("utf-8"), parse_constant=R._reject_constant)
    except (ValueError, AttributeError):
        return None
    return doc if isinstance(doc, dict) else None


def test_oversized_messages(spark, case):
    folder, _ = case
    exp = []
    for r in R.positions(folder):
        if r["value"] is not None and len(r["value"]) > 1024:
            doc = _object(r["value"])
            sid = doc.get("sensor_id") if doc else None
            exp.append({"partition": r["partition"], "offset": r["offset"], "bytes": len(r["value"]),
                        "sensor_id": sid if isinstance(sid, str) else None})
    assert_rows(topic.oversized_messages(spark, folder), exp, ["partition", "offset"])


def test_irregular_sensor_ids(spark, case):
    import re

    folder, recs = case
    regular = re.compile(r"sensor_[1-9][0-9]*")
    c = Counter(r["sensor_id"] for r in recs if not regular.fullmatch(r["sensor_id"]) or not r["sensor_id"].isascii())
    exp = [{"sensor_id": s, "messages": n, "chars": len(s)} for s, n in c.items()]
    assert_rows(topic.irregular_sensor_ids(spark, folder), exp, ["sensor_id"])


RANGES = {"temperature": (15, 35), "humidity": (30, 90), "pm25": (5, 50), "co2": (300, 800), "nox": (0, 100)}


def test_range_violations(spark, case):
    folder, recs = case
    exp = []
    for r in recs:
        for m, (lo, hi) in RANGES.items():
            v = r[m]
            if v is not None and (math.isnan(v) or v < lo or v > hi):
                exp.append({"sensor_id": r["sensor_id"], "partition": r["partition"], "offset": r["offset"], "metric": m, "value": v})
    assert_rows(topic.range_violations(spark, folder), exp, ["partition", "offset", "metric"])


def test_schema_drift_and_field_profile(spark, case):
    folder, _ = case
    keys = defaultdict(list)
    profile = {f: Counter() for f in R.FIELDS}
    for r in R.positions(folder):
        doc = _object(r["value"]) if r["value"] is not None else None
        if doc is None:
            continue
        for k in doc:
            if k not in R.FIELDS:
                keys[k].append(R.utc_naive(r["log_ts"]))
        for f in R.FIELDS:
            v = doc.get(f, KeyError)
            kind = ("missing" if v is KeyError else "nulls" if v is None else "booleans" if isinstance(v, bool)
                    else "numbers" if isinstance(v, (int, float)) else "strings" if isinstance(v, str) else "nested")
            profile[f][kind] += 1
    exp = [{"key_name": k, "messages": len(t), "first_seen": min(t), "last_seen": max(t)} for k, t in keys.items()]
    assert_rows(topic.schema_drift_keys(spark, folder), exp, ["key_name"])
    classes = ["numbers", "nulls", "booleans", "strings", "nested", "missing"]
    exp = [{"field": f, **{c: profile[f][c] for c in classes}} for f in R.FIELDS]
    assert_rows(topic.field_quality_profile(spark, folder), exp, ["field"])


def test_duplicate_payloads(spark, case):
    folder, _ = case
    groups = defaultdict(list)
    for r in R.positions(folder):
        if r["value"] is not None:
            groups[r["value"]].append(r)
    exp = []
    for v, g in groups.items():
        if len(g) >= 2:
            first = min(g, key=lambda r: (R.utc_naive(r["log_ts"]), r["partition"], r["offset"]))
            exp.append({"value": v, "copies": len(g), "first_partition": first["partition"],
                        "first_offset": first["offset"], "last_ts": max(R.utc_naive(r["log_ts"]) for r in g)})
    assert_rows(topic.duplicate_payloads(spark, folder), exp, ["value"])


def test_partition_summary(spark, case):
    folder, _ = case
    all_rows = R.rows(folder, "messages")
    per = defaultdict(list)
    for r in all_rows:
        per[r["partition"]].append(r)
    exp = []
    for p, g in per.items():
        offs = {r["offset"] for r in g}
        bad = set()
        for r in g:
            if r["value"] is not None:
                try:
                    r["value"].decode("utf-8")
                except UnicodeDecodeError:
                    bad.add(r["offset"])
        exp.append({"partition": p, "min_offset": min(offs), "max_offset": max(offs), "messages": len(offs),
                    "missing": max(offs) - min(offs) + 1 - len(offs), "duplicate_rows": len(g) - len(offs),
                    "first_ts": min(R.utc_naive(r["log_ts"]) for r in g), "last_ts": max(R.utc_naive(r["log_ts"]) for r in g),
                    "invalid_utf8": len(bad)})
    assert_rows(topic.partition_summary(spark, folder), exp, ["partition"])


def _mean(xs):
    return sum(xs) / len(xs) if xs else None


def test_hourly_and_daily_summaries(spark, case):
    folder, recs = case
    timed = [r for r in recs if r["event_time"] is not None]
    hourly = defaultdict(list)
    daily = defaultdict(list)
    for r in timed:
        hourly[(r["sensor_id"], _hour(r["event_time"]))].append(r)
        daily[(r["sensor_id"], _day(r["event_time"]))].append(r)
    exp = [{"sensor_id": s, "window_start": h, "readings": len(g),
            **{m: _mean([r[m] for r in g if R.finite(r[m])]) for m in R.METRICS}} for (s, h), g in hourly.items()]
    assert_rows(topic.hourly_sensor_averages(spark, folder), exp, ["sensor_id", "window_start"])
    exp = []
    for (s, d), g in daily.items():
        row = {"sensor_id": s, "day": d, "readings": len(g), **{m: _mean([r[m] for r in g if r[m] is not None]) for m in R.METRICS}}
        p = [r["pm25"] for r in g if r["pm25"] is not None]
        c = [r["co2"] for r in g if r["co2"] is not None]
        row["pm25_max"] = max(p) if p else None
        row["co2_max"] = max(c) if c else None
        exp.append(row)
    assert_rows(topic.daily_sensor_summary(spark, folder), exp, ["sensor_id", "day"])


def _daily_pm25(recs):
    daily = defaultdict(list)
    for r in recs:
        if r["event_time"] is not None and r["pm25"] is not None:
            daily[(r["sensor_id"], _day(r["event_time"]))].append(r["pm25"])
    return {k: (sum(v) / len(v), len(v)) for k, v in daily.items()}


def test_exceedances_streaks_and_index(spark, case):
    folder, recs = case
    daily = _daily_pm25(recs)
    exc = {k: v for k, v in daily.items() if v[0] > 15.0}
    exp = [{"sensor_id": s, "day": d, "mean_pm25": m, "readings": n} for (s, d), (m, n) in exc.items()]
    assert_rows(topic.pm25_daily_exceedances(spark, folder), exp, ["sensor_id", "day"])
    streaks = []
    for s in {s for s, _ in exc}:
        days = sorted(d for t, d in exc if t == s)
        start = prev = days[0]
        for d in days[1:] + [None]:
            if d is not None and (d - prev).days == 1:
                prev = d
                continue
            streaks.append({"sensor_id": s, "first_day": start, "last_day": prev, "days": (prev - start).days + 1})
            start = prev = d
    assert_rows(topic.exceedance_streaks(spark, folder), streaks, ["sensor_id", "first_day"])
    bps = [(0.0, 9.0, 0, 50, "Good"), (9.1, 35.4, 51, 100, "Moderate"), (35.5, 55.4, 101, 150, "Unhealthy for Sensitive Groups"),
           (55.5, 125.4, 151, 200, "Unhealthy"), (125.5, 225.4, 201, 300, "Very Unhealthy"), (225.5, 325.4, 301, 500, "Hazardous")]
    from decimal import Decimal

    exact = defaultdict(list)
    for r in recs:
        if r["event_time"] is not None and r["pm25"] is not None:
            exact[(r["sensor_id"], _day(r["event_time"]))].append(Decimal(repr(r["pm25"])))
    exp = []
    for (s, d), vals in exact.items():
        c = max(math.floor(sum(vals) / len(vals) * 10) / 10, 0.0)
        for lo, hi, ilo, ihi, name in bps:
            if c <= hi:
                aqi = math.floor((ihi - ilo) / (hi - lo) * (c - lo) + ilo + 0.5)
                break
        else:
            aqi, name = 500, "Hazardous"
        exp.append({"sensor_id": s, "day": d, "pm25_trunc": c, "aqi": aqi, "category": name})
    assert_rows(topic.pm25_aqi_daily(spark, folder), exp, ["sensor_id", "day"])


def test_rolling_24h_forgets_a_huge_value(spark):
    hours = [(0, 5.0), (1, 1e17), (23, None), (24, 7.0), (25, 10.0), (25.5, 20.0), (60, None)]
    t0 = dt.datetime(2024, 1, 1, 6)
    rows = [("a", t0 + dt.timedelta(hours=h), 0, i, v) for i, (h, v) in enumerate(hours)]
    readings = spark.createDataFrame(rows, "sensor_id string, event_time timestamp_ntz, partition int, offset long, pm25 double")
    got = {r["offset"]: (r["mean24"], r["n24"]) for r in timeseries.rolling_24h_pm25(readings).collect()}
    assert got == {0: (5.0, 1), 1: (5e16, 2), 2: (5e16, 2), 3: (5e16, 2), 4: (8.5, 2), 5: (37 / 3, 3), 6: (None, 0)}



def test_rolling_24h(spark, case):
    folder, recs = case
    exp = []
    for s, g in R.by_sensor([r for r in recs if r["event_time"] is not None]).items():
        g = sorted(g, key=lambda r: r["event_time"])
        for r in g:
            t = r["event_time"]
            win = [x["pm25"] for x in g if t - dt.timedelta(hours=24) < x["event_time"] <= t and x["pm25"] is not None]
            exp.append({"sensor_id": s, "event_time": t, "partition": r["partition"], "offset": r["offset"],
                        "mean24": _mean(win), "n24": len(win)})
    assert_rows(topic.rolling_24h_pm25(spark, folder), exp, ["partition", "offset"])


def test_gap_filled_and_time_weighted(spark, case):
    folder, recs = case
    hourly = defaultdict(list)
    points = defaultdict(list)
    for r in recs:
        if r["event_time"] is not None and R.finite(r["pm25"]):
            hourly[(r["sensor_id"], _hour(r["event_time"]))].append(r["pm25"])
            points[(r["sensor_id"], r["event_time"])].append(r["pm25"])
    per = defaultdict(dict)
    for (s, h), v in hourly.items():
        per[s][h] = sum(v) / len(v)
    exp = []
    for s, hs in per.items():
        h, last = min(hs), None
        while h <= max(hs):
            if h in hs:
                last = hs[h]
            exp.append({"sensor_id": s, "hour": h, "pm25": last, "filled": h not in hs})
            h += dt.timedelta(hours=1)
    assert_rows(topic.hourly_gap_filled_pm25(spark, folder), exp, ["sensor_id", "hour"])
    by = defaultdict(list)
    for (s, t), v in points.items():
        by[s].append((t, sum(v) / len(v)))
    exp = []
    for s, pts in by.items():
        pts.sort()
        days = defaultdict(list)
        for t, v in pts:
            days[t.date()].append((t, v))
        for d, dp in days.items():
            midnight = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
            area = 0.0
            for i, (t, v) in enumerate(dp):
                end = dp[i + 1][0] if i + 1 < len(dp) else midnight
                area += v * (end - t).total_seconds()
            cov = (midnight - dp[0][0]).total_seconds()
            exp.append({"sensor_id": s, "day": d, "twa": area / cov, "covered_seconds": cov})
    assert_rows(topic.time_weighted_daily_pm25(spark, folder), exp, ["sensor_id", "day"], rel=1e-9, abs_=1e-6)


def test_ewma(spark, case):
    folder, recs = case
    exp = []
    for s, g in R.by_sensor([r for r in recs if r["event_time"] is not None and R.finite(r["pm25"])]).items():
        e = None
        for r in sorted(g, key=lambda r: (r["event_time"], R.seq(r))):
            e = r["pm25"] if e is None else 0.1 * r["pm25"] + 0.9 * e
            exp.append({"sensor_id": s, "event_time": r["event_time"], "partition": r["partition"], "offset": r["offset"], "pm25": r["pm25"], "ewma": e})
    assert_rows(topic.ewma_pm25(spark, folder), exp, ["partition", "offset"], rel=1e-9, abs_=1e-9)


def test_late_arrivals(spark, case):
    folder, recs = case
    exp = []
    for s, g in R.by_sensor(recs).items():
        newest = None
        for r in sorted(g, key=R.seq):
            t = r["event_time"]
            if t is not None and newest is not None and t < newest:
                exp.append({"sensor_id": s, "event_time": t, "behind_us": (newest - t) // dt.timedelta(microseconds=1),
                            "log_ts": r["log_ts"], "partition": r["partition"], "offset": r["offset"]})
            if t is not None:
                newest = t if newest is None else max(newest, t)
    assert_rows(topic.late_arrivals(spark, folder), exp, ["partition", "offset"])


def test_outages_sessions_activity(spark, case):
    folder, recs = case
    outages, sessions, activity = [], [], []
    for s, g in R.by_sensor(recs).items():
        g = sorted(g, key=R.seq)
        start, count, prev = None, 0, None
        for r in g:
            t = r["log_ts"]
            if prev is not None and (t - prev).total_seconds() > 3600:
                outages.append({"sensor_id": s, "gap_start": prev, "gap_end": t, "gap_seconds": (t - prev).total_seconds()})
            if prev is None or (t - prev).total_seconds() >= 1800:
                if start is not None:
                    sessions.append({"sensor_id": s, "session_start": start, "session_end": prev, "messages": count})
                start, count = t, 0
            count += 1
            prev = t
        sessions.append({"sensor_id": s, "session_start": start, "session_end": prev, "messages": count})
        activity.append({"sensor_id": s, "messages": len(g), "first_arrival": g[0]["log_ts"], "last_arrival": g[-1]["log_ts"],
                         "event_days": len({r["event_time"].date() for r in g if r["event_time"] is not None}),
                         "invalid_metrics": sum(r[m] is None for r in g for m in R.METRICS)})
    assert_rows(topic.sensor_outages(spark, folder), outages, ["sensor_id", "gap_start"])
    assert_rows(topic.sensor_sessions(spark, folder), sessions, ["sensor_id", "session_start"])
    assert_rows(topic.sensor_activity(spark, folder), activity, ["sensor_id"])


def test_stale_sensors(spark, case):
    folder, recs = case
    newest = max(R.utc_naive(r["log_ts"]) for r in R.rows(folder, "messages"))
    exp = []
    for s, g in R.by_sensor(recs).items():
        last = max(r["log_ts"] for r in g)
        if last < newest - dt.timedelta(hours=24):
            exp.append({"sensor_id": s, "last_arrival": last, "silent_hours": (newest - last).total_seconds() / 3600})
    assert_rows(topic.stale_sensors(spark, folder), exp, ["sensor_id"])


def _delays(recs):
    d = defaultdict(list)
    for r in recs:
        if r["event_time"] is not None:
            d[r["sensor_id"]].append((r["log_ts"] - r["event_time"]).total_seconds())
    return d


def test_clock_skew(spark, case):
    folder, recs = case
    exp = []
    for s, v in _delays(recs).items():
        m = R.median(v)
        if abs(m) > 1800:
            exp.append({"sensor_id": s, "n": len(v), "median_delay": m})
    assert_rows(topic.clock_skew_sensors(spark, folder), exp, ["sensor_id"], rel=1e-9, abs_=1e-6)


def _rank_ok(values, q, got, n):
    v = sorted(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(v) if x == got]
    return ranks and any(abs(r - target) <= 0.01 * n for r in ranks)


def test_quantile_sketches(spark, case):
    folder, recs = case
    delays = _delays(recs)
    got = {r["sensor_id"]: r for r in topic.arrival_delay_quantiles(spark, folder).collect()}
    assert set(got) == set(delays)
    for s, v in delays.items():
        assert got[s]["n"] == len(v)
        for q, c in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(v, q, got[s][c], len(v)), (s, c)
    hourly = defaultdict(list)
    for r in recs:
        if r["event_time"] is not None and R.finite(r["pm25"]):
            hourly[_hour(r["event_time"])].append(r)
    got = {r["hour"]: r for r in topic.approx_hourly_pm25_quantiles(spark, folder).collect()}
    assert set(got) == set(hourly)
    for h, g in hourly.items():
        v = [r["pm25"] for r in g]
        for q, c in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            assert _rank_ok(v, q, got[h][c], len(v)), (h, c)
    exp = [{"hour": h, "n": len(g), "median": R.median([r["pm25"] for r in g]), "sensors": len({r["sensor_id"] for r in g})}
           for h, g in hourly.items()]
    assert_rows(topic.hourly_fleet_median_pm25(spark, folder), exp, ["hour"])


def test_distinct_sensors_per_hour(spark, case):
    folder, recs = case
    hourly = defaultdict(list)
    for r in recs:
        hourly[_hour(r["log_ts"])].append(r["sensor_id"])
    got = {r["hour"]: r for r in topic.approx_distinct_sensors_per_hour(spark, folder).collect()}
    got = {R.utc_naive(k): v for k, v in got.items()}
    assert set(got) == set(hourly)
    for h, ids in hourly.items():
        true = len(set(ids))
        assert got[h]["messages"] == len(ids)
        if true < 100:
            assert got[h]["sensors"] == true
        else:
            assert abs(got[h]["sensors"] - true) <= 0.1 * true


def test_sensor_shares_and_rankings(spark, case):
    folder, recs = case
    counts = Counter(r["sensor_id"] for r in recs)
    n = sum(counts.values())
    exp = [{"sensor_id": s, "messages": c, "share": c / n} for s, c in counts.items() if c >= n / 100]
    assert_rows(topic.hot_sensors(spark, folder), exp, ["sensor_id"])
    top = topic.approx_top_sensors(spark, folder).collect()
    true_top = sorted(counts.values(), reverse=True)[:20]
    for r in top:
        assert abs(r["messages"] - counts[r["sensor_id"]]) <= 0.001 * n
        assert counts[r["sensor_id"]] >= true_top[-1] - 0.001 * n
    listed = {r["sensor_id"] for r in top}
    assert all(s in listed for s, c in counts.items() if c > 0.05 * n)
    assert [r["rank"] for r in sorted(top, key=lambda r: -r["messages"])] == list(range(1, len(top) + 1))
    means = {}
    for s, g in R.by_sensor(recs).items():
        v = [r["pm25"] for r in g if R.finite(r["pm25"])]
        if v:
            means[s] = (sum(v) / len(v), len(v))
    order = sorted(means, key=lambda s: (-means[s][0], s.encode("utf-8")))[:10]
    exp = [{"rank": i + 1, "sensor_id": s, "mean_pm25": means[s][0], "n": means[s][1]} for i, s in enumerate(order)]
    assert_rows(topic.top_polluted_sensors(spark, folder), exp, ["rank"])
    daily = defaultdict(list)
    for r in recs:
        if r["event_time"] is not None and R.finite(r["co2"]):
            daily[(r["event_time"].date(), r["sensor_id"])].append(r["co2"])
    exp = []
    for d in {d for d, _ in daily}:
        ms = {s: sum(v) / len(v) for (dd, s), v in daily.items() if dd == d}
        distinct = sorted(set(ms.values()), reverse=True)
        exp += [{"day": d, "sensor_id": s, "mean_co2": m, "rank": distinct.index(m) + 1} for s, m in ms.items()]
    assert_rows(topic.daily_co2_rank(spark, folder), exp, ["day", "sensor_id"])


def test_correlations_and_anomalies(spark, case):
    import statistics

    folder, recs = case
    exp = []
    for s, g in R.by_sensor(recs).items():
        row = {"sensor_id": s}
        for x, y, c, n in (("temperature", "humidity", "temp_humidity", "n_th"), ("pm25", "nox", "pm25_nox", "n_pn")):
            pairs = [(r[x], r[y]) for r in g if R.finite(r[x]) and R.finite(r[y])]
            row[n] = len(pairs)
            xs, ys = [p[0] for p in pairs], [p[1] for p in pairs]
            ok = len(pairs) >= 2 and statistics.pvariance(xs) > 0 and statistics.pvariance(ys) > 0
            row[c] = statistics.correlation(xs, ys) if ok else None
        exp.append(row)
    assert_rows(topic.metric_correlations(spark, folder), exp, ["sensor_id"], rel=1e-6, abs_=1e-9)
    exp = []
    for s, g in R.by_sensor(recs).items():
        v = [r for r in g if R.finite(r["pm25"])]
        if not v:
            continue
        m = sum(r["pm25"] for r in v) / len(v)
        sd = math.sqrt(sum((r["pm25"] - m) ** 2 for r in v) / len(v))
        for r in v:
            if sd > 0 and abs(r["pm25"] - m) > 3 * sd:
                exp.append({"sensor_id": s, "partition": r["partition"], "offset": r["offset"], "pm25": r["pm25"], "z": (r["pm25"] - m) / sd})
    assert_rows(topic.zscore_anomalies(spark, folder), exp, ["partition", "offset"], rel=1e-6)


def test_trend_and_regression(spark, case):
    import numpy as np

    folder, recs = case
    origin = dt.datetime(2026, 1, 1)
    exp = []
    for s, g in R.by_sensor(recs).items():
        pts = [((r["event_time"] - origin).total_seconds() / 86400, r["pm25"]) for r in g if r["event_time"] is not None and R.finite(r["pm25"])]
        if not pts:
            continue
        xs = np.array([p[0] for p in pts])
        ys = np.array([p[1] for p in pts])
        if len(pts) >= 2 and xs.var() > 0:
            slope, intercept = np.polyfit(xs, ys, 1)
        else:
            slope = intercept = None
        exp.append({"sensor_id": s, "n": len(pts), "slope": slope, "intercept": intercept})
    assert_rows(topic.pm25_trend_per_sensor(spark, folder), exp, ["sensor_id"], rel=1e-5, abs_=1e-6)
    pts = np.array([(r["pm25"], r["temperature"], r["humidity"]) for r in recs
                    if all(R.finite(r[c]) for c in ("pm25", "temperature", "humidity"))])
    X = np.column_stack([np.ones(len(pts)), pts[:, 1], pts[:, 2]])
    b, *_ = np.linalg.lstsq(X, pts[:, 0], rcond=None)
    resid = pts[:, 0] - X @ b
    r2 = 1 - (resid ** 2).sum() / ((pts[:, 0] - pts[:, 0].mean()) ** 2).sum()
    got = topic.pm25_weather_regression(spark, folder).first()
    assert got["n"] == len(pts)
    for name, want in zip(("b0", "b1", "b2", "r2"), (*b, r2)):
        assert math.isclose(got[name], want, rel_tol=1e-6, abs_tol=1e-9), (name, got[name], want)

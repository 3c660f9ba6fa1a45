"""Comparing a DataFrame with expected rows, keyed, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def keyed(rows, key: list[str]) -> dict:
    out = {}
    for r in rows:
        d = {k: _norm(v) for k, v in (r.asDict() if hasattr(r, "asDict") else r).items()}
        k = tuple(d[c] for c in key)
        assert k not in out, f"key {k} repeated"
        out[k] = d
    return out


def assert_rows(df, expected: list[dict], key: list[str], rel=1e-9, abs_=1e-9, columns=None):
    got = keyed(df.collect(), key)
    exp = keyed(expected, key)
    missing = set(exp) - set(got)
    extra = set(got) - set(exp)
    assert not missing and not extra, f"missing {sorted(missing)[:5]} extra {sorted(extra)[:5]}"
    cols = columns or list(next(iter(exp.values())).keys()) if exp else []
    bad = []
    for k, e in exp.items():
        g = got[k]
        for c in cols:
            if not _close(g[c], e[c], rel, abs_):
                bad.append((k, c, g[c], e[c]))
    assert not bad, f"{len(bad)} differences, e.g. {bad[:5]}"

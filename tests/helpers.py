"""Building small made-up inputs for tests."""

from __future__ import annotations

import datetime as dt
import json

from logwarden.schemas import HOST_LINES, RAW_TOPIC

BASE = dt.datetime(2026, 3, 2, 10, 0, 0)


def at(minutes: float = 0, seconds: float = 0) -> dt.datetime:
    """A time ``minutes:seconds`` past the base hour."""
    return BASE + dt.timedelta(minutes=minutes, seconds=seconds)


def iso(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%SZ")


def event(type_: str | None, t: dt.datetime | None = None, **fields) -> dict:
    rec = {}
    if type_ is not None:
        rec["type"] = type_
    if t is not None:
        rec["timestamp"] = iso(t)
    rec.update(fields)
    return rec


def topic(spark, records) -> "DataFrame":
    """A raw topic table from dicts (JSON-encoded), text or bytes."""
    rows = []
    for i, r in enumerate(records):
        if isinstance(r, dict):
            value = json.dumps(r).encode()
        elif isinstance(r, str):
            value = r.encode()
        else:
            value = r
        rows.append((value, "logs.raw", i % 3, i, BASE))
    return spark.createDataFrame(rows, RAW_TOPIC)


def lines(spark, rows) -> "DataFrame":
    """Host lines from (source, line) pairs or full tuples."""
    out = []
    for r in rows:
        if len(r) == 2:
            source, line = r
            out.append(("10.0.0.1", "web1.example", BASE, source, None, line))
        else:
            out.append(r)
    return spark.createDataFrame(out, HOST_LINES)

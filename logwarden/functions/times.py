"""Time parsing and bucketing that do not depend on the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The collectors' timestamp text: whole seconds, UTC, trailing ``Z``.
ISO_SECONDS_Z = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"

#: A JSON number literal.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def interval_seconds(text: str | int | float) -> int:
    """Seconds in an interval such as ``"5 minutes"`` or ``"30 seconds"``."""
    if isinstance(text, (int, float)):
        return int(text)
    m = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", text.lower())
    if not m or m.group(2) not in _UNITS:
        raise ValueError(f"unsupported interval: {text!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def iso_utc_seconds(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` as a UTC timestamp; anything else is NULL.

    Fractional seconds, numeric offsets, a space instead of ``T`` and
    impossible dates all give NULL rather than an error.
    """
    return F.when(text.rlike(ISO_SECONDS_Z),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def epoch_seconds(seconds: Column) -> Column:
    """Epoch seconds (an exact decimal, or its text) as a timestamp, to the
    microsecond; anything that is not a number gives NULL."""
    micros = (seconds.try_cast("decimal(18,6)") * F.lit(1000000)).try_cast("bigint")
    return F.timestamp_micros(micros)


def event_time(timestamp_text: Column, at_seconds: Column) -> Column:
    """The event time of a collector record.

    ``timestamp`` in the collectors' exact form; when it is absent or NULL,
    the transport's ``@timestamp`` read as epoch seconds.  Any other
    ``timestamp`` text gives NULL.
    """
    return F.when(timestamp_text.isNull(), epoch_seconds(at_seconds)) \
            .otherwise(iso_utc_seconds(timestamp_text))


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    width = seconds * 1000000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)).cast("bigint") * F.lit(width))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400 * 1000000)).cast("int"))

"""Decoding the raw record topic.

The topic carries many JSON shapes at once: typed collector events, host CPU
samples, syslog records, payloads wrapped as text and plain junk.  These
operators turn messages into typed rows without ever failing on a bad one.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.functions import (
    CORRUPT, checked_record, epoch_seconds, event_time, is_json_object, is_quoted, iso_utc_seconds,
    json_record, may_hold_text, repaired_text, utf8_text, utc_day,
)
from logwarden.functions.times import JSON_NUMBER
from logwarden.schemas import EPOCH, EVENT_COLUMNS, EVENT_FIELDS

def parse_records(raw: DataFrame, fields: Mapping[str, T.DataType] = EVENT_FIELDS,
                  types: Sequence[str] | None = None,
                  keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Read the named fields of every message's JSON object.

    ``types`` restricts the work to records whose ``type`` could be one of
    the given values: other messages are skipped by a substring test before
    the JSON parse.  The result has the ``keep`` columns and one column per
    field; messages that are not JSON objects give all-NULL fields.
    """
    text = utf8_text(F.col("value"))
    df = raw
    if types:
        df = df.where(may_hold_text(text, *[json.dumps(t) for t in types]))
    rec = json_record(text, fields)
    # ``inline`` of a one-element array turns the parsed struct into columns
    # through a Generate node.  Filters on those columns cannot be pushed
    # below it, so the JSON text is parsed once per message instead of once
    # per predicate that reads a field.
    return df.select(*keep, F.inline(F.array(rec)))


def with_event_time(df: DataFrame, fallback: bool = True) -> DataFrame:
    """Add ``event_time`` from ``timestamp`` (and ``@timestamp`` as fallback).

    With ``fallback=False`` only the collector's ``timestamp`` is read.
    """
    if fallback:
        et = event_time(F.col("timestamp"), F.col("`@timestamp`"))
    else:
        et = iso_utc_seconds(F.col("timestamp"))
    return df.withColumn("event_time", et)


def typed_events(df: DataFrame) -> DataFrame:
    """Keep records that carry a ``type``."""
    return df.where(F.col("type").isNotNull())


def events_of(df: DataFrame, *types: str) -> DataFrame:
    """Route records by exact, case-sensitive ``type``."""
    if len(types) == 1:
        return df.where(F.col("type") == types[0])
    return df.where(F.col("type").isin(list(types)))


def decode_events(raw: DataFrame, types: Sequence[str] | None = None,
                  fields: Sequence[str] | None = None, fallback: bool = True,
                  extra: Mapping[str, T.DataType] | None = None,
                  keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Flat typed event rows with ``event_time``, untyped records dropped.

    ``types`` optionally narrows the result to those exact type values, which
    lets the scan skip most messages before parsing.  ``fields`` optionally
    narrows the event fields read; ``extra`` reads further fields by type;
    ``keep`` names the message columns carried through.
    """
    wanted = list(fields) if fields is not None else [
        c for c in EVENT_COLUMNS if c in EVENT_FIELDS]
    spec = {k: EVENT_FIELDS[k] for k in ("type", "timestamp", "@timestamp")}
    spec.update({k: EVENT_FIELDS[k] for k in wanted})
    spec.update(extra or {})
    df = parse_records(raw, spec, types=types, keep=keep)
    df = typed_events(df)
    if types:
        df = events_of(df, *types)
    df = with_event_time(df, fallback)
    out = list(keep) + [c for c in EVENT_COLUMNS if (c in wanted or c == "type") and c not in keep]
    out += [k for k in (extra or {}) if k not in out]
    return df.select(*out, "event_time")


def event_time_failures(raw: DataFrame) -> DataFrame:
    """Typed records whose event time cannot be read (so windows skip them)."""
    fields = {k: EVENT_FIELDS[k] for k in ("type", "agent_ip", "timestamp", "@timestamp")}
    df = typed_events(parse_records(raw, fields))
    df = with_event_time(df)
    return df.where(F.col("event_time").isNull()) \
             .select("partition", "offset", "type", "agent_ip", "timestamp")


def typed_event_counts(raw: DataFrame) -> DataFrame:
    """Records per exact ``type`` value (NULL for untyped records).

    ``timed`` counts those with a readable event time.
    """
    fields = {k: T.StringType() for k in ("type", "timestamp", "@timestamp")}
    checked = checked_record(utf8_text(F.col("value")), fields)
    df = raw.select(F.inline(F.array(checked))).where(F.col(CORRUPT).isNull())
    df = with_event_time(df)
    return df.groupBy("type").agg(F.count(F.lit(1)).alias("records"),
                                  F.count("event_time").alias("timed"))


def is_record(value: Column) -> Column:
    """A message that is valid UTF-8 and holds a JSON object."""
    return F.coalesce(F.is_valid_utf8(value), F.lit(False)) & is_json_object(utf8_text(value))


def fallback_envelope() -> Column:
    """The archive document for a message that is not a JSON object."""
    return F.to_json(F.struct(repaired_text(F.col("value")).alias("message"),
                              F.col("topic"), F.col("partition"), F.col("offset")),
                     {"ignoreNullFields": "false"})


def to_documents(raw: DataFrame) -> DataFrame:
    """One archive document per message, none dropped.

    A JSON object is kept as sent; anything else (invalid UTF-8, arrays,
    numbers, empty or broken text) is wrapped in an envelope holding the
    text, topic, partition and offset.
    """
    doc = F.when(is_record(F.col("value")), utf8_text(F.col("value"))) \
           .otherwise(fallback_envelope())
    return raw.select("partition", "offset", doc.alias("doc"))


#: ISO-8601 text with a zone designator.
ISO_ZONED = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
             r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")


def time_of_text(at: Column, doc: Column) -> Column:
    """The ``@timestamp`` of a document, read as text: a number is epoch seconds,
    a string is ISO-8601 with zone; anything else, a quoted number too, is NULL."""
    return F.when(at.rlike(JSON_NUMBER), F.when(~is_quoted(doc, "@timestamp"), epoch_seconds(at.try_cast(EPOCH)))) \
            .when(at.rlike(ISO_ZONED), at.try_cast("timestamp"))


def document_time(doc: Column) -> Column:
    """A document's own ``@timestamp``: epoch seconds or ISO-8601 with zone."""
    return time_of_text(json_record(doc, {"@timestamp": T.StringType()}).getField("@timestamp"), doc)


def with_ingest_time(docs: DataFrame, now: Column | None = None) -> DataFrame:
    """Add ``at_time`` (the document's time, else ``now``) and its UTC ``day``.

    ``now`` defaults to the time the query runs.
    """
    clock = now if now is not None else F.current_timestamp()
    at_time = F.coalesce(document_time(F.col("doc")), clock)
    return docs.withColumn("at_time", at_time).withColumn("day", utc_day(F.col("at_time")))


def archive_documents(raw: DataFrame, now: Column | None = None) -> DataFrame:
    """Archive rows: ``partition, offset, doc, at_time, day``.

    Equal to :func:`to_documents` then :func:`with_ingest_time`, with one JSON
    parse per message giving both the object test and ``@timestamp``.
    """
    text = utf8_text(F.col("value"))
    checked = checked_record(text, {"@timestamp": T.StringType()})
    df = raw.select("partition", "offset", "topic", "value", F.inline(F.array(checked)))
    is_rec = F.coalesce(F.is_valid_utf8(F.col("value")), F.lit(False)) & F.col(CORRUPT).isNull()
    doc = F.when(is_rec, text).otherwise(fallback_envelope())
    clock = now if now is not None else F.current_timestamp()
    at_time = F.coalesce(F.when(is_rec, time_of_text(F.col("`@timestamp`"), text)), clock)
    return df.select("partition", "offset", doc.alias("doc"), at_time.alias("at_time")) \
             .withColumn("day", utc_day(F.col("at_time")))


def malformed_records(raw: DataFrame) -> DataFrame:
    """Messages that reach the archive only inside the fallback envelope."""
    return raw.where(~is_record(F.col("value"))).select(
        "partition", "offset",
        repaired_text(F.col("value")).alias("message"),
        F.is_valid_utf8(F.col("value")).alias("utf8_ok"))


def sorted_entries(entries: Column) -> Column:
    """Entries ``(key, value)`` as ``(key, pos, value)`` sorted by key, then position."""
    indexed = F.transform(entries, lambda e, i: F.struct(e["key"].alias("key"), i.alias("pos"),
                                                         e["value"].alias("value")))
    return F.array_sort(indexed)


def last_of_runs(ordered: Column) -> Column:
    """Keep the last entry of each run of equal keys of a sorted entry array.

    JSON objects may repeat a key and readers keep its last value; after
    :func:`sorted_entries` the winner ends each run.  ``ordered`` must be a
    column reference (for example the output of a generator), because the
    lambda reads it once per element.
    """
    n = F.size(ordered)
    kept = F.filter(ordered, lambda e, i: (i == n - 1) |
                    (F.element_at(ordered, i + 2)["key"] != e["key"]))
    return F.transform(kept, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))


#: Per-core keys of a host CPU sample.
CORE_KEY = r"^cpu[0-9]+\.p_(cpu|user|system)$"


def has_key(text: Column, key: str) -> Column:
    """Whether a JSON object's top level holds ``key``.

    Only text that shows the quoted key (or a ``\\u`` escape) can hold it;
    just those rows pay for listing the object's keys.
    """
    return F.when(may_hold_text(text, json.dumps(key)),
                  F.coalesce(F.array_contains(F.json_object_keys(text), key), F.lit(False))) \
            .otherwise(F.lit(False))


def epoch_seconds_double(seconds: Column) -> Column:
    """Epoch seconds given as a double, to the nearest microsecond."""
    return F.timestamp_micros(F.round(seconds * F.lit(1000000)).try_cast("bigint"))


def parse_cpu_metrics(raw: DataFrame, cores: bool = True) -> DataFrame:
    """Typed host CPU samples: records with no ``type`` key and a numeric ``cpu_p``.

    Per-core values keep their dotted keys in a map (``cores=False`` skips
    building it when only the totals are needed); totals may exceed 100.
    """
    text = utf8_text(F.col("value"))
    fields = {"cpu_p": T.DoubleType(), "user_p": T.DoubleType(),
              "system_p": T.DoubleType(), "agent_ip": T.StringType(),
              "@timestamp": T.DoubleType()}
    df = raw.where(may_hold_text(text, '"cpu_p"')).select(
        "partition", "offset", "value", F.inline(F.array(json_record(text, fields))))
    df = df.where(F.col("cpu_p").isNotNull() & ~has_key(utf8_text(F.col("value")), "type"))
    df = df.withColumn("at_time", epoch_seconds_double(F.col("`@timestamp`")))
    out = ["partition", "offset", "agent_ip", "at_time", "cpu_p", "user_p", "system_p"]
    if not cores:
        return df.select(*out)
    # The generator materialises the parsed object once per row, as the
    # expressions below read it several times.
    all_keys = F.from_json(utf8_text(F.col("value")), T.MapType(T.StringType(), T.StringType()))
    df = df.select(*out, F.inline(F.array(F.struct(all_keys.alias("_all")))))
    m = F.col("_all")
    # Without repeated keys one filter pass suffices; objects that repeat a
    # key (rare) keep each key's last value.
    unique = F.size(F.array_distinct(F.map_keys(m))) == F.size(m)
    fast = F.map_filter(m, lambda k, v: k.rlike(CORE_KEY))
    exact = F.map_from_entries(F.filter(last_of_runs(sorted_entries(F.map_entries(m))),
                                        lambda e: e["key"].rlike(CORE_KEY)))
    # The cast is element-wise: a value that is not a number becomes NULL.
    per_core = F.when(unique, fast).otherwise(exact).try_cast("map<string,double>")
    return df.select(*out, per_core.alias("cores"))

"""Investigation search over the archive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.functions import json_record, utc_day, utf8_text
from logwarden.operators.records import archive_documents, time_of_text

#: Top-level keys of the fallback envelope of a message that is not an object.
ENVELOPE_KEYS = ("message", "topic", "partition", "offset")


def contains_terms(df: DataFrame, text: Column, terms: Sequence[str]) -> DataFrame:
    """Rows whose text contains every term, ignoring case.

    Terms without cased letters (addresses, numbers) are tested first on the
    text as is, which needs no lower-cased copy; the rest on the lower-cased
    text of the rows that remain.
    """
    plain = [t for t in terms if t.lower() == t.upper()]
    cased = [t for t in terms if t.lower() != t.upper()]
    for term in plain:
        df = df.where(text.contains(term))
    for term in cased:
        df = df.where(F.lower(text).contains(term.lower()))
    return df


def search_logs(archive: DataFrame, terms: Sequence[str] = (),
                fields: Mapping[str, str] | None = None,
                since: Column | None = None, until: Column | None = None,
                limit: int | None = 100) -> DataFrame:
    """Documents holding every term, with equal fields, in a time range.

    Terms match case-insensitively anywhere in the document text; each field
    is a top-level key whose value must equal the given text exactly.  The
    range is half-open on the document's own ``@timestamp`` (documents
    without one never match when a range is given).  Newest first, ties by
    partition and offset; at most ``limit`` documents.  On an archive
    partitioned by ``day`` the range also prunes whole day folders.  Each
    candidate document is parsed once, after the cheap term tests.
    """
    df = contains_terms(archive, F.col("doc"), terms)
    timed = since is not None or until is not None
    if timed and "day" in df.columns:
        if since is not None:
            df = df.where(F.col("day") >= utc_day(since))
        if until is not None:
            df = df.where(F.col("day") <= utc_day(until))
    keys = {k: T.StringType() for k in (fields or {})}
    if timed:
        keys["@timestamp"] = T.StringType()
    if keys:
        carried = ["at_time"] if not timed and "at_time" in df.columns else []
        df = df.select("partition", "offset", "doc", *carried,
                       F.inline(F.array(F.struct(json_record(F.col("doc"), keys).alias("_keys")))))
        for k, v in (fields or {}).items():
            df = df.where(F.col("_keys").getField(k) == v)
    at_time = time_of_text(F.col("_keys").getField("@timestamp"), F.col("doc")) if timed else F.col("at_time")
    df = df.select("partition", "offset", at_time.alias("at_time"), "doc")
    if since is not None:
        df = df.where(F.col("at_time") >= since)
    if until is not None:
        df = df.where(F.col("at_time") < until)
    df = df.orderBy(F.col("at_time").desc(), F.col("partition").asc(), F.col("offset").asc())
    return df.limit(limit) if limit is not None else df


def search_topic(raw: DataFrame, terms: Sequence[str] = (),
                 fields: Mapping[str, str] | None = None,
                 since: Column | None = None, until: Column | None = None,
                 limit: int | None = 100) -> DataFrame:
    """:func:`search_logs` over the archive documents of a raw topic table.

    A field filter on a key the fallback envelope lacks can only match JSON
    objects, whose document is the message text itself; the terms are then
    tested on the raw text before any document is built.
    """
    if fields and any(k not in ENVELOPE_KEYS for k in fields):
        raw = contains_terms(raw, utf8_text(F.col("value")), terms)
    return search_logs(archive_documents(raw), terms, fields, since, until, limit)


def search_archive(archive: DataFrame, terms: Sequence[str], since: Column, until: Column) -> DataFrame:
    """Stored documents holding every term, with ``since <= at_time < until``.

    Unlike :func:`search_logs` this goes by the time of archiving where a
    document has no time of its own, so fallback envelopes are found too.  Only
    the day folders that the range touches are read; newest documents first.
    """
    days = archive.where(F.col("day").between(utc_day(since), utc_day(until)))
    found = contains_terms(days.where((F.col("at_time") >= since) & (F.col("at_time") < until)), F.col("doc"), terms)
    return found.select("day", "partition", "offset", "at_time", "doc") \
        .orderBy(F.col("at_time").desc(), "partition", "offset")

"""The typed events table: the raw topic decoded once, stored by day.

Parsing JSON is the dominant cost of every rule over the raw topic.  An
ingestion job decodes each message once into this table, partitioned by
the UTC ``day`` of ``event_time``; a rule then reads only the days it needs,
pruned from the folder layout before any file is opened, skips row groups
without its record types, and never parses JSON again.  Rows without an
event time go to the ``day`` partition for NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.functions import utc_day
from logwarden.operators.records import decode_events


def write_events(raw: DataFrame, path: str, mode: str = "append") -> None:
    """Decode a raw topic table (or a micro-batch of one) into the events table."""
    events = decode_events(raw).withColumn("day", utc_day(F.col("event_time")))
    events.write.mode(mode).partitionBy("day").parquet(path)


def read_events(spark: SparkSession, path: str, types: Sequence[str] | None = None,
                since: Column | None = None, until: Column | None = None) -> DataFrame:
    """Decoded events of the given types and event-time range.

    The day tests prune partitions; rows keep the columns of
    :func:`~logwarden.operators.records.decode_events`, so every rule runs
    on the result unchanged.
    """
    df = spark.read.parquet(path)
    if types:
        df = df.where(F.col("type").isin(list(types)))
    if since is not None:
        df = df.where((F.col("day") >= utc_day(since)) & (F.col("event_time") >= since))
    if until is not None:
        df = df.where((F.col("day") <= utc_day(until)) & (F.col("event_time") < until))
    return df.drop("day")

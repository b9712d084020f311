"""Streaming ingestion of the typed events table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwarden.functions import utc_day
from logwarden.operators.records import decode_events
from logwarden.streaming.runner import with_trigger


def start_events_ingest(raw: DataFrame, path: str, checkpoint: str,
                        trigger: str | None = "1 minute",
                        available_now: bool = False) -> StreamingQuery:
    """Decode the raw topic stream into the events table (by day).

    The file sink commits each micro-batch atomically with its source
    offsets, so a restart neither loses nor repeats rows; a longer trigger
    writes fewer, larger files.
    """
    events = decode_events(raw).withColumn("day", utc_day(F.col("event_time")))
    writer = events.writeStream.outputMode("append").format("parquet") \
        .option("path", path).option("checkpointLocation", checkpoint).partitionBy("day")
    return with_trigger(writer, trigger, available_now).start()

"""The indexer job, which archives every raw message by day, and its maintenance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logwarden.operators.records import archive_documents
from logwarden.schemas import ARCHIVE
from logwarden.streaming.runner import with_trigger


def start_archive(raw: DataFrame, archive_path: str, checkpoint: str,
                  trigger: str | None = "5 seconds", available_now: bool = False,
                  now: Column | None = None) -> StreamingQuery:
    """Append every message to Parquet archive files partitioned by ``day``.

    Anything that is not a JSON object is wrapped in the fallback envelope,
    so a malformed message never stops the stream.  The file sink commits
    each micro-batch atomically with the source offsets in ``checkpoint``,
    so a restart resumes from the last committed offset without loss or
    repeats.  Read the topic from its earliest offset to replay history;
    ``available_now=True`` is the backfill mode that processes what is
    available and stops.  ``now`` is the time given to documents without one
    of their own, by default that of processing.
    """
    docs = archive_documents(raw, now).select("partition", "offset", "doc", "at_time", "day")
    writer = docs.writeStream.outputMode("append").format("parquet") \
        .option("path", archive_path).option("checkpointLocation", checkpoint) \
        .partitionBy("day")
    return with_trigger(writer, trigger, available_now).start()


def start_compaction(spark: SparkSession, archive_path: str, compacted_path: str,
                     checkpoint: str) -> StreamingQuery:
    """Merge the files that :func:`start_archive` added since the last run into few large ones.

    The archive stream leaves one file per task, day and micro-batch.  Each run
    streams the new ones once into ``compacted_path``, which holds every
    document archived up to that run.  Rows are gathered by day: a small day
    gets one file, a day beyond the session's advisory partition size several.
    Files and progress are committed together, so an interrupted run neither
    loses nor repeats documents, and the archive stream can go on meanwhile.
    """
    added = spark.readStream.schema(ARCHIVE).parquet(archive_path)
    writer = added.hint("rebalance", "day").writeStream.outputMode("append").format("parquet") \
        .option("path", compacted_path).option("checkpointLocation", checkpoint).partitionBy("day")
    return with_trigger(writer, available_now=True).start()

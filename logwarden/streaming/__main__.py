"""Launch a long-running streaming job.

    python -m logwarden.streaming detections --source kafka://broker:9092/logs.raw \\
        --target kafka://broker:9092/security_alerts --checkpoints hdfs:///ck/detections
    python -m logwarden.streaming archive --source kafka://broker:9092/logs.raw \\
        --archive hdfs:///archive/logs --checkpoints hdfs:///ck/archive

    python -m logwarden.streaming events --source kafka://broker:9092/logs.raw \\
        --events hdfs:///tables/events --checkpoints hdfs:///ck/events

A source is ``kafka://servers/topic`` or a folder of topic-shaped Parquet
files.  ``--available-now`` processes what is available and stops (backfill).
"""

from __future__ import annotations

import argparse
import sys

from logwarden.sources.topic import read_topic, read_topic_files


def open_source(spark, source: str, starting: str, max_per_trigger: int | None):
    """A raw topic stream from Kafka or from a folder of topic files."""
    if source.startswith("kafka://"):
        servers, _, topic = source[len("kafka://"):].partition("/")
        return read_topic(spark, servers, topic or "logs.raw", starting=starting,
                          max_offsets_per_trigger=max_per_trigger)
    return read_topic_files(spark, source, stream=True, max_files_per_trigger=max_per_trigger)


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m logwarden.streaming",
                                     description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=["detections", "archive", "events"])
    parser.add_argument("--source", required=True)
    parser.add_argument("--checkpoints", required=True, help="shared folder for checkpoints")
    parser.add_argument("--target", help="alert target: kafka://servers/topic or a folder")
    parser.add_argument("--archive", help="archive folder (archive job)")
    parser.add_argument("--events", help="events table folder (events job)")
    parser.add_argument("--trigger", default=None, help="processing-time trigger")
    parser.add_argument("--available-now", action="store_true")
    parser.add_argument("--clock", default="auth_failures", choices=["auth_failures", "all_events"])
    parser.add_argument("--max-per-trigger", type=int, default=None)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    own = spark is None
    if own:
        from logwarden.session import builder
        spark = builder(args.master, app_name=f"logwarden-{args.job}").getOrCreate()
    try:
        if args.job == "detections":
            from logwarden.streaming.detections import start_detections
            from logwarden.streaming.runner import await_all, await_any
            if not args.target:
                parser.error("--target is required for detections")
            raw = open_source(spark, args.source, "latest", args.max_per_trigger)
            queries = start_detections(raw, args.target, args.checkpoints,
                                       trigger=args.trigger or "30 seconds",
                                       available_now=args.available_now, clock=args.clock)
            if args.available_now:
                await_all(queries)
            else:
                await_any(spark, queries)
        elif args.job == "events":
            from logwarden.streaming.ingest import start_events_ingest
            from logwarden.streaming.runner import await_all
            if not args.events:
                parser.error("--events is required for events")
            raw = open_source(spark, args.source, "earliest", args.max_per_trigger)
            query = start_events_ingest(raw, args.events, args.checkpoints,
                                        trigger=args.trigger or "1 minute",
                                        available_now=args.available_now)
            await_all([query])
        else:
            from logwarden.streaming.archive import start_archive
            from logwarden.streaming.runner import await_all
            if not args.archive:
                parser.error("--archive is required for archive")
            raw = open_source(spark, args.source, "earliest", args.max_per_trigger)
            query = start_archive(raw, args.archive, args.checkpoints,
                                  trigger=args.trigger or "5 seconds",
                                  available_now=args.available_now)
            await_all([query])
    finally:
        if own:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

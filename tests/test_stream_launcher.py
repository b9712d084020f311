"""The streaming launcher runs the jobs over a folder source."""

import os
import tempfile

from logwarden.streaming.__main__ import main


def test_detections_and_archive_backfill(spark, data_root):
    work = tempfile.mkdtemp(prefix="launch-")
    source = os.path.join(work, "topic")
    spark.read.parquet(f"{data_root}/sf0.001/log_records.parquet").write.parquet(source)
    assert main(["detections", "--source", source, "--target", os.path.join(work, "alerts"),
                 "--checkpoints", os.path.join(work, "ck1"), "--available-now"], spark=spark) == 0
    alerts = spark.read.parquet(os.path.join(work, "alerts"))
    assert alerts.count() > 0 and "value" in alerts.columns
    assert main(["archive", "--source", source, "--archive", os.path.join(work, "archive"),
                 "--checkpoints", os.path.join(work, "ck2"), "--available-now"], spark=spark) == 0
    assert spark.read.parquet(os.path.join(work, "archive")).count() == \
        spark.read.parquet(source).count()


def test_events_ingest_equals_batch_table(spark, data_root):
    from logwarden.sources.events_table import read_events, write_events
    from tests.oracle import spark_rows
    work = tempfile.mkdtemp(prefix="ingest-")
    source = os.path.join(work, "topic")
    spark.read.parquet(f"{data_root}/sf0.001/log_records.parquet").write.parquet(source)
    assert main(["events", "--source", source, "--events", os.path.join(work, "events"),
                 "--checkpoints", os.path.join(work, "ck"), "--available-now"], spark=spark) == 0
    write_events(spark.read.parquet(source), os.path.join(work, "batch"))
    streamed = read_events(spark, os.path.join(work, "events"))
    batch = read_events(spark, os.path.join(work, "batch"))
    assert spark_rows(streamed, batch.columns) == spark_rows(batch, batch.columns)
    assert batch.count() > 0

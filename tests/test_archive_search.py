"""Search over a stored, day-partitioned archive prunes whole days."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from logwarden.operators.records import archive_documents
from logwarden.plans.common import log_records
from logwarden.plans.dashboards import ARCHIVED_AT, archive_search_by_day
from tests.helpers import topic


def test_search_topic_matches_envelopes_on_envelope_keys(spark):
    from logwarden.operators.search import search_topic
    # Made-up messages: one object and one non-JSON line mentioning the term.
    recs = ['{"@timestamp":1772409600,"msg":"needle here"}', "plain needle text"]
    raw = topic(spark, recs)
    hits = search_topic(raw, ["NEEDLE"], {"topic": "logs.raw"}).collect()
    assert [r.offset for r in hits] == [1]
    both = search_topic(raw, ["needle"]).collect()
    assert sorted(r.offset for r in both) == [0, 1]


def test_stored_search_equals_search_of_all_documents(spark, data_root):
    found = archive_search_by_day(spark, f"{data_root}/sf0.001")
    since, until = dt.datetime(2026, 3, 8, 12), dt.datetime(2026, 3, 10, 12)
    documents = archive_documents(log_records(spark, f"{data_root}/sf0.001"), F.lit(ARCHIVED_AT).cast("timestamp"))
    expected = [(r.partition, r.offset) for r in sorted(documents.collect(), key=lambda r: (r.partition, r.offset))
                if since <= r.at_time < until and "auth_failure" in r.doc.lower()]
    rows = found.collect()
    assert expected and sorted((r.partition, r.offset) for r in rows) == expected
    assert rows == sorted(rows, key=lambda r: (-r.at_time.timestamp(), r.partition, r.offset))
    assert "PartitionFilters: [isnotnull(day" in found._jdf.queryExecution().executedPlan().toString()

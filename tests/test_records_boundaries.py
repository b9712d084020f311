"""Decoding and archiving of made-up raw messages."""

import datetime as dt
import json

from pyspark.sql import functions as F

from logwarden.operators import records as ops
from tests.helpers import topic

# Made-up messages for the test: non-objects, broken JSON, invalid UTF-8.
JUNK = ["oops", "5", '[{"type":"p"}]', "", '{"type":"x","user":"a', b"\xff\xfe{}", "null"]


def test_untyped_and_broken_messages_are_dropped(spark):
    recs = JUNK + ['{"user":"a"}', '{"type":"a","type":"b"}', '{"type":"process"} trailing']
    got = [r.type for r in ops.decode_events(topic(spark, recs)).collect()]
    assert sorted(got) == ["b", "process"]


def test_event_time_rules(spark):
    recs = ['{"type":"a","timestamp":"2026-03-02T10:00:00Z"}',
            '{"type":"a","timestamp":"2026-03-02T10:00:00.5Z"}',
            '{"type":"a","timestamp":"2026-03-02T10:00:00+01:00"}',
            '{"type":"a","timestamp":"2026-03-02 10:00:00Z"}',
            '{"type":"a","timestamp":"junk"}',
            '{"type":"a","@timestamp":1767225600.5}',
            '{"type":"a","timestamp":null,"@timestamp":1767225600.000001}',
            '{"type":"a","timestamp":"junk","@timestamp":1767225600}']
    got = [r.event_time for r in ops.decode_events(topic(spark, recs)).orderBy("offset").collect()]
    assert got == [dt.datetime(2026, 3, 2, 10, 0), None, None, None, None,
                   dt.datetime(2026, 1, 1, 0, 0, 0, 500000), dt.datetime(2026, 1, 1, 0, 0, 0, 1), None]


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = ops.decode_events(topic(spark, ['{"type":"a","timestamp":"2026-03-02T10:00:00Z"}']))
        micros = df.select(F.unix_micros("event_time").alias("u")).first().u
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc).timestamp()) * 1000000


def test_string_fields_keep_json_text_and_numbers_need_numbers(spark):
    recs = ['{"type":"process","user":5,"command":{"a":[1]},"cpu_p":"77","mem_p":1}']
    (r,) = ops.decode_events(topic(spark, recs)).collect()
    assert (r.user, r.command, r.cpu_p, r.mem_p) == ("5", '{"a":[1]}', None, 1.0)


def test_archive_wraps_non_objects(spark):
    recs = JUNK + ['{"@timestamp":1767225600.25,"a":1} tail', '{"a":1}']
    clock = F.lit(dt.datetime(2030, 1, 1))
    rows = ops.archive_documents(topic(spark, recs), now=clock).orderBy("offset").collect()
    assert len(rows) == len(recs)
    for r, raw in zip(rows[:len(JUNK)], JUNK):
        doc = json.loads(r.doc)
        assert list(doc) == ["message", "topic", "partition", "offset"]
        assert doc["offset"] == r.offset and doc["topic"] == "logs.raw"
        if isinstance(raw, bytes):
            assert doc["message"] == raw.decode("utf-8", "replace")
        else:
            assert doc["message"] == raw
        assert r.at_time == dt.datetime(2030, 1, 1) and r.day == dt.date(2030, 1, 1)
    assert rows[-2].doc == '{"@timestamp":1767225600.25,"a":1} tail'
    assert rows[-2].at_time == dt.datetime(2026, 1, 1, 0, 0, 0, 250000)
    assert rows[-1].at_time == dt.datetime(2030, 1, 1)


def test_malformed_records(spark):
    recs = JUNK + ['{"a":1} tail', '{"type":"x","u":"r\xe9"}'.encode("latin-1")]
    got = ops.malformed_records(topic(spark, recs)).orderBy("offset").collect()
    assert [r.offset for r in got] == [0, 1, 2, 3, 4, 5, 6, 8]
    assert [r.utf8_ok for r in got] == [True] * 5 + [False, True, False]


def test_typed_event_counts(spark):
    recs = JUNK + ['{"type":"a"}', '{"type":"a","timestamp":"2026-03-02T10:00:00Z"}',
                   '{"type":" a"}', '{"x":1}', '{"type":null}']
    got = {r.type: (r.records, r.timed) for r in ops.typed_event_counts(topic(spark, recs)).collect()}
    assert got == {"a": (2, 1), " a": (1, 0), None: (2, 0)}


def test_cpu_metrics(spark):
    recs = ['{"@timestamp":1767225600.5,"cpu_p":194.0,"user_p":100,"system_p":94,'
            '"cpu0.p_cpu":97.0,"cpu0.p_user":50,"cpu10.p_system":47,"cpuX.p_cpu":1,"agent_ip":"h"}',
            '{"cpu_p":1,"cpu0.p_cpu":1,"cpu0.p_cpu":2}',
            '{"type":"process","cpu_p":60}', '{"cpu_p":"5"}', '{"type":null,"cpu_p":3}']
    rows = ops.parse_cpu_metrics(topic(spark, recs)).orderBy("offset").collect()
    assert [r.offset for r in rows] == [0, 1]
    assert rows[0].cores == {"cpu0.p_cpu": 97.0, "cpu0.p_user": 50.0, "cpu10.p_system": 47.0}
    assert rows[0].at_time == dt.datetime(2026, 1, 1, 0, 0, 0, 500000) and rows[0].cpu_p == 194.0
    assert rows[1].cores == {"cpu0.p_cpu": 2.0} and rows[1].at_time is None


def test_only_standard_json_objects_are_records(spark):
    # Made-up messages that lenient JSON readers would accept.
    recs = ["{'type':'process'}", '{"type":"process","c":"a\x01b"}', '{"type":"process","cpu_p":NaN}',
            '{"type":"process"}']
    assert [r.offset for r in ops.decode_events(topic(spark, recs)).collect()] == [3]
    assert [r.offset for r in ops.malformed_records(topic(spark, recs)).orderBy("offset").collect()] == [0, 1, 2]


def test_archive_equals_its_two_steps(spark, data_root):
    from logwarden.plans.common import log_records
    raw = log_records(spark, f"{data_root}/odd")
    clock = F.lit(dt.datetime(2030, 1, 1))
    one = ops.archive_documents(raw, now=clock)
    two = ops.with_ingest_time(ops.to_documents(raw), now=clock)
    cols = ["partition", "offset", "doc", "at_time", "day"]
    assert sorted(one.select(cols).collect()) == sorted(two.select(cols).collect())


def test_event_time_without_fallback(spark):
    recs = ['{"type":"a","@timestamp":1767225600.5}', '{"type":"a","timestamp":"2026-03-02T10:00:00Z"}']
    got = [r.event_time for r in
           ops.decode_events(topic(spark, recs), fallback=False).orderBy("offset").collect()]
    assert got == [None, dt.datetime(2026, 3, 2, 10, 0)]

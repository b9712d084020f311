"""Odd but possible input: repeated keys, quoted numbers, absurd host text, empty values."""

import datetime as dt

from pyspark.sql import functions as F

from logwarden.operators import hostlines, records
from logwarden.sources.events_table import read_events, write_events
from logwarden.sources.topic import read_topic
from logwarden.session import new_run_dir

DAY = dt.datetime(2026, 3, 2)


def topic(spark, *values):
    rows = [(v.encode(), "logs.raw", 0, i, DAY) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp")


def lines(spark, source, *text):
    rows = [("10.0.0.1", "h", DAY, source, None, t) for t in text]
    return spark.createDataFrame(rows, "agent_ip string, hostname string, collected_at timestamp, source string, "
                                       "file string, line string")


def test_last_value_of_a_repeated_number_wins(spark):
    raw = topic(spark, '{"type":"process","cpu_p":60,"cpu_p":"x"}', '{"type":"process","cpu_p":60,"cpu_p":"70"}',
                '{"type":"process","cpu_p":"x","cpu_p":70}', '{"type":"process","cpu_p":60,"cpu_p":null}',
                '{"type":"process","cpu_p":60}')
    got = [r.cpu_p for r in records.decode_events(raw, fields=["cpu_p"]).orderBy("offset").collect()]
    assert got == [None, None, 70.0, None, 60.0]


def test_quoted_number_is_no_document_time(spark):
    now = F.lit(DAY)
    raw = topic(spark, '{"@timestamp":"1772409600"}', '{"@timestamp":1772409600}',
                '{"@timestamp":"2026-03-02T01:00:00Z"}')
    got = [r.at_time for r in records.archive_documents(raw, now).orderBy("offset").collect()]
    assert got == [DAY, dt.datetime(2026, 3, 2), DAY + dt.timedelta(hours=1)]


def test_process_shares_must_be_plain_numbers(spark):
    row = "root 1 {} 0.5 0 0 ? S 10:00 0:00 cmd"
    got = hostlines.parse_processes(lines(spark, "ps", *[row.format(x) for x in ("nan", "inf", "99d", "7.5")]))
    assert sorted((r.cpu_p for r in got.collect()), key=str) == [7.5, None, None, None]


def test_absurd_memory_total_gives_a_row(spark):
    text = "MemTotal: 999999999999999999 kB\nMemFree: 1 kB\nMemAvailable: 1 kB"
    row = hostlines.parse_memory(lines(spark, "meminfo", text, "MemTotal: 200 kB\nMemAvailable: 50 kB")) \
        .orderBy("mem_total_kb").collect()
    assert [r.mem_used_percent for r in row] == [75, 99]


def test_empty_type_survives_the_events_table(spark):
    path = new_run_dir(spark, "events") + "/table"
    write_events(topic(spark, '{"type":"","timestamp":"2026-03-02T01:00:00Z"}'), path)
    assert [r.type for r in read_events(spark, path).collect()] == [""]


class Reader:
    """Stands in for Spark's reader and notes the options it is given."""

    def __init__(self, frame):
        self.frame, self.options = frame, {}

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self.frame


class Session:
    def __init__(self, frame):
        self.read = self.readStream = Reader(frame)


def test_topic_reader_options(spark):
    for starting in ("latest", "earliest"):
        session = Session(topic(spark, "{}"))
        read_topic(session, "broker:9092", "logs.raw", starting=starting, max_offsets_per_trigger=5)
        assert session.read.options == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092",
                                        "subscribe": "logs.raw", "startingOffsets": starting,
                                        "maxOffsetsPerTrigger": "5"}

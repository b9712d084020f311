"""The archive in tiles of hosts and times holds the same documents and opens few files."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logwarden.operators.records import archive_documents
from logwarden.plans.common import log_records
from logwarden.plans.dashboards import ARCHIVED_AT, host_or_hour_history
from logwarden.sources.tiled_archive import coverage, read_tiles, write_tiles
from tests.helpers import topic


def clock():
    return F.lit(ARCHIVED_AT).cast("timestamp")


def host_of(doc):
    return json.JSONDecoder(strict=False).raw_decode(doc.strip())[0].get("agent_ip")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_both_searches_equal_those_of_the_plain_archive(spark, data_root, folder):
    path, want = f"{data_root}/{folder}", Counter()
    for r in archive_documents(log_records(spark, path), clock()).collect():
        row = (r.partition, r.offset, r.at_time, r.doc)
        want["host", *row] += host_of(r.doc) == "10.250.0.2"
        want["hour", *row] += r.at_time.strftime("%Y-%m-%d %H") == "2026-03-04 10"
    got = Counter(map(tuple, host_or_hour_history(spark, path).collect()))
    assert got == +want and {key[0] for key in got} == {"host", "hour"}


def test_either_search_opens_few_files(spark, data_root, tmp_path):
    archive = archive_documents(log_records(spark, f"{data_root}/sf0.1"), clock())
    write_tiles(archive, f"{tmp_path}/a")
    files = coverage(spark, f"{tmp_path}/a").agg(F.count("*"), F.sum("documents")).first()
    assert files[0] >= 50 and files[1] == archive.count()
    day = [F.lit(f"2026-03-0{d}T00:00:00Z").cast("timestamp") for d in (4, 5)]
    for search in ({"host": "10.250.0.2"}, {"since": day[0], "until": day[1]}):
        opened = read_tiles(spark, f"{tmp_path}/a", **search)
        assert opened.count() > 0 and len(opened.inputFiles()) <= files[0] / 2.5
    assert len(read_tiles(spark, f"{tmp_path}/a", "10.250.0.2", *day).inputFiles()) <= files[0] / 8


def test_empty_archive_and_unknown_host(spark, tmp_path):
    raw = topic(spark, [{"agent_ip": "h"}, "text"])  # made-up messages
    write_tiles(archive_documents(raw, clock()), f"{tmp_path}/some")
    assert read_tiles(spark, f"{tmp_path}/some").count() == 2
    assert read_tiles(spark, f"{tmp_path}/some", host="x").count() == 0
    write_tiles(archive_documents(raw.limit(0), clock()), f"{tmp_path}/none")
    assert read_tiles(spark, f"{tmp_path}/none").count() == 0

"""Readers and writers: log files, raw records, sink targets."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from logwarden.operators.records import decode_events
from logwarden.sources.files import read_log_files
from tests.helpers import lines


def test_read_log_files_tags_and_skips_long_lines(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    with open(os.path.join(folder, "secure.1"), "w") as f:
        f.write("Mar  2 10:00:00 h sshd[1]: Failed password for a from 192.0.2.9 port 1 ssh2\n")
        f.write("x" * 600000 + "\n")
        f.write("last line\n")
    pattern = os.path.join(folder, "secure.*")
    assert read_log_files(spark, pattern, "auth").count() == 3
    rows = read_log_files(spark, pattern, "auth", max_line_bytes=512 * 1024).collect()
    assert [r.line for r in rows][1:] == ["last line"] and len(rows) == 2
    assert all(r.source == "auth" and r.file.endswith("secure.1") for r in rows)
    assert read_log_files(spark, os.path.join(folder, "secure.*"), "auth", max_line_bytes=None).count() == 3


def test_enrich_host_with_literals(spark):
    from logwarden.operators.hostlines import enrich_host
    df = lines(spark, [("syslog", "x")])
    (r,) = enrich_host(df, agent_ip="192.0.2.5", hostname=F.upper(F.col("hostname"))).collect()
    assert (r.agent_ip, r.hostname) == ("192.0.2.5", "WEB1.EXAMPLE")

"""The host-text jobs agree with their reference SQL."""

import pytest

from logwarden.plans import hosttext as jobs
from tests.oracle import assert_same, duck

NAMES = ["parse_auth_failures", "parse_auth_successes", "parse_sudo_commands",
         "auth_lines_brute_force", "auth_lines_privilege_escalation", "parse_processes",
         "process_lines_high_cpu", "order_processes", "parse_connections",
         "parse_listening_ports", "connection_lines_suspicious_ports", "parse_disk_usage",
         "parse_memory", "parse_syslog", "oversized_lines", "enrich_host",
         "parse_agent_json"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, path)
    sql = getattr(jobs, name.upper() + "_SQL")
    assert_same(df, duck(path), sql)

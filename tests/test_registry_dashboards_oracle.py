"""The registry and dashboard jobs agree with their reference SQL."""

import pytest

from logwarden.plans import dashboards, registry
from tests.oracle import assert_same, duck

CASES = [(registry, n) for n in ["decode_agent_events", "register_agents", "apply_heartbeats",
                                  "list_agents", "agent_status",
                                  "agent_dashboard"]] + \
        [(dashboards, n) for n in ["events_per_type_minute", "host_cpu_per_minute",
                                    "alerts_per_rule_hour", "auth_failures_per_source_hour",
                                    "disk_usage_latest", "memory_usage_hourly", "log_search",
                                    "new_listening_ports"]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, data_root, folder, module, name):
    path = f"{data_root}/{folder}"
    df = getattr(module, name)(spark, path)
    n = assert_same(df, duck(path), getattr(module, name.upper() + "_SQL"))
    # The saved search's address only attacks that agent in the larger sample.
    assert n > 0 or name == "log_search"


def test_log_search_finds_documents(spark, data_root):
    path = f"{data_root}/sf0.1"
    df = dashboards.log_search(spark, path)
    assert assert_same(df, duck(path), dashboards.LOG_SEARCH_SQL) > 0

"""The detection jobs agree with their reference SQL on the sample tables."""

import pytest

from logwarden.plans import detections as jobs
from tests.oracle import assert_same, duck

CASES = [
    ("brute_force", jobs.BRUTE_FORCE_SQL),
    ("privilege_escalation", jobs.PRIVILEGE_ESCALATION_SQL),
    ("suspicious_ports", jobs.SUSPICIOUS_PORTS_SQL),
    ("high_cpu", jobs.HIGH_CPU_SQL),
    ("all_alerts", jobs.ALL_ALERTS_SQL),
    ("alert_counts", jobs.ALERT_COUNTS_SQL),
    ("login_after_brute_force", jobs.LOGIN_AFTER_BRUTE_FORCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, sql):
    path = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, path)
    n = assert_same(df, duck(path), sql)
    assert n > 0 or name == "login_after_brute_force"

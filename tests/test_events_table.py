"""Rules over the stored events table equal rules over the raw topic."""

import tempfile

from logwarden.operators import detections as rules
from logwarden.plans import detections as jobs
from logwarden.plans.common import log_records
from logwarden.sources.events_table import read_events, write_events
from tests.oracle import spark_rows


def test_rules_from_events_table(spark, data_root):
    path = f"{data_root}/sf0.01"
    table = tempfile.mkdtemp(prefix="events-") + "/events"
    write_events(log_records(spark, path), table)
    cases = [(rules.brute_force, ["auth_failure"], jobs.brute_force),
             (rules.privilege_escalation, ["auth_success", "sudo_command"], jobs.privilege_escalation),
             (rules.suspicious_ports, ["network_connection"], jobs.suspicious_ports),
             (rules.high_cpu, ["process"], jobs.high_cpu)]
    for rule, types, job in cases:
        from_table = rule(read_events(spark, table, types))
        direct = job(spark, path)
        assert spark_rows(from_table, direct.columns) == spark_rows(direct, direct.columns)
    plan = read_events(spark, table, ["auth_failure"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,auth_failure)]" in plan

"""Boundary cases of the detection rules on small made-up events."""

import datetime as dt

from logwarden.operators import detections as rules
from logwarden.operators.records import decode_events
from tests.helpers import at, event, topic


def alerts(spark, rule, records):
    return rule(decode_events(topic(spark, records))).collect()


def fail(t, ip="192.0.2.9", user="root", host="10.0.0.1"):
    return event("auth_failure", t, source_ip=ip, user=user, agent_ip=host)


def test_brute_force_threshold(spark):
    four = [fail(at(0, s)) for s in range(4)]
    assert alerts(spark, rules.brute_force, four) == []
    got = alerts(spark, rules.brute_force, four + [fail(at(0, 10))])
    assert len(got) == 1 and got[0].failures == 5


def test_brute_force_window_boundary(spark):
    recs = [fail(at(4, 59)) for _ in range(4)] + [fail(at(5, 0)) for _ in range(4)]
    assert alerts(spark, rules.brute_force, recs) == []


def test_brute_force_across_hosts_and_users(spark):
    users = ["a", "a", "b", None, "c"]
    recs = [fail(at(1, i), user=u, host=f"10.0.0.{i}") for i, u in enumerate(users)]
    recs[3].pop("user")
    (row,) = alerts(spark, rules.brute_force, recs)
    assert row.failures == 5 and row.users_attempted == ["a", "a", "b", "c"]
    assert row.window_start == dt.datetime(2026, 3, 2, 10, 0) and row.window_end == dt.datetime(2026, 3, 2, 10, 5)


def test_brute_force_null_source_is_a_group(spark):
    recs = [event("auth_failure", at(0, i), user="u") for i in range(5)]
    (row,) = alerts(spark, rules.brute_force, recs)
    assert row.source_ip is None and row.failures == 5


def test_brute_force_hot_source(spark):
    """One address holding a third of all failures in one window stays exact."""
    hot = [fail(at(1, i % 60), user=f"u{i % 7}") for i in range(3000)]
    cold = [fail(at(20 + i // 200, i % 60), ip=f"198.51.100.{i % 50}", user="x") for i in range(6000)]
    df = rules.brute_force(decode_events(topic(spark, hot + cold).repartition(8)))
    rows = {(r.source_ip, r.window_start): r for r in df.collect()}
    h = rows[("192.0.2.9", dt.datetime(2026, 3, 2, 10, 0))]
    assert h.failures == 3000 and len(h.users_attempted) == 3000
    assert h.users_attempted == sorted(h.users_attempted)


def login(t, user="ana", host="10.0.0.1"):
    return event("auth_success", t, user=user, agent_ip=host, source_ip="192.0.2.9")


def sudo(t, user="ana", host="10.0.0.1", cmd="/bin/id"):
    return event("sudo_command", t, user=user, agent_ip=host, command=cmd)


def test_privilege_escalation_strict_range(spark):
    recs = [login(at(0, 0))] + [sudo(at(0, 0)), sudo(at(0, 1)), sudo(at(1, 59)), sudo(at(2, 0))]
    got = sorted(r.sudo_time for r in alerts(spark, rules.privilege_escalation, recs))
    assert got == [at(0, 1), at(1, 59)]


def test_privilege_escalation_every_pair(spark):
    recs = [login(at(0, 0)), login(at(0, 30))] + [sudo(at(0, 0)), sudo(at(0, 1)), sudo(at(1, 59)),
                                                  sudo(at(2, 0))]
    assert len(alerts(spark, rules.privilege_escalation, recs)) == 4


def test_privilege_escalation_keys(spark):
    recs = [login(at(0, 0)), sudo(at(0, 30), host="10.0.0.2"), sudo(at(0, 31), user="bob"),
            event("auth_success", at(0, 0), agent_ip="10.0.0.3"), sudo(at(0, 40), host="10.0.0.3")]
    recs[-1].pop("user")
    assert alerts(spark, rules.privilege_escalation, recs) == []
    empty = [login(at(0, 0), user=""), sudo(at(0, 5), user="")]
    assert len(alerts(spark, rules.privilege_escalation, empty)) == 1


def test_bucketed_join_equals_plain_join(spark, data_root):
    from logwarden.plans.common import log_records
    raw = log_records(spark, f"{data_root}/sf0.01")
    ev = decode_events(raw, types=["auth_success", "sudo_command"])
    bucketed = rules.privilege_escalation(ev)
    plain = rules.privilege_escalation(ev, streaming=True)
    assert sorted(bucketed.collect()) == sorted(plain.collect())
    assert bucketed.count() > 0


def conn(addr):
    return event("network_connection", at(0, 0), agent_ip="10.0.0.1", remote_address=addr)


def test_suspicious_ports_text_match(spark):
    recs = [conn("192.0.2.9:22"), conn("[2001:db8::1]:3389"), conn("192.0.2.9:2222"),
            conn("192.0.2.9:8022"), conn("192.0.2.9:022"), conn("192.0.2.9:ssh"), conn(None), conn("22")]
    got = sorted(r.suspicious_port for r in alerts(spark, rules.suspicious_ports, recs))
    assert got == ["22", "3389"]


def test_high_cpu_float_threshold(spark):
    recs = ['{"type":"process","cpu_p":50}', '{"type":"process","cpu_p":50.000001}',
            '{"type":"process","cpu_p":50.1}', '{"cpu_p":194.0}', '{"type":"process","cpu_p":"77"}']
    got = alerts(spark, rules.high_cpu, recs)
    assert [round(r.cpu_p, 3) for r in got] == [50.1]


def test_all_alerts_and_encoding(spark):
    recs = [fail(at(0, i)) for i in range(5)] + [login(at(0, 0)), sudo(at(0, 5)),
                                                 conn("192.0.2.9:22"),
                                                 '{"type":"process","cpu_p":90.5,"command":"x"}']
    union = rules.all_alerts(decode_events(topic(spark, recs)))
    counts = {r.alert_type: r.alerts for r in rules.alert_counts(union).collect()}
    assert counts == {"BRUTE_FORCE": 1, "PRIV_ESCALATION": 1, "SUSPICIOUS_PORT": 1, "HIGH_CPU": 1}
    import json
    enc = {r.alert_type: json.loads(r.value) for r in rules.encode_alerts(union).collect()}
    assert list(enc["BRUTE_FORCE"]) == ["alert_type", "source_ip", "window_start", "window_end",
                                        "failures", "users_attempted"]
    assert enc["BRUTE_FORCE"]["window_start"] == "2026-03-02T10:00:00.000Z"
    assert enc["HIGH_CPU"]["cpu_p"] == 90.5 and "agent_ip" not in enc["HIGH_CPU"]
    assert enc["PRIV_ESCALATION"]["sudo_time"] == "2026-03-02T10:00:05.000Z"


def test_login_after_brute_force(spark):
    burst = [fail(at(0, s), host="10.0.0.1") for s in range(5)]
    recs = burst + [login(at(3, 0), host="10.0.0.7"), login(at(34, 59), host="10.0.0.8"),
                    login(at(35, 0)), event("auth_success", at(4), user="x", source_ip="198.51.100.1")]
    recs[-3]["source_ip"] = "192.0.2.9"
    for r in recs[-4:-1]:
        r["source_ip"] = "192.0.2.9"
    ev = decode_events(topic(spark, recs))
    got = sorted((r.agent_ip, r.login_time) for r in
                 rules.login_after_brute_force(ev, rules.brute_force(ev)).collect())
    assert got == [("10.0.0.7", at(3, 0)), ("10.0.0.8", at(34, 59))]


def test_login_after_brute_force_bucketing_matches_plain_range(spark):
    """Logins spread over hours against bursts: bucketed join finds every pair once."""
    recs = []
    for burst in range(4):
        recs += [fail(at(burst * 40, s)) for s in range(5)]
    recs += [login(at(m, 30)) for m in range(0, 200, 3)]
    ev = decode_events(topic(spark, recs))
    alerts = rules.brute_force(ev)
    got = sorted((r.login_time, r.window_start) for r in
                 rules.login_after_brute_force(ev, alerts).collect())
    import datetime as _dt
    starts = [r.window_start for r in alerts.collect()]
    want = sorted((at(m, 30), w) for m in range(0, 200, 3) for w in starts
                  if w <= at(m, 30) < w + _dt.timedelta(minutes=35))
    assert got == want and len(got) > 10

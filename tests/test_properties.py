"""Property tests: operators against sequential Python models."""

import datetime as dt
import json
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logwarden.operators import detections as rules
from logwarden.operators import registry as ops
from logwarden.operators.records import decode_events
from logwarden.schemas import AGENT_REQUESTS
from tests.helpers import topic

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

calls = st.lists(st.tuples(st.sampled_from(["register", "heartbeat"]),
                           st.sampled_from(["10.0.0.1", "10.0.0.2", "10.0.0.3"]),
                           st.integers(0, 5),          # seconds since the previous call
                           st.sampled_from(["h1", "h2"])), min_size=1, max_size=25)


def sequential_registry(rows):
    """Apply the calls one by one, as the registry service would."""
    table = {}
    for kind, ip, t, host in rows:
        if kind == "register":
            if ip in table:
                table[ip]["last"] = t
            else:
                table[ip] = {"host": host, "reg": t, "last": t}
        elif ip in table:
            table[ip]["last"] = t
    return {ip: (v["host"], v["reg"], v["last"]) for ip, v in table.items()}


@SETTINGS
@given(calls)
def test_registry_fold_equals_sequential_model(spark, seq):
    rows, t, timed = [], T0, []
    for i, (kind, ip, gap, host) in enumerate(seq):
        t = t + dt.timedelta(seconds=gap)
        path = "/agent-register" if kind == "register" else "/agent-heartbeat"
        rows.append((i + 1, t, path, ip, json.dumps({"agent_ip": ip, "hostname": host})))
        timed.append((kind, ip, t, host))
    events = ops.decode_agent_events(spark.createDataFrame(rows, AGENT_REQUESTS).repartition(3))
    got = {r.agent_ip: (r.hostname, r.registered_at, r.last_heartbeat)
           for r in ops.update_registry(None, events).collect()}
    assert got == sequential_registry(timed)


failures = st.lists(st.tuples(st.sampled_from(["192.0.2.1", "192.0.2.2", None]),
                              st.integers(0, 1200),    # seconds after the base time
                              st.sampled_from(["a", "b", None])), min_size=0, max_size=60)


@SETTINGS
@given(failures, st.integers(1, 7))
def test_brute_force_equals_model_under_any_partitioning(spark, rows, parts):
    recs = []
    for ip, secs, user in rows:
        t = T0 + dt.timedelta(seconds=secs)
        rec = {"type": "auth_failure", "timestamp": t.strftime("%Y-%m-%dT%H:%M:%SZ")}
        if ip is not None:
            rec["source_ip"] = ip
        if user is not None:
            rec["user"] = user
        recs.append(rec)
    groups = defaultdict(list)
    for ip, secs, user in rows:
        groups[(ip, secs // 300)].append(user)
    want = {(ip, T0 + dt.timedelta(seconds=300 * w)): (len(us), sorted(u for u in us if u is not None))
            for (ip, w), us in groups.items() if len(us) >= 5}
    df = topic(spark, recs).repartition(parts) if recs else topic(spark, [])
    got = {(r.source_ip, r.window_start): (r.failures, r.users_attempted)
           for r in rules.brute_force(decode_events(df)).collect()}
    assert got == want


events_seq = st.lists(st.tuples(st.sampled_from(["auth_success", "sudo_command"]),
                                st.sampled_from(["10.0.0.1", "10.0.0.2"]),
                                st.sampled_from(["ana", "bob", ""]),
                                st.integers(0, 600)),      # seconds after the base time
                      min_size=0, max_size=40)


@SETTINGS
@given(events_seq, st.integers(1, 5))
def test_login_sudo_join_equals_pair_model(spark, rows, parts):
    recs = []
    for i, (type_, host, user, secs) in enumerate(rows):
        t = T0 + dt.timedelta(seconds=secs)
        recs.append({"type": type_, "agent_ip": host, "user": user, "command": f"c{i}",
                     "source_ip": f"s{i}", "timestamp": t.strftime("%Y-%m-%dT%H:%M:%SZ")})
    want = sorted(
        (lh, lu, f"s{i}", f"c{j}", ls, ss)
        for i, (lt, lh, lu, ls) in enumerate(rows) if lt == "auth_success"
        for j, (st_, sh, su, ss) in enumerate(rows) if st_ == "sudo_command"
        if lh == sh and lu == su and ls < ss < ls + 120)
    df = topic(spark, recs).repartition(parts) if recs else topic(spark, [])
    got = sorted((r.agent_ip, r.user, r.source_ip, r.command,
                  int((r.login_time - T0).total_seconds()), int((r.sudo_time - T0).total_seconds()))
                 for r in rules.privilege_escalation(decode_events(df)).collect())
    assert got == want


core_pairs = st.lists(st.tuples(st.sampled_from(["cpu0.p_cpu", "cpu1.p_user", "cpu12.p_system",
                                                 "cpuX.p_cpu", "cpu0.p_idle", "agent_ip"]),
                                st.integers(0, 400)), min_size=0, max_size=15)


@SETTINGS
@given(core_pairs)
def test_per_core_map_keeps_last_values(spark, pairs):
    from logwarden.operators.records import CORE_KEY, parse_cpu_metrics
    import re
    body = ",".join(['"cpu_p":1.5'] + [f'"{k}":{v / 10}' for k, v in pairs])
    (row,) = parse_cpu_metrics(topic(spark, ["{" + body + "}"])).collect()
    want = {}
    for k, v in pairs:
        want[k] = v / 10
    want = {k: v for k, v in want.items() if re.match(CORE_KEY, k)}
    assert row.cores == want


corr_seq = st.lists(st.tuples(st.sampled_from(["auth_failure", "auth_success"]),
                              st.sampled_from(["192.0.2.1", "192.0.2.2"]),
                              st.integers(0, 4 * 3600)), min_size=0, max_size=50)


@SETTINGS
@given(corr_seq)
def test_login_after_brute_force_equals_pair_model(spark, rows):
    recs = [{"type": ty, "source_ip": ip, "user": "u", "agent_ip": "10.0.0.1",
             "timestamp": (T0 + dt.timedelta(seconds=s)).strftime("%Y-%m-%dT%H:%M:%SZ")}
            for ty, ip, s in rows]
    counts = defaultdict(int)
    for ty, ip, s in rows:
        if ty == "auth_failure":
            counts[(ip, s // 300)] += 1
    windows = [(ip, w * 300) for (ip, w), n in counts.items() if n >= 5]
    want = sorted((s, ws) for ty, ip, s in rows if ty == "auth_success"
                  for wip, ws in windows if wip == ip and ws <= s < ws + 300 + 1800)
    ev = decode_events(topic(spark, recs)) if recs else decode_events(topic(spark, []))
    got = sorted((int((r.login_time - T0).total_seconds()), int((r.window_start - T0).total_seconds()))
                 for r in rules.login_after_brute_force(ev, rules.brute_force(ev)).collect())
    assert got == want

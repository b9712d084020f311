"""Jobs without an exact SQL statement, checked against brute-force Python."""

import json
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from logwarden.plans import dashboards, detections, hosttext
from logwarden.plans.common import log_records
from logwarden.operators.records import decode_events


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.1"


def _events(spark, path, types, fields):
    ev = decode_events(log_records(spark, path), types=types, fields=fields)
    return ev.toPandas()


def test_distinct_sources_error_bound(spark, sf01):
    got = {(r.agent_ip, r.day): r.sources
           for r in dashboards.distinct_sources_per_agent_day_approx(spark, sf01).collect()}
    ev = _events(spark, sf01, ["auth_failure"], ["agent_ip", "source_ip"]).dropna(
        subset=["agent_ip", "source_ip", "event_time"])
    ev["day"] = ev["event_time"].dt.date
    exact = ev.groupby(["agent_ip", "day"])["source_ip"].nunique().to_dict()
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 10:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_cpu_percentiles_rank_error(spark, sf01):
    got = {r.agent_ip: r for r in dashboards.cpu_percentiles_per_agent_approx(spark, sf01).collect()}
    ev = _events(spark, sf01, ["process"], ["agent_ip", "cpu_p"]).dropna(subset=["agent_ip", "cpu_p"])
    assert set(got) == set(ev["agent_ip"])
    for agent, grp in ev.groupby("agent_ip"):
        vals = sorted(grp["cpu_p"].astype("float32"))
        n = len(vals)
        r = got[agent]
        assert r.samples == n
        for q, value in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks, (agent, q, value)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def _classify(value):
    if value is None:
        return False, None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return False, False
    try:
        obj, _ = json.JSONDecoder().raw_decode(text)
        return isinstance(obj, dict), True
    except json.JSONDecodeError:
        return False, True


def test_encoded_alerts_round_trip(spark, data_root):
    path = f"{data_root}/sf0.01"
    alerts = detections.all_alerts(spark, path).collect()
    encoded = detections.encode_alerts(spark, path).collect()
    order = {"BRUTE_FORCE": ["alert_type", "source_ip", "window_start", "window_end", "failures",
                             "users_attempted"],
             "PRIV_ESCALATION": ["alert_type", "agent_ip", "user", "source_ip", "command",
                                 "login_time", "sudo_time"],
             "SUSPICIOUS_PORT": ["alert_type", "agent_ip", "remote_address", "suspicious_port",
                                 "event_time"],
             "HIGH_CPU": ["alert_type", "agent_ip", "command", "cpu_p", "event_time"]}

    def expected(row):
        out = {}
        for c in order[row.alert_type]:
            v = row[c]
            if v is None:
                continue
            if hasattr(v, "strftime"):
                v = v.strftime("%Y-%m-%dT%H:%M:%S.") + f"{v.microsecond // 1000:03d}Z"
            if c == "cpu_p":
                v = round(v, 4)
            out[c] = v
        return json.dumps(out)

    def parsed(text):
        obj = json.loads(text)
        if "cpu_p" in obj:
            obj["cpu_p"] = round(obj["cpu_p"], 4)
        return json.dumps(obj)

    assert sorted(expected(r) for r in alerts) == sorted(parsed(r.value) for r in encoded)


def test_cpu_baseline_matches_python(spark, data_root):
    path = f"{data_root}/sf0.01"
    got = {(r.partition, r.offset) for r in dashboards.cpu_baseline_anomalies(spark, path).collect()}
    ev = _events(spark, path, ["process"], ["agent_ip", "command", "cpu_p"]).dropna(
        subset=["agent_ip", "command", "cpu_p"])
    ev["cpu"] = ev["cpu_p"].astype("float64")
    want = set()
    for _, group in ev.groupby(["agent_ip", "command"]):
        for i, r in enumerate(group.itertuples()):
            if len(group) >= 10 and r.cpu >= 10:
                others = group["cpu"].drop(group.index[i])
                if (r.cpu - others.mean()) / max(others.std(ddof=0), 1.0) > 3:
                    want.add((r.partition, r.offset))
    assert got == want and got


def test_enrich_host_records(spark, data_root):
    path = f"{data_root}/sf0.01"
    table = pq.read_table(f"{path}/host_lines.parquet").to_pylist()
    want = defaultdict(int)
    for r in table:
        rec = {"source": r["source"], "line": r["line"], "agent_ip": r["agent_ip"],
               "hostname": r["hostname"]}
        if r["file"] is not None:
            rec["file"] = r["file"]
        want[json.dumps(rec, sort_keys=True)] += 1
    got = defaultdict(int)
    for r in hosttext.enrich_host(spark, path).collect():
        got[json.dumps(json.loads(r.record), sort_keys=True)] += 1
    assert got == want

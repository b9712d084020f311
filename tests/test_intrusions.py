"""The spread of an intruder equals a search over every chain of moves."""

import datetime as dt
import random

from logwarden.operators.intrusions import intrusion_spread

START = dt.datetime(2026, 3, 2)
COLUMNS = "type string, agent_ip string, source_ip string, remote_address string, event_time timestamp"


def at(minute):
    return START + dt.timedelta(minutes=minute)


def spread(entries, moves):
    """Earliest minute at which each host is reached."""
    reached = {}
    waiting = list(entries)
    while waiting:
        host, minute = waiting.pop()
        if minute < reached.get(host, 1e9):
            reached[host] = minute
            waiting += [(b, m) for a, b, m in moves if a == host and m >= minute]
    return reached


def test_equals_search_over_all_chains(spark):
    # Made-up logins and connections between ten hosts.
    rng = random.Random(3)
    hosts = [f"10.0.0.{i}" for i in range(10)]
    moves = [(*rng.sample(hosts, 2), rng.randrange(300)) for _ in range(60)]
    entries = [(hosts[0], 40), (hosts[1], 90), (hosts[0], 60)]
    rows = [("auth_success", h, "evil", None, at(m)) for h, m in entries]
    rows += [("auth_success", hosts[5], "evil", None, at(5)), ("auth_success", hosts[6], None, None, at(50)),
             ("auth_success", None, "evil", None, at(50)), ("auth_success", hosts[7], "evil", None, None)]
    rows += [("network_connection", a, None, f"{b}:22", at(m)) for a, b, m in moves]
    rows += [("network_connection", hosts[0], None, "192.0.2.1:22", at(100)),
             ("network_connection", hosts[0], None, f"{hosts[9]}:80", at(41))]
    events = spark.createDataFrame(rows + rows[:20], COLUMNS)
    alerts = spark.createDataFrame([("evil", at(30)), ("evil", at(200)), (None, at(0))],
                                   "source_ip string, window_start timestamp")
    known = spark.createDataFrame([(h,) for h in hosts], "agent_ip string")
    found = {r.agent_ip: (r.reached_at, r.by_login) for r in intrusion_spread(events, alerts, known).collect()}
    expected = spread(entries, moves)
    assert found == {h: (at(m), (h, m) in entries) for h, m in expected.items()}
    assert len(found) > 3

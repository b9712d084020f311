"""Incidents and log templates against plain Python versions that compare everything with everything."""

import re
from collections import Counter, defaultdict

import pytest

from logwarden.operators import templates
from logwarden.operators.components import connected_components
from logwarden.operators.hostlines import parse_syslog
from logwarden.operators.incidents import alert_incidents
from logwarden.schemas import ALL_ALERTS
from tests.helpers import at


def grouped(items, linked):
    """Items in groups connected through ``linked`` pairs."""
    group = list(range(len(items)))

    def root(i):
        while group[i] != i:
            i = group[i] = group[group[i]]
        return i

    for i, a in enumerate(items):
        for j in range(i):
            if linked(a, items[j]):
                group[root(i)] = root(j)
    found = defaultdict(list)
    for i, item in enumerate(items):
        found[root(i)].append(item)
    return list(found.values())


def plain_incidents(alerts):
    def time(r):
        return {"BRUTE_FORCE": r.window_start, "PRIV_ESCALATION": r.sudo_time}.get(r.alert_type, r.event_time)

    timed = [(time(r), r) for r in alerts if time(r)]
    groups = grouped(timed, lambda a, b: abs((a[0] - b[0]).total_seconds()) <= 1800 and any(
        getattr(a[1], k) is not None and getattr(a[1], k) == getattr(b[1], k) for k in ("agent_ip", "source_ip")))
    return Counter((min(t for t, _ in g), max(t for t, _ in g), len(g),
                    *[tuple(sorted({getattr(r, k) for _, r in g} - {None})) for k in ("alert_type", "agent_ip", "source_ip")])
                   for g in groups)


def as_rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_incidents_chain_over_hosts_and_sources(spark):
    # Made-up alerts: a brute force, an escalation that ties its source to a host, busy processes at the edge of 30 minutes.
    blank = dict.fromkeys(f.name for f in ALL_ALERTS.fields)

    def alert(kind, **fields):
        return blank | {"alert_type": kind} | fields

    rows = [alert("BRUTE_FORCE", source_ip="s", window_start=at(0)),
            alert("PRIV_ESCALATION", source_ip="s", agent_ip="h", sudo_time=at(20)),
            *[alert("HIGH_CPU", agent_ip="h", event_time=at(m)) for m in (50, 50, 80)],
            alert("HIGH_CPU", agent_ip="h", event_time=at(110, 1)), alert("HIGH_CPU", agent_ip="h"),
            *[alert("BRUTE_FORCE", window_start=at(5)) for _ in range(2)]]
    found = as_rows(alert_incidents(spark.createDataFrame([tuple(r.values()) for r in rows], ALL_ALERTS)))
    assert found == Counter([
        (at(0), at(80), 5, ("BRUTE_FORCE", "HIGH_CPU", "PRIV_ESCALATION"), ("h",), ("s",)),
        (at(110, 1), at(110, 1), 1, ("HIGH_CPU",), ("h",), ())] + 2 * [(at(5), at(5), 1, ("BRUTE_FORCE",), (), ())])


def plain_templates(rows):
    patterns = defaultdict(list)
    for r in rows:
        words = tuple(re.sub("[0-9]+", "<*>", w) for w in re.findall(r"[^ \t\n\x0b\f\r]+", r.message))
        if words:
            patterns[words].append(r)
    out = Counter()
    for group in grouped(list(patterns), lambda a, b: len(a) == len(b) and a[:2] == b[:2]
                         and 5 * sum(x != y for x, y in zip(a, b)) <= len(a)):
        held = [r for p in group for r in patterns[p]]
        out[" ".join(w[0] if len(set(w)) == 1 else "<*>" for w in zip(*group)), len(group), len(held),
            len({r.agent_ip for r in held} - {None}), min(r.collected_at for r in held), max(r.collected_at for r in held)] += 1
    return out


def test_components_of_texts(spark):
    links = spark.createDataFrame([("b", "a"), ("b", "c"), ("x", "x"), ("y", "z")], "l string, r string")
    assert {tuple(r) for r in connected_components(links, "l", "r").collect()} == \
        {("a", "a"), ("b", "a"), ("c", "a"), ("y", "y"), ("z", "y")}

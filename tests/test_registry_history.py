"""Registry versions by day, and the time agents were online."""

import datetime as dt
import random

from pyspark.sql import functions as F

from logwarden.operators.registry import daily_uptime
from logwarden.plans import registry


def test_uptime_equals_a_count_of_seconds(spark):
    # Made-up calls around midnight and full hours, with repeats.
    rng = random.Random(5)
    start = dt.datetime(2026, 3, 2, 22, 58)
    calls = [(ip, start + dt.timedelta(seconds=rng.randrange(7300))) for ip in ("a", "b", "c") for _ in range(150)]
    calls += calls[:30] + [("a", dt.datetime(2026, 3, 3)), ("unknown", start), (None, start)]
    since = {"a": None, "b": dt.datetime(2026, 3, 2, 23, 30), "c": start, "idle": None}
    known = spark.createDataFrame(list(since.items()), "agent_ip string, registered_at timestamp")
    events = spark.createDataFrame(calls, "agent_ip string, received_at timestamp")
    found = {(r.agent_ip, r.day.day): (r.online_seconds, r.calls)
             for r in daily_uptime(known, events, "2026-03-02", "2026-03-04").collect()}
    expected = {}
    for ip, first in since.items():
        times = [t for i, t in calls if i == ip and (first is None or t >= first)]
        online = {t + dt.timedelta(seconds=s) for t in times for s in range(30)}
        for day in (2, 3, 4):
            expected[ip, day] = (float(sum(t.day == day for t in online)), sum(t.day == day for t in times))
    assert found == expected

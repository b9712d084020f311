"""Reporting a lasting alert now and then instead of on every sample."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logwarden.functions import interval_seconds

KEY = ["alert_type", "agent_ip", "subject"]


def report_times(at: np.ndarray, alerts: np.ndarray, gap: int, last: int | None, withheld: int):
    """Which of a key's ascending, different times are reported.

    ``alerts`` counts the alerts at each time, ``last`` is the time reported
    before and ``withheld`` the alerts held back since.  Returns the indices
    reported, the number held back before each, and the new ``last`` and
    ``withheld``.
    """
    total = np.concatenate([[0], np.cumsum(alerts)])
    chosen, held, done = [], [], -withheld
    i = 0 if last is None else int(np.searchsorted(at, last + gap))
    while i < len(at):
        chosen.append(i)
        held.append(int(total[i] - done))
        last, done = int(at[i]), total[i] + 1
        i = int(np.searchsorted(at, last + gap))
    return chosen, held, last, int(total[-1] - done)


def without_repeats(alerts: DataFrame, every: str = "30 minutes", forget: str = "1 day",
                    watermark: str = "10 minutes") -> DataFrame:
    """A stream of ``alert_type, agent_ip, subject, event_time, cpu_p`` with repeats withheld.

    The first alert of a key (type, host and subject) is reported, and later
    ones when ``every`` has passed since the key's last report; ``withheld``
    counts those held back in between.  Of alerts with one time the one with
    the highest ``cpu_p`` goes first.  Alerts without a time are all reported.
    A key that has been quiet for ``forget`` loses its state, so that its next
    alert is a first one.  Only a key's different times are held in memory.
    """
    gap, quiet = interval_seconds(every) * 1000000, interval_seconds(forget) * 1000

    def report(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return

        def rows(at, cpu_p, withheld) -> pd.DataFrame:
            found = pd.DataFrame({"at": pd.array(at, "Int64"), "cpu_p": cpu_p, "withheld": withheld})
            for i, name in enumerate(KEY):
                found.insert(i, name, pd.Series([key[i]] * len(found), dtype=object))
            return found

        seen = []
        for frame in frames:
            timeless = frame[frame["at"].isna()]
            if len(timeless):
                yield rows([None] * len(timeless), timeless["cpu_p"].to_numpy(), 0)
            timed = frame.loc[frame["at"].notna(), ["at", "cpu_p"]].assign(alerts=1)
            seen = [pd.concat([*seen, timed]).groupby("at", as_index=False).agg({"cpu_p": "max", "alerts": "sum"})]
        if not seen or seen[0].empty:
            return
        at = seen[0]["at"].to_numpy().astype(np.int64)
        last, withheld, newest = state.get if state.exists else (None, 0, 0)
        chosen, held, last, withheld = report_times(at, seen[0]["alerts"].to_numpy(), gap, last, withheld)
        newest = max(newest, int(at[-1]))
        state.update((last, withheld, newest))
        state.setTimeoutTimestamp(max(newest // 1000 + quiet, state.getCurrentWatermarkMs() + 1))
        if chosen:
            yield rows(at[chosen], seen[0]["cpu_p"].to_numpy()[chosen], held)

    reported = alerts.withWatermark("event_time", watermark) \
        .select(*KEY, "event_time", F.unix_micros("event_time").alias("at"), "cpu_p").groupBy(*KEY) \
        .applyInPandasWithState(
            report, "alert_type string, agent_ip string, subject string, at long, cpu_p float, withheld long",
            "last long, withheld long, newest long", "append", GroupStateTimeout.EventTimeTimeout)
    return reported.select(*KEY, F.timestamp_micros("at").alias("event_time"), "cpu_p", "withheld")

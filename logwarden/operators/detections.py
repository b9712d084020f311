"""The four threat rules, their union and their published form.

Each rule takes decoded events (columns ``type, agent_ip, user, source_ip,
command, remote_address, cpu_p, event_time``) and returns alert rows.  The
same function serves a batch table and a stream; ``streaming=True`` selects
the stateful form where the batch form uses a cheaper plan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions import bucket_start, interval_seconds, last_colon_suffix
from logwarden.schemas import ALERT_COLUMNS, ALL_ALERTS

#: Remote ports watched by the suspicious-connection rule: SSH, Telnet, RDP,
#: VNC, SMB, MS SQL, MySQL, PostgreSQL.
DEFAULT_PORTS = (22, 23, 3389, 5900, 445, 1433, 3306, 5432)


def brute_force(events: DataFrame, window: str = "5 minutes", threshold: int = 5,
                watermark: str | None = None, streaming: bool = False,
                typed: bool = True) -> DataFrame:
    """Source addresses with at least ``threshold`` failed logins in a window.

    Windows are tumbling, epoch-aligned and half-open.  The key is the source
    address alone (NULL is one group), so failures add up across hosts and
    users.  ``users_attempted`` keeps repeats, skips NULLs and is sorted.

    The failures are first counted per (source, window, user): a burst from
    one hot address collapses to one row per user before the shuffle, and the
    shuffle spreads that address over its users.  On a stream both steps are
    watermarked aggregations: open windows keep one count per user, users are
    brought together once their window has closed, and each window is emitted
    once.
    ``typed=False`` takes ``events`` as failed logins already.
    """
    width = interval_seconds(window)
    fails = events.where(F.col("event_time").isNotNull())
    if typed:
        fails = fails.where(F.col("type") == "auth_failure")
    if watermark:
        fails = fails.withWatermark("event_time", watermark)
    if streaming:
        per_user = fails.groupBy(F.window("event_time", window).alias("w"), "source_ip", "user") \
                        .agg(F.count(F.lit(1)).alias("n"))
        groups = per_user.groupBy(F.window(F.window_time("w"), window).alias("w"), "source_ip")
        start = F.col("w.start")
    else:
        per_user = fails.groupBy(bucket_start(F.col("event_time"), width).alias("window_start"),
                                 F.col("source_ip"), F.col("user")) \
                        .agg(F.count(F.lit(1)).alias("n"))
        groups = per_user.groupBy("window_start", "source_ip")
        start = F.col("window_start")
    agg = groups.agg(
        F.sum("n").alias("failures"),
        F.array_sort(F.collect_list(F.when(F.col("user").isNotNull(),
                                           F.struct("user", "n")))).alias("_users"))
    users = F.flatten(F.transform(F.col("_users"),
                                  lambda u: F.array_repeat(u["user"], u["n"].cast("int"))))
    out = agg.select(F.col("source_ip"), start.alias("window_start"),
                     (start + F.expr(f"INTERVAL {width} SECONDS")).alias("window_end"),
                     F.col("failures").cast("bigint").alias("failures"),
                     users.alias("users_attempted"))
    out = out.where(F.col("failures") >= threshold)
    return out.select(F.lit("BRUTE_FORCE").alias("alert_type"), "source_ip", "window_start",
                      "window_end", "failures", "users_attempted")


def _logins_and_sudos(events: DataFrame, watermark: str | None):
    keyed = F.col("agent_ip").isNotNull() & F.col("user").isNotNull() & F.col("event_time").isNotNull()
    logins = events.where((F.col("type") == "auth_success") & keyed).select(
        "agent_ip", "user", "source_ip", F.col("event_time").alias("login_time"))
    sudos = events.where((F.col("type") == "sudo_command") & keyed).select(
        F.col("agent_ip").alias("s_agent_ip"), F.col("user").alias("s_user"), "command",
        F.col("event_time").alias("sudo_time"))
    if watermark:
        logins = logins.withWatermark("login_time", watermark)
        sudos = sudos.withWatermark("sudo_time", watermark)
    return logins, sudos


def privilege_escalation(events: DataFrame, within: str = "2 minutes",
                         watermark: str | None = None, streaming: bool = False) -> DataFrame:
    """Every sudo that follows a password login by the same user and host.

    ``login_time < sudo_time < login_time + within``, strict at both ends;
    every pair is reported.  In batch the time range becomes an equi-join key:
    a sudo falls in the ``within``-wide bucket of its login or the next one,
    so each login is offered to both buckets and each pair is found exactly
    once, with per-key work bounded by the range instead of a key's whole
    history.  On a stream the join is a watermarked stream-stream join whose
    state the range bounds.
    """
    width = interval_seconds(within)
    logins, sudos = _logins_and_sudos(events, watermark)
    upper = F.col("login_time") + F.expr(f"INTERVAL {width} SECONDS")
    in_range = (F.col("sudo_time") > F.col("login_time")) & (F.col("sudo_time") < upper)
    keys = (F.col("agent_ip") == F.col("s_agent_ip")) & (F.col("user") == F.col("s_user"))
    if streaming:
        pairs = logins.join(sudos, keys & in_range, "inner")
    else:
        b = F.floor(F.unix_micros(F.col("login_time")) / F.lit(width * 1000000)).cast("bigint")
        logins = logins.withColumn("bucket", F.explode(F.array(b, b + 1)))
        sudos = sudos.withColumn(
            "s_bucket", F.floor(F.unix_micros(F.col("sudo_time")) / F.lit(width * 1000000)).cast("bigint"))
        pairs = logins.join(sudos, keys & (F.col("bucket") == F.col("s_bucket")) & in_range, "inner")
    return pairs.select(F.lit("PRIV_ESCALATION").alias("alert_type"), "agent_ip", "user",
                        "source_ip", "command", "login_time", "sudo_time")


def suspicious_ports(events: DataFrame, ports: Sequence[int | str] = DEFAULT_PORTS) -> DataFrame:
    """Connections whose remote port, compared as text, is on the watch list.

    The port is the text after the last colon, so ``[::1]:22`` matches while
    ``:2222``, ``:022`` and ``:ssh`` do not.  Direction is not checked.
    """
    port = last_colon_suffix(F.col("remote_address"))
    conns = events.where((F.col("type") == "network_connection")
                         & F.col("remote_address").isNotNull())
    return conns.select(F.lit("SUSPICIOUS_PORT").alias("alert_type"), "agent_ip", "remote_address",
                        port.alias("suspicious_port"), "event_time") \
                .where(F.col("suspicious_port").isin([str(p) for p in ports]))


def high_cpu(events: DataFrame, threshold: float = 50) -> DataFrame:
    """Process samples whose 32-bit CPU share is strictly above ``threshold``."""
    procs = events.where((F.col("type") == "process") & (F.col("cpu_p") > F.lit(threshold).cast("float")))
    return procs.select(F.lit("HIGH_CPU").alias("alert_type"), "agent_ip", "command",
                        "cpu_p", "event_time")


def login_after_brute_force(events: DataFrame, brute_force_alerts: DataFrame,
                            within: str = "30 minutes") -> DataFrame:
    """Password logins from an address caught by the brute-force rule shortly before.

    A login matches an alert on the same (non-NULL) source address when it
    happens at or after the alert's window start and before ``within`` after
    the window's end, on any host: the burst may have come before or during
    the successful guess.  The join is keyed by address and time bucket, so
    a busy address compares only logins and alerts that are close in time;
    adaptive execution broadcasts the alert side when it is measured small.
    """
    width = interval_seconds(within)
    micros = width * 1000000
    logins = events.where((F.col("type") == "auth_success") & F.col("source_ip").isNotNull()
                          & F.col("event_time").isNotNull()) \
                   .select("agent_ip", "user", "source_ip", F.col("event_time").alias("login_time"))
    logins = logins.withColumn("bucket", F.floor(F.unix_micros("login_time") / F.lit(micros)).cast("bigint"))
    alerts = brute_force_alerts.where(F.col("source_ip").isNotNull()).select(
        F.col("source_ip").alias("a_source_ip"), "window_start", "window_end", "failures")
    upper = F.col("window_end") + F.expr(f"INTERVAL {width} SECONDS")
    # Each alert is offered to every ``within``-wide bucket its span touches,
    # so the join key bounds the work per address by the time range.
    first = F.floor(F.unix_micros("window_start") / F.lit(micros)).cast("bigint")
    last = F.floor((F.unix_micros(upper) - F.lit(1)) / F.lit(micros)).cast("bigint")
    alerts = alerts.withColumn("a_bucket", F.explode(F.sequence(first, last)))
    cond = (F.col("source_ip") == F.col("a_source_ip")) & (F.col("bucket") == F.col("a_bucket")) & \
        (F.col("login_time") >= F.col("window_start")) & (F.col("login_time") < upper)
    return logins.join(alerts, cond, "inner").select(
        F.lit("LOGIN_AFTER_BRUTE_FORCE").alias("alert_type"), "agent_ip", "user", "source_ip",
        "login_time", "window_start", "window_end", "failures")


#: The rules in publishing order.
DEFAULT_RULES: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "BRUTE_FORCE": brute_force,
    "PRIV_ESCALATION": privilege_escalation,
    "SUSPICIOUS_PORT": suspicious_ports,
    "HIGH_CPU": high_cpu,
}


def conform_alerts(alerts: DataFrame) -> DataFrame:
    """Give one rule's alerts the shared, nullable columns of all alerts."""
    cols = []
    for field in ALL_ALERTS.fields:
        if field.name in alerts.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return alerts.select(*cols)


def union_alerts(*alerts: DataFrame) -> DataFrame:
    """UNION ALL of alert tables of different rules."""
    out = None
    for a in alerts:
        a = conform_alerts(a)
        out = a if out is None else out.unionByName(a)
    return out


def all_alerts(events: DataFrame, rules: Mapping[str, Callable[[DataFrame], DataFrame]] = DEFAULT_RULES
               ) -> DataFrame:
    """All rules' alerts in one table of shared, nullable columns."""
    return union_alerts(*[rule(events) for rule in rules.values()])


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Number of alerts per rule (rules with none give no row)."""
    return alerts.groupBy("alert_type").agg(F.count(F.lit(1)).alias("alerts"))


#: How alert times are written: milliseconds, UTC, trailing ``Z``.
ALERT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def alert_message():
    """The JSON message of an alert row (a column over the shared alert columns).

    The object holds the alert's own rule columns in that rule's order; NULL
    fields are omitted and times are written in UTC with milliseconds.
    """
    opts = {"timestampFormat": ALERT_TIME_FORMAT, "timeZone": "UTC"}
    value = None
    for rule, cols in ALERT_COLUMNS.items():
        js = F.to_json(F.struct(*cols), opts)
        value = F.when(F.col("alert_type") == rule, js) if value is None \
            else value.when(F.col("alert_type") == rule, js)
    return value


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Each alert as the one-line JSON message published to the alert topic."""
    return alerts.select("alert_type", alert_message().alias("value"))

"""Attacks that only show over minutes to days: completed break-ins, campaigns and beacons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions import interval_seconds
from logwarden.operators.detections import suspicious_ports

SECOND = 1_000_000


def _bucket(micros: Column, width: int) -> Column:
    return F.floor(micros / F.lit(width)).cast("long")


def _earliest(at: str, value: str) -> Column:
    """The earliest time and, among equal times, the smallest value, null last."""
    return F.min(F.struct(F.col(at), F.col(value).isNull(), F.col(value).alias(value)))


def failures_before(events: DataFrame, within: str = "1 hour", least: int = 5) -> DataFrame:
    """Password logins after ``least`` failures from their source address, with ``failures, first_failure``.

    Addresses that attack a lot are split into stretches of time.  A failure is
    counted in its own stretch and the next one, where it can still precede a
    login; each stretch is sorted once, however many logins look back on it.
    """
    width = interval_seconds(within) * SECOND
    keyed = events.where("source_ip is not null and event_time is not null").withColumn("at", F.unix_micros("event_time"))
    own = _bucket(F.col("at"), width)
    marks = keyed.where("type in ('auth_failure', 'auth_success')").withColumn("failed", F.col("type") == "auth_failure") \
        .withColumn("stretch", F.explode(F.when(F.col("failed"), F.array(own, own + 1)).otherwise(F.array(own))))
    before = Window.partitionBy("source_ip", "stretch").orderBy("at").rangeBetween(-width, -1)
    return marks.withColumn("failures", F.count_if("failed").over(before)) \
        .withColumn("first_failure", F.min(F.when(F.col("failed"), F.col("event_time"))).over(before)) \
        .where(~F.col("failed") & (F.col("failures") >= least)) \
        .select("partition", "offset", "source_ip", "agent_ip", "user", "failures", "first_failure",
                F.col("event_time").alias("login_time"))


def _followed_by(found: DataFrame, later: DataFrame, keys: list[str], after: str, at: str, within: str,
                 value: str) -> DataFrame:
    """Rows of ``found`` with the earliest row of ``later`` after ``after`` and less than ``within`` after the login.

    Both sides meet in stretches of ``within``, so a host's whole history is
    never compared with each login.
    """
    width = interval_seconds(within) * SECOND
    own = _bucket(F.unix_micros("login_time"), width)
    left = found.withColumn("stretch", F.explode(F.array(own, own + 1)))
    right = later.select(*keys, F.col("event_time").alias(at), value,
                         _bucket(F.unix_micros("event_time"), width).alias("stretch"))
    limit = F.col("login_time") + F.expr(f"INTERVAL {width // SECOND} SECONDS")
    pairs = left.join(right, [*keys, "stretch"]).where((F.col(at) > F.col(after)) & (F.col(at) < limit))
    return pairs.groupBy(*found.columns).agg(_earliest(at, value).alias("next")) \
        .select(*found.columns, f"next.{at}", f"next.{value}")


def attack_sequences(events: DataFrame) -> DataFrame:
    """Completed break-ins: failed logins, a login, sudo and a connection onwards, in this order.

    One row for each password login with five failures from its address in the
    hour before it, a sudo by the same user on the same host within two minutes
    after it, and then a connection from that host to a watched port less than an
    hour after the login.  ``events`` are decoded events with ``partition`` and
    ``offset``, each real event once.  The rarest condition comes first, so few
    rows reach the joins.
    """
    timed = events.where("agent_ip is not null and event_time is not null")
    logins = failures_before(events).where("agent_ip is not null and user is not null")
    sudos = timed.where("type = 'sudo_command' and user is not null")
    risen = _followed_by(logins, sudos, ["agent_ip", "user"], "login_time", "sudo_time", "2 minutes", "command")
    moved = _followed_by(risen, suspicious_ports(timed), ["agent_ip"], "sudo_time", "connection_time", "1 hour",
                         "remote_address")
    return moved.select("source_ip", "agent_ip", "user", "failures", "first_failure", "login_time", "sudo_time",
                        "command", "connection_time", "remote_address")


def attack_campaigns(failures: DataFrame, quiet: str = "10 minutes", least: int = 5,
                     watermark: str | None = None) -> DataFrame:
    """Runs of failed logins from one address, however long: ``least`` or more with pauses of up to ``quiet``.

    The same function serves a table and, with a ``watermark``, a stream.  There a
    campaign is reported once, when its address has been quiet for ``quiet`` by the
    watermark; state holds one row for each open campaign and the hosts it has
    tried.  A null address is a group of its own.
    """
    timed = failures.where((F.col("type") == "auth_failure") & F.col("event_time").isNotNull())
    gap = interval_seconds(quiet)
    if watermark:
        # Watermarks count milliseconds.  One less makes up for the microsecond below.
        timed = timed.withWatermark("event_time", f"{interval_seconds(watermark) * 1000 - 1} milliseconds")
    # Sessions end before their gap is over; a pause of exactly the gap must not part them.
    session = F.session_window("event_time", f"{gap} seconds 1 microsecond")
    return timed.groupBy(session, "source_ip").agg(
        F.min("event_time").alias("first_failure"), F.max("event_time").alias("last_failure"),
        F.count("*").alias("failures"), F.size(F.collect_set("agent_ip")).cast("long").alias("agents")) \
        .where(F.col("failures") >= least) \
        .select("source_ip", "first_failure", "last_failure", "failures", "agents")


def beaconing_hosts(connections: DataFrame, least: int = 10, regular: float = 0.8, tolerance: float = 0.1,
                    one_contact: str = "30 seconds") -> DataFrame:
    """Hosts that contact one remote address at a steady interval.

    Samples up to ``one_contact`` after one another belong to one contact.  A pair
    is reported when it has ``least`` contacts and at least the share ``regular`` of
    the intervals between them lies within ``tolerance`` of their median.  A pair's
    intervals are held together; there is at most one for each ``one_contact``.
    """
    pair = Window.partitionBy("agent_ip", "remote_address").orderBy("at")
    times = connections.where("agent_ip is not null and remote_address is not null and event_time is not null") \
        .select("agent_ip", "remote_address", F.unix_micros("event_time").alias("at")).distinct()
    pause = F.col("at") - F.lag("at").over(pair)
    starts = times.withColumn("pause", pause) \
        .where(F.col("pause").isNull() | (F.col("pause") > interval_seconds(one_contact) * SECOND))
    intervals = starts.withColumn("interval", F.col("at") - F.lag("at").over(pair)) \
        .groupBy("agent_ip", "remote_address").agg(
            F.count("*").alias("contacts"), F.median("interval").alias("median"),
            F.collect_list("interval").alias("intervals"), F.min("at").alias("first"), F.max("at").alias("last"))
    steady = F.size(F.filter("intervals", lambda i: F.abs(i - F.col("median")) <= tolerance * F.col("median")))
    return intervals.where(F.col("contacts") >= least) \
        .withColumn("regular_share", steady / F.size("intervals")).where(F.col("regular_share") >= regular) \
        .select("agent_ip", "remote_address", "contacts", (F.col("median") / SECOND).alias("interval_seconds"),
                "regular_share", F.timestamp_micros("first").alias("first_contact"),
                F.timestamp_micros("last").alias("last_contact"))

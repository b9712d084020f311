"""The agent registry as a keyed fold over registration and heartbeat calls.

Agents register (``/agent-register``) and then send heartbeats
(``/agent-heartbeat``).  The registry keeps one row per ``agent_ip``: the
attributes of its first registration and the receipt time of its latest
call.  Instead of updating rows in place, the registry is the aggregation of
an append-only event log over the previous snapshot, which runs the same way
on a table and on a stream and never needs a point update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.functions import CORRUPT, checked_record, interval_seconds

#: Request paths and the kind of agent event each one carries.
PATH_KINDS = {"/agent-register": "register", "/agent-heartbeat": "heartbeat"}

_BODY_FIELDS = {k: T.StringType() for k in ("agent_ip", "hostname", "os", "version", "arch")}
_ATTRS = ["hostname", "os", "version", "arch"]


def decode_agent_events(requests: DataFrame) -> DataFrame:
    """Registry calls as agent events stamped with the registry's receipt time.

    Bodies that are not JSON objects and unknown paths give nothing; the
    heartbeat's own clock is ignored.
    """
    kind = None
    for path, k in PATH_KINDS.items():
        kind = F.when(F.col("path") == path, k) if kind is None else kind.when(F.col("path") == path, k)
    df = requests.select(F.col("request_id").alias("seq"), kind.alias("kind"), "received_at",
                         F.inline(F.array(checked_record(F.col("body"), _BODY_FIELDS))))
    df = df.where(F.col("kind").isNotNull() & F.col(CORRUPT).isNull())
    return df.select("seq", "kind", "received_at", *_BODY_FIELDS)


def _iso_text_time(text: Column) -> Column:
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))


def registry_from_text(registry_text: DataFrame) -> DataFrame:
    """The stored registry (ISO text times, nullable key) as typed rows."""
    return registry_text.where(F.col("agent_ip").isNotNull()).select(
        "agent_ip", *_ATTRS,
        _iso_text_time(F.col("registeredAt")).alias("registered_at"),
        _iso_text_time(F.col("lastHeartbeat")).alias("last_heartbeat"))


def _fold(snapshot: DataFrame | None, events: DataFrame, heartbeats_count: bool) -> DataFrame:
    """One aggregation over snapshot rows and events, keyed by ``agent_ip``.

    Attributes come from the snapshot when the agent is in it (rank 0), else
    from its earliest registration (rank 1, then receipt time, then seq).
    ``last_heartbeat`` is the latest time over the snapshot and the counted
    events.  Only keys with a snapshot row or a registration are kept.
    """
    ev = events.where(F.col("agent_ip").isNotNull())
    if not heartbeats_count:
        ev = ev.where(F.col("kind") == "register")
    attrs = F.struct(*[F.col(a) for a in _ATTRS], F.col("received_at").alias("registered_at"))
    ev_rows = ev.select(
        "agent_ip",
        F.when(F.col("kind") == "register",
               F.struct(F.lit(1).alias("rank"), F.col("received_at").alias("t"),
                        F.col("seq").alias("seq"), attrs.alias("attrs"))).alias("first"),
        F.col("received_at").alias("seen"))
    parts = [ev_rows]
    if snapshot is not None:
        snap_attrs = F.struct(*[F.col(a) for a in _ATTRS], F.col("registered_at"))
        parts.append(snapshot.select(
            "agent_ip",
            F.struct(F.lit(0).alias("rank"), F.col("registered_at").alias("t"),
                     F.lit(None).cast("bigint").alias("seq"), snap_attrs.alias("attrs")).alias("first"),
            F.col("last_heartbeat").alias("seen")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    agg = rows.groupBy("agent_ip").agg(F.min("first").alias("first"), F.max("seen").alias("last_heartbeat"))
    agg = agg.where(F.col("first").isNotNull())
    return agg.select("agent_ip", *[F.col("first.attrs").getField(a).alias(a) for a in _ATTRS],
                      F.col("first.attrs.registered_at").alias("registered_at"), "last_heartbeat")


def register_agents(registrations: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """Upsert registrations: first registration wins, repeats move the time.

    ``registry`` is the previous typed snapshot, if any; heartbeats in the
    input are ignored.
    """
    return _fold(registry, registrations.where(F.col("kind") == "register"), heartbeats_count=False)


def apply_heartbeats(registry: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Move registered agents' last-heartbeat time forward; others ignored."""
    latest = heartbeats.where((F.col("kind") == "heartbeat") & F.col("agent_ip").isNotNull()) \
                       .groupBy("agent_ip").agg(F.max("received_at").alias("_hb"))
    out = registry.join(latest, "agent_ip", "left")
    return out.select("agent_ip", *_ATTRS, "registered_at",
                      F.greatest("last_heartbeat", "_hb").alias("last_heartbeat"))


def update_registry(registry: DataFrame | None, events: DataFrame) -> DataFrame:
    """Fold a period's registrations and heartbeats into the previous snapshot.

    Agents that only sent heartbeats get no row.  A heartbeat received
    before an agent's first registration is older than it and so never
    changes the result.
    """
    return _fold(registry, events, heartbeats_count=True)


def list_agents(registry_text: DataFrame) -> DataFrame:
    """The operators' listing of the stored registry, one row per row."""
    return registry_text.select("id", "hostname",
                                F.concat_ws(" ", "os", "version").alias("os_version"),
                                "arch", "agent_ip", "registeredAt", "lastHeartbeat")


def agent_status(registry: DataFrame, as_of: Column, timeout: str = "30 seconds") -> DataFrame:
    """``online`` when the last heartbeat is at most ``timeout`` old."""
    limit = interval_seconds(timeout) * 1000000
    age = F.unix_micros(as_of) - F.unix_micros(F.col("last_heartbeat"))
    status = F.when(age <= limit, "online").otherwise("offline")
    return registry.withColumn("status", status)


def agent_dashboard(registry: DataFrame, as_of: Column, timeout: str = "30 seconds") -> DataFrame:
    """The operator page: listing plus online status."""
    df = agent_status(registry, as_of, timeout)
    return df.select("hostname", F.concat_ws(" ", "os", "version").alias("os_version"), "arch",
                     "agent_ip", "registered_at", "last_heartbeat", "status")


def daily_uptime(registry: DataFrame, events: DataFrame, first: str, last: str,
                 timeout: str = "30 seconds") -> DataFrame:
    """Seconds online and calls of every registered agent on each UTC day from ``first`` to ``last``.

    An agent is online from each call until ``timeout`` later; spans that
    overlap count once.  Spans are cut at full hours and merged hour by hour,
    so an agent with very many calls is spread over many groups.  Calls before
    the registration do not count.
    """
    limit, hour = interval_seconds(timeout) * 1000000, 3600 * 1000000
    known = registry.select(F.col("agent_ip").alias("known_ip"), "registered_at")
    calls = events.groupBy("agent_ip", "received_at").agg(F.count(F.lit(1)).alias("calls")) \
        .join(known, F.col("agent_ip") == F.col("known_ip")) \
        .where(F.col("registered_at").isNull() | (F.col("received_at") >= F.col("registered_at"))) \
        .select("agent_ip", "calls", F.unix_micros("received_at").alias("from"))
    until = F.col("from") + limit
    slots = F.sequence(F.floor(F.col("from") / hour), F.floor((until - 1) / hour))
    spans = calls.select("agent_ip", "calls", "from", until.alias("until"), F.explode(slots).alias("slot")) \
        .select("agent_ip", "slot", F.greatest("from", F.col("slot") * hour).alias("start"),
                F.least("until", (F.col("slot") + 1) * hour).alias("end"),
                F.when(F.col("from") >= F.col("slot") * hour, F.col("calls")).otherwise(0).alias("calls"))
    following = F.lead("start").over(Window.partitionBy("agent_ip", "slot").orderBy("start", "end"))
    online = spans.withColumn("online", F.least("end", F.coalesce(following, "end")) - F.col("start")) \
        .groupBy("agent_ip", F.date_from_unix_date(F.floor(F.col("slot") / 24).cast("int")).alias("day")) \
        .agg(F.sum("online").alias("online"), F.sum("calls").alias("calls"))
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return registry.select("agent_ip", F.explode(days).alias("day")).join(online, ["agent_ip", "day"], "left") \
        .select("agent_ip", "day", (F.coalesce("online", F.lit(0)) / 1000000).alias("online_seconds"),
                F.coalesce("calls", F.lit(0)).cast("long").alias("calls"))

"""What a host was when an event happened: events joined with the registrations valid at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.operators.records import ISO_ZONED
from logwarden.operators.registry import decode_agent_events

ATTRIBUTES = ["hostname", "os", "version", "arch"]


def registrations(requests: DataFrame, registry_text: DataFrame) -> DataFrame:
    """Every registration of an agent and when it became valid, one for each agent and time.

    Registration calls count from their receipt, rows of the stored registry from
    ``registeredAt``.  At equal times a call wins over the registry, then the
    larger number.
    """
    calls = decode_agent_events(requests).where("kind = 'register'") \
        .select("agent_ip", F.col("received_at").alias("registered_at"), F.lit(True).alias("called"), "seq", *ATTRIBUTES)
    since = F.when(F.col("registeredAt").rlike(ISO_ZONED), F.col("registeredAt").try_cast("timestamp"))
    stored = registry_text.select("agent_ip", since.alias("registered_at"), F.lit(False).alias("called"),
                                  F.col("id").alias("seq"), *ATTRIBUTES)
    return calls.unionByName(stored).where("agent_ip is not null and registered_at is not null") \
        .groupBy("agent_ip", "registered_at").agg(F.max_by(F.struct(*ATTRIBUTES), F.struct("called", "seq")).alias("host"))


def with_host_history(events: DataFrame, history: DataFrame) -> DataFrame:
    """Events with their host's attributes at ``event_time``, and since when these were valid.

    An agent's registrations are few next to its events, so each agent's go into
    one list, ordered by time, and every event looks up the last one before it.
    Events are matched by agent only: they are never sorted or multiplied, and
    where the lists are too large to be sent to all executors, adaptive execution
    splits agents with many events.  Events without an agent or a time, or before
    the first registration, keep null attributes.
    """
    lists = history.groupBy(F.col("agent_ip").alias("registered_ip")) \
        .agg(F.sort_array(F.collect_list(F.struct("registered_at", "host"))).alias("versions"))
    earlier = F.filter("versions", lambda v: v["registered_at"] <= F.col("event_time"))
    found = events.join(lists, F.col("agent_ip") == F.col("registered_ip"), "left") \
        .withColumn("valid", F.try_element_at(earlier, F.lit(-1)))
    return found.select(*events.columns, *[f"valid.host.{name}" for name in ATTRIBUTES], "valid.registered_at")

"""Following an intruder from host to host."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.operators.detections import suspicious_ports
from logwarden.session import stage


def intrusion_spread(events: DataFrame, brute_force_alerts: DataFrame, hosts: DataFrame) -> DataFrame:
    """``agent_ip, reached_at, by_login`` of every host an intruder could have reached.

    An intruder gets in by a password login from an address that the
    brute-force rule caught in a window starting before it.  From a reached
    host any later connection to a watched port of another known host
    (``hosts``, column ``agent_ip``) reaches that one too.  Earliest times are
    spread one hop a turn, from the hosts that the last turn changed only, so
    there are as many turns as the longest chain has hops.
    """
    timed = events.where("event_time is not null and agent_ip is not null")
    caught = brute_force_alerts.where("source_ip is not null") \
        .groupBy("source_ip").agg(F.min("window_start").alias("since"))
    entries = timed.where("type = 'auth_success'").join(caught, "source_ip") \
        .where("event_time >= since").groupBy("agent_ip").agg(F.min("event_time").alias("reached_at"))
    target = F.regexp_extract("remote_address", r"(?s)^(.*):", 1)
    known = hosts.where("agent_ip is not null").select(F.col("agent_ip").alias("target")).distinct()
    moves = stage(suspicious_ports(timed).select(F.col("agent_ip").alias("origin"), target.alias("target"), "event_time")
                  .where("origin <> target").distinct().join(known, "target", "left_semi"), "moves")
    entries = stage(entries, "entries")
    reached = changed = entries
    while not changed.isEmpty():
        arrivals = moves.join(changed, (F.col("origin") == F.col("agent_ip")) & (F.col("event_time") >= F.col("reached_at"))) \
            .groupBy("target").agg(F.min("event_time").alias("arrived_at"))
        earlier = arrivals.join(reached, F.col("target") == F.col("agent_ip"), "left") \
            .where("reached_at is null or arrived_at < reached_at") \
            .select(F.col("target").alias("agent_ip"), F.col("arrived_at").alias("reached_at"))
        changed = stage(earlier, "reached-now")
        reached = stage(reached.unionByName(changed).groupBy("agent_ip").agg(F.min("reached_at").alias("reached_at")),
                        "reached")
    logins = entries.withColumnRenamed("reached_at", "login_at")
    return reached.join(logins, "agent_ip", "left") \
        .select("agent_ip", "reached_at", F.coalesce(F.col("login_at") == F.col("reached_at"), F.lit(False)).alias("by_login"))

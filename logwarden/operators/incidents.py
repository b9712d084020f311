"""Gathering alerts into incidents that span hosts and attackers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions import interval_seconds
from logwarden.operators.components import connected_components
from logwarden.operators.dashboards import alert_time
from logwarden.session import stage


def _spells(alerts: DataFrame, key: str, gap: int) -> DataFrame:
    """``key, slot, spell``: unbroken spells of alerts with one value of ``key``, pauses of up to ``gap`` included.

    Alerts in one slot of ``gap`` are never further apart than that.  So a slot's
    first and last time say all, and a host with very many alerts has few rows here.
    """
    slots = alerts.where(F.col(key).isNotNull()).groupBy(key, "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    by_time = Window.partitionBy(key).orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(by_time) > gap, F.lit(True))
    start = F.last(F.when(F.col("starts"), F.col("first")), ignorenulls=True).over(by_time)
    return slots.withColumn("starts", starts) \
        .select(F.col(key).alias(f"of_{key}"), F.col("slot").alias(f"slot_{key}"),
                F.concat(F.lit(f"{key} "), start.cast("string"), F.lit(" "), F.col(key)).alias(f"spell_{key}"))


def alert_incidents(alerts: DataFrame, within: str = "30 minutes") -> DataFrame:
    """One row for each incident: alerts connected through shared hosts or source addresses close in time.

    Two alerts belong together when they have the same ``agent_ip`` or the same
    ``source_ip`` and are at most ``within`` apart, and so do all that are connected
    through others.  Alerts with both a host and a source tie the spells of the two
    together; only these ties go through the search for connected groups.  Alerts
    without a time are left out, those without host and source stand alone.
    """
    gap = interval_seconds(within) * 1_000_000
    timed = alerts.withColumn("at", F.unix_micros(alert_time(alerts))).where("at is not null") \
        .select("alert_type", "agent_ip", "source_ip", "at", F.floor(F.col("at") / gap).alias("slot"))
    timed = stage(timed.withColumn("alone", F.when(F.col("agent_ip").isNull() & F.col("source_ip").isNull(), F.uuid())),
                  "timed-alerts")
    rows = timed
    for key in ("agent_ip", "source_ip"):
        rows = rows.join(_spells(timed, key, gap), (F.col(key) == F.col(f"of_{key}")) & (F.col("slot") == F.col(f"slot_{key}")),
                         "left")
    rows = stage(rows.select("alert_type", "agent_ip", "source_ip", "at", "alone", "spell_agent_ip", "spell_source_ip"),
                 "alert-spells")
    ties = rows.where("spell_agent_ip is not null and spell_source_ip is not null") \
        .select("spell_agent_ip", "spell_source_ip").distinct()
    groups = connected_components(ties, "spell_agent_ip", "spell_source_ip")
    spell = F.coalesce("spell_agent_ip", "spell_source_ip", "alone")
    return rows.withColumn("spell", spell).join(groups, F.col("spell") == F.col("node"), "left") \
        .groupBy(F.coalesce("component", "spell").alias("incident")).agg(
            F.timestamp_micros(F.min("at")).alias("started_at"), F.timestamp_micros(F.max("at")).alias("ended_at"),
            F.count("*").alias("alerts"),
            *[F.sort_array(F.collect_set(column)).alias(f"{column}s") for column in ("alert_type", "agent_ip", "source_ip")]) \
        .drop("incident")

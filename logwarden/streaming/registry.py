"""The agent registry kept current from a stream of registry calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwarden.operators import registry as ops


def registry_updates(snapshot_text: DataFrame, requests: DataFrame) -> DataFrame:
    """Per-agent registry rows folded from a stream of calls and the snapshot.

    Both inputs are streams (the stored snapshot read once as a stream of
    rows); their union is folded by one keyed aggregation whose state holds
    one small row per agent.  In update mode each micro-batch emits the
    agents it changed.
    """
    snapshot = ops.registry_from_text(snapshot_text)
    events = ops.decode_agent_events(requests)
    return ops.update_registry(snapshot, events)


def current_registry(updates: DataFrame) -> DataFrame:
    """The latest emitted row of each agent from a folder of update batches."""
    cols = [c for c in updates.columns if c not in ("agent_ip", "batch")]
    latest = F.max_by(F.struct(*cols), F.col("batch")).alias("r")
    return updates.groupBy("agent_ip").agg(latest).select("agent_ip", "r.*")

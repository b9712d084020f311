"""The agent registry jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.functions import utc_day
from logwarden.operators import registry as ops
from logwarden.plans.common import agent_registry, agent_requests
from logwarden.session import new_run_dir, stage

#: The moment the dashboard jobs report on: the end of the recorded week.
DASHBOARD_AS_OF = "2026-03-09T00:00:00Z"
REGISTRY_COLUMNS = ["agent_ip", "hostname", "os", "version", "arch", "registered_at", "last_heartbeat"]


def _as_of() -> F.Column:
    return F.to_timestamp(F.lit(DASHBOARD_AS_OF), "yyyy-MM-dd'T'HH:mm:ssX")


def decode_agent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry calls as agent events stamped with receipt time."""
    return ops.decode_agent_events(agent_requests(spark, data_dir))


def _snapshot(spark, data_dir):
    return ops.registry_from_text(agent_registry(spark, data_dir))


def register_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations upserted into the stored snapshot."""
    events = ops.decode_agent_events(agent_requests(spark, data_dir))
    return ops.register_agents(events, _snapshot(spark, data_dir))


def apply_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heartbeats applied to the stored snapshot's agents."""
    events = ops.decode_agent_events(agent_requests(spark, data_dir))
    return ops.apply_heartbeats(_snapshot(spark, data_dir), events)


def updated_registry(spark: SparkSession, data_dir: str, until=None) -> DataFrame:
    """The snapshot with all calls (received at or before ``until``) folded in."""
    requests = agent_requests(spark, data_dir)
    if until is not None:
        requests = requests.where(F.col("received_at") <= until)
    return ops.update_registry(_snapshot(spark, data_dir), ops.decode_agent_events(requests))


def list_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry listing shown to operators."""
    return ops.list_agents(agent_registry(spark, data_dir))


def agent_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online or offline status of every agent at the end of the week."""
    reg = updated_registry(spark, data_dir, until=_as_of())
    return ops.agent_status(reg, _as_of()).select("agent_ip", "last_heartbeat", "status")


def agent_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operator page: registry listing with status at the end of the week."""
    reg = updated_registry(spark, data_dir, until=_as_of())
    return ops.agent_dashboard(reg, _as_of())


def agent_uptime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each registered agent was online on each day of the recorded week."""
    events = stage(ops.decode_agent_events(agent_requests(spark, data_dir)), "agent-events")
    current = stage(ops.update_registry(_snapshot(spark, data_dir), events), "registry")
    return ops.daily_uptime(current, events, "2026-03-02", "2026-03-08")


# Reference SQL (DuckDB) for the registry jobs.

_EVENTS = r"""
WITH req AS (
  SELECT request_id, received_at AT TIME ZONE 'UTC' AS received_at, path,
         regexp_extract(body, '(?s)^(\{.*\})', 1) AS x
  FROM agent_requests
), obj AS (
  SELECT *, list_reverse(json_keys(x)) AS k, list_reverse(json_extract(x, '$.*')) AS v
  FROM req
  WHERE path IN ('/agent-register', '/agent-heartbeat') AND coalesce(json_type(CASE WHEN json_valid(x) THEN x END) = 'OBJECT', false)
), events AS (
  SELECT request_id AS seq,
         CASE path WHEN '/agent-register' THEN 'register' ELSE 'heartbeat' END AS kind,
         received_at,
         json_extract_string(v[list_position(k, 'agent_ip')], '$') AS agent_ip,
         json_extract_string(v[list_position(k, 'hostname')], '$') AS hostname,
         json_extract_string(v[list_position(k, 'os')], '$') AS os,
         json_extract_string(v[list_position(k, 'version')], '$') AS version,
         json_extract_string(v[list_position(k, 'arch')], '$') AS arch
  FROM obj
), snap AS (
  SELECT agent_ip, hostname, os, version, arch,
         CAST(registeredAt AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS registered_at,
         CAST(lastHeartbeat AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS last_heartbeat
  FROM agent_registry WHERE agent_ip IS NOT NULL
), regs AS (
  SELECT * FROM events WHERE kind = 'register' AND agent_ip IS NOT NULL
), first_reg AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY agent_ip ORDER BY received_at, seq) AS rn
                 FROM regs) WHERE rn = 1
), reg_last AS (
  SELECT agent_ip, max(received_at) AS t FROM regs GROUP BY agent_ip
), hb_last AS (
  SELECT agent_ip, max(received_at) AS t FROM events
  WHERE kind = 'heartbeat' AND agent_ip IS NOT NULL GROUP BY agent_ip
), all_last AS (
  SELECT agent_ip, max(received_at) AS t FROM events WHERE agent_ip IS NOT NULL GROUP BY agent_ip
), keyed AS (
  SELECT agent_ip FROM snap UNION SELECT agent_ip FROM regs
), folded AS (
  SELECT keyed.agent_ip,
         CASE WHEN snap.agent_ip IS NOT NULL THEN snap.hostname ELSE f.hostname END AS hostname,
         CASE WHEN snap.agent_ip IS NOT NULL THEN snap.os ELSE f.os END AS os,
         CASE WHEN snap.agent_ip IS NOT NULL THEN snap.version ELSE f.version END AS version,
         CASE WHEN snap.agent_ip IS NOT NULL THEN snap.arch ELSE f.arch END AS arch,
         CASE WHEN snap.agent_ip IS NOT NULL THEN snap.registered_at ELSE f.received_at END AS registered_at,
         snap.last_heartbeat AS snap_last, r.t AS reg_t, a.t AS all_t
  FROM keyed LEFT JOIN snap USING (agent_ip) LEFT JOIN first_reg f USING (agent_ip)
       LEFT JOIN reg_last r USING (agent_ip) LEFT JOIN all_last a USING (agent_ip)
)"""

DECODE_AGENT_EVENTS_SQL = _EVENTS + "\nSELECT * FROM events"

REGISTER_AGENTS_SQL = _EVENTS + r"""
SELECT agent_ip, hostname, os, version, arch, registered_at,
       list_max([snap_last, reg_t]) AS last_heartbeat
FROM folded"""

AGENT_REGISTRY_UPDATE_SQL = _EVENTS + r"""
SELECT agent_ip, hostname, os, version, arch, registered_at,
       list_max([snap_last, all_t]) AS last_heartbeat
FROM folded"""

APPLY_HEARTBEATS_SQL = _EVENTS + r"""
SELECT snap.agent_ip, hostname, os, version, arch, registered_at,
       list_max([last_heartbeat, hb_last.t]) AS last_heartbeat
FROM snap LEFT JOIN hb_last USING (agent_ip)"""

LIST_AGENTS_SQL = r"""
SELECT id, hostname, concat_ws(' ', os, version) AS os_version, arch, agent_ip,
       registeredAt, lastHeartbeat
FROM agent_registry"""

_AS_OF_EVENTS = _EVENTS.replace(
    "FROM agent_requests",
    "FROM agent_requests WHERE received_at <= TIMESTAMPTZ '2026-03-09 00:00:00+00'")

_STATUS = _AS_OF_EVENTS + r""", status AS (
  SELECT *, list_max([snap_last, all_t]) AS last_heartbeat FROM folded
)"""

AGENT_STATUS_SQL = _STATUS + r"""
SELECT agent_ip, last_heartbeat,
       CASE WHEN TIMESTAMP '2026-03-09 00:00:00' - last_heartbeat <= INTERVAL 30 SECOND
            THEN 'online' ELSE 'offline' END AS status
FROM status"""

AGENT_DASHBOARD_SQL = _STATUS + r"""
SELECT hostname, concat_ws(' ', os, version) AS os_version, arch, agent_ip, registered_at,
       last_heartbeat,
       CASE WHEN TIMESTAMP '2026-03-09 00:00:00' - last_heartbeat <= INTERVAL 30 SECOND
            THEN 'online' ELSE 'offline' END AS status
FROM status"""

"""Threat detection over the whole raw record topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwarden.operators import detections as rules
from logwarden.operators.intrusions import intrusion_spread as follow_intruder
from logwarden.operators.records import decode_events, parse_records, with_event_time
from logwarden.plans.common import log_records, watch_records
from logwarden.plans.sqltext import RECORD_FIELDS
from logwarden.schemas import EVENT_FIELDS
from logwarden.session import stage

#: The record types and fields each rule reads.  Decoding per rule lets
#: each scan skip, before the JSON parse, every message of other types.
RULE_INPUTS = {
    "BRUTE_FORCE": (["auth_failure"], ["user", "source_ip"]),
    "PRIV_ESCALATION": (["auth_success", "sudo_command"], ["agent_ip", "user", "source_ip", "command"]),
    "SUSPICIOUS_PORT": (["network_connection"], ["agent_ip", "remote_address"]),
    "HIGH_CPU": (["process"], ["agent_ip", "command", "cpu_p"]),
}


def rule_events(raw: DataFrame, rule: str) -> DataFrame:
    """Decoded events of the types one rule reads."""
    types, fields = RULE_INPUTS[rule]
    return decode_events(raw, types=types, fields=fields)


def rule_alerts(raw: DataFrame, rule: str) -> DataFrame:
    """One rule's alerts over a raw topic table."""
    return rules.DEFAULT_RULES[rule](rule_events(raw, rule))


def staged_events(raw: DataFrame, rule_names=tuple(RULE_INPUTS)) -> DataFrame:
    """The events of several rules, decoded in one scan and written once.

    Each rule branch then reads this small columnar stage instead of
    scanning and parsing the raw topic again, and the lineage is cut there.
    """
    types = sorted({t for r in rule_names for t in RULE_INPUTS[r][0]})
    fields = sorted({f for r in rule_names for f in RULE_INPUTS[r][1]})
    return stage(decode_events(raw, types=types, fields=fields), "decoded-events")


def all_alerts_of(raw: DataFrame) -> DataFrame:
    """All four rules' alerts over a raw topic table (UNION ALL), decoded in one scan."""
    events = staged_events(raw)
    return rules.union_alerts(*[rule(events) for rule in rules.DEFAULT_RULES.values()])


def topic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All alerts of the stored topic."""
    return all_alerts_of(log_records(spark, data_dir))


def brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source addresses with at least five failed logins in one five-minute window."""
    return rule_alerts(log_records(spark, data_dir), "BRUTE_FORCE")


def privilege_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sudo within two minutes after a password login by the same user and host.

    Logins and sudos are decoded in one scan and staged, so the self-join reads
    the raw topic once.
    """
    return rules.privilege_escalation(staged_events(log_records(spark, data_dir), ["PRIV_ESCALATION"]))


def suspicious_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections to remote-access and database ports on the watch list."""
    return rule_alerts(log_records(spark, data_dir), "SUSPICIOUS_PORT")


def high_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process samples above fifty percent CPU."""
    return rule_alerts(log_records(spark, data_dir), "HIGH_CPU")


def login_after_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Password logins from addresses caught by the brute-force rule within 30 minutes."""
    raw = log_records(spark, data_dir)
    events = stage(decode_events(raw, types=["auth_failure", "auth_success"],
                                 fields=["agent_ip", "user", "source_ip"]), "auth-events")
    return rules.login_after_brute_force(events, rules.brute_force(events))


def intrusion_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts that an intruder could have reached after a brute-forced login, and when."""
    fields = {k: EVENT_FIELDS[k] for k in ("type", "timestamp", "@timestamp", "agent_ip", "user", "source_ip",
                                           "remote_address")}
    records = stage(with_event_time(parse_records(watch_records(spark, data_dir), fields)), "watched-records")
    return follow_intruder(records, rules.brute_force(records), records)


def all_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rules' alerts in one table of shared, nullable columns."""
    return topic_alerts(spark, data_dir)


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts raised by each rule over the whole topic."""
    return rules.alert_counts(topic_alerts(spark, data_dir))


def encode_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert as the JSON message published to the alert topic."""
    return rules.encode_alerts(topic_alerts(spark, data_dir))


# Reference SQL (DuckDB) stating each rule's result over ``log_records``.


_RULES_CTE = "WITH " + RECORD_FIELDS + r""",
brute_force AS (
  SELECT 'BRUTE_FORCE' AS alert_type, source_ip, window_start,
         window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS failures,
         coalesce(list_sort(list("user") FILTER (WHERE "user" IS NOT NULL)), []::VARCHAR[]) AS users_attempted
  FROM (SELECT source_ip, "user",
               make_timestamp((epoch_us(event_time) // 300000000) * 300000000) AS window_start
        FROM records WHERE type = 'auth_failure' AND event_time IS NOT NULL)
  GROUP BY source_ip, window_start
  HAVING count(*) >= 5
), privilege_escalation AS (
  SELECT 'PRIV_ESCALATION' AS alert_type, l.agent_ip, l."user", l.source_ip, s.command,
         l.event_time AS login_time, s.event_time AS sudo_time
  FROM records l JOIN records s
    ON l.agent_ip = s.agent_ip AND l."user" = s."user"
   AND s.event_time > l.event_time AND s.event_time < l.event_time + INTERVAL 2 MINUTE
  WHERE l.type = 'auth_success' AND s.type = 'sudo_command'
), suspicious_ports AS (
  SELECT 'SUSPICIOUS_PORT' AS alert_type, agent_ip, remote_address,
         regexp_extract(remote_address, ':([^:]*)$', 1) AS suspicious_port, event_time
  FROM records
  WHERE type = 'network_connection' AND remote_address IS NOT NULL
    AND strpos(remote_address, ':') > 0
    AND regexp_extract(remote_address, ':([^:]*)$', 1)
        IN ('22', '23', '3389', '5900', '445', '1433', '3306', '5432')
), high_cpu AS (
  SELECT 'HIGH_CPU' AS alert_type, agent_ip, command, cpu_p, event_time
  FROM records WHERE type = 'process' AND cpu_p > 50
), all_alerts AS (
  SELECT alert_type, source_ip, window_start, window_end, failures, users_attempted,
         NULL::VARCHAR AS agent_ip, NULL::VARCHAR AS "user", NULL::VARCHAR AS command,
         NULL::TIMESTAMP AS login_time, NULL::TIMESTAMP AS sudo_time,
         NULL::VARCHAR AS remote_address, NULL::VARCHAR AS suspicious_port,
         NULL::FLOAT AS cpu_p, NULL::TIMESTAMP AS event_time
  FROM brute_force
  UNION ALL
  SELECT alert_type, source_ip, NULL, NULL, NULL, NULL, agent_ip, "user", command,
         login_time, sudo_time, NULL, NULL, NULL, NULL
  FROM privilege_escalation
  UNION ALL
  SELECT alert_type, NULL, NULL, NULL, NULL, NULL, agent_ip, NULL, NULL, NULL, NULL,
         remote_address, suspicious_port, NULL, event_time
  FROM suspicious_ports
  UNION ALL
  SELECT alert_type, NULL, NULL, NULL, NULL, NULL, agent_ip, NULL, command, NULL, NULL,
         NULL, NULL, cpu_p, event_time
  FROM high_cpu
)"""

BRUTE_FORCE_SQL = _RULES_CTE + "\nSELECT * FROM brute_force"
PRIVILEGE_ESCALATION_SQL = _RULES_CTE + "\nSELECT * FROM privilege_escalation"
SUSPICIOUS_PORTS_SQL = _RULES_CTE + "\nSELECT * FROM suspicious_ports"
HIGH_CPU_SQL = _RULES_CTE + "\nSELECT * FROM high_cpu"
ALL_ALERTS_SQL = _RULES_CTE + "\nSELECT * FROM all_alerts"
LOGIN_AFTER_BRUTE_FORCE_SQL = _RULES_CTE + r"""
SELECT 'LOGIN_AFTER_BRUTE_FORCE' AS alert_type, l.agent_ip, l."user", l.source_ip,
       l.event_time AS login_time, b.window_start, b.window_end, b.failures
FROM records l JOIN brute_force b
  ON l.source_ip = b.source_ip AND l.event_time >= b.window_start
 AND l.event_time < b.window_end + INTERVAL 30 MINUTE
WHERE l.type = 'auth_success' AND l.event_time IS NOT NULL"""
ALERT_COUNTS_SQL = _RULES_CTE + "\nSELECT alert_type, count(*) AS alerts FROM all_alerts GROUP BY alert_type"

"""Parsing fleet host text, and the detection rules run directly on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators import detections as rules
from logwarden.operators import collector
from logwarden.operators import hostlines as ops
from logwarden.plans.common import host_lines
from logwarden.plans.sqltext import HOST_TOKENS
from logwarden.session import stage


def parse_syslog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Syslog and auth lines split into time text, host and message."""
    return ops.parse_syslog(host_lines(spark, data_dir))


def parse_agent_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collector JSON lines as typed events, unparseable lines kept as text."""
    return ops.parse_agent_json(host_lines(spark, data_dir))


def parse_auth_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed password logins from auth lines."""
    return ops.parse_auth_failures(host_lines(spark, data_dir))


def parse_auth_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Password logins from auth lines."""
    return ops.parse_auth_successes(host_lines(spark, data_dir))


def parse_sudo_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sudo command events from auth lines."""
    return ops.parse_sudo_commands(host_lines(spark, data_dir))


def parse_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process samples from ps snapshots."""
    return ops.parse_processes(host_lines(spark, data_dir))


def parse_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Established connections from ss output."""
    return ops.parse_connections(host_lines(spark, data_dir))


def parse_listening_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening sockets from ss output."""
    return ops.parse_listening_ports(host_lines(spark, data_dir))


def parse_disk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disk usage of block devices from df output."""
    return ops.parse_disk_usage(host_lines(spark, data_dir))


def parse_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory totals from meminfo snapshots."""
    return ops.parse_memory(host_lines(spark, data_dir))


def order_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processes of each ps snapshot ranked by CPU share."""
    return ops.order_processes(ops.parse_processes(host_lines(spark, data_dir)))


def oversized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines longer than the agents' 512 KiB line buffer."""
    return ops.oversized_lines(host_lines(spark, data_dir))


def enrich_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host lines as forwarded records stamped with agent address and host name."""
    return ops.forwarded_records(host_lines(spark, data_dir))


def host_lines_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collector job: all host text as typed JSON records on the raw topic."""
    return collector.to_topic(collector.host_records(host_lines(spark, data_dir)))


def _as_events(df: DataFrame, type_name: str) -> DataFrame:
    return df.withColumn("type", F.lit(type_name))


def auth_lines_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brute-force detection on fleet auth-log text."""
    fails = _as_events(ops.parse_auth_failures(host_lines(spark, data_dir)), "auth_failure")
    return rules.brute_force(fails)


def auth_lines_privilege_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login-then-sudo detection on fleet auth-log text."""
    lines = host_lines(spark, data_dir)
    logins = _as_events(ops.parse_auth_successes(lines), "auth_success")
    sudos = _as_events(ops.parse_sudo_commands(lines), "sudo_command")
    events = stage(ops.merge_sources(logins, sudos), "auth-line-events")
    return rules.privilege_escalation(events)


def process_lines_high_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-CPU detection on fleet ps snapshots."""
    return rules.high_cpu(_as_events(ops.parse_processes(host_lines(spark, data_dir)), "process"))


def connection_lines_suspicious_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched-port detection on fleet ss output."""
    conns = _as_events(ops.parse_connections(host_lines(spark, data_dir)), "network_connection")
    return rules.suspicious_ports(conns)


# Reference SQL (DuckDB) stating each parser's result over ``host_lines``.

_AUTH = "WITH " + HOST_TOKENS + r""", auth AS (
  SELECT agent_ip, collected_at AS event_time, line,
         NULLIF(regexp_extract(line, 'for ([^ ]+)', 1), '') AS "user",
         NULLIF(regexp_extract(line, 'from ([^ ]+)', 1), '') AS source_ip,
         TRY_CAST(NULLIF(regexp_extract(line, 'port ([0-9]+)', 1), '') AS INTEGER) AS port,
         contains(line, 'Failed password') AS failed,
         NOT contains(line, 'Failed password') AND contains(line, 'Accepted password') AS accepted,
         NOT contains(line, 'Failed password') AND NOT contains(line, 'Accepted password')
           AND contains(line, 'sudo:') AS sudo
  FROM lines WHERE source = 'auth'
), failures AS (
  SELECT agent_ip, event_time, "user", source_ip, port FROM auth WHERE failed
), successes AS (
  SELECT agent_ip, event_time, "user", source_ip FROM auth WHERE accepted
), sudos AS (
  SELECT agent_ip, event_time,
         coalesce(NULLIF(regexp_extract(line, 'sudo: ([^ ]+)', 1), ''), '') AS "user",
         CASE WHEN strpos(line, 'COMMAND=') > 0 THEN substr(line, strpos(line, 'COMMAND=') + 8)
              ELSE '' END AS command
  FROM auth WHERE sudo
)"""

PARSE_AUTH_FAILURES_SQL = _AUTH + "\nSELECT * FROM failures"
PARSE_AUTH_SUCCESSES_SQL = _AUTH + "\nSELECT * FROM successes"
PARSE_SUDO_COMMANDS_SQL = _AUTH + "\nSELECT * FROM sudos"

AUTH_LINES_BRUTE_FORCE_SQL = _AUTH + r"""
SELECT 'BRUTE_FORCE' AS alert_type, source_ip, window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS failures,
       coalesce(list_sort(list("user") FILTER (WHERE "user" IS NOT NULL)), []::VARCHAR[]) AS users_attempted
FROM (SELECT *, make_timestamp((epoch_us(event_time) // 300000000) * 300000000) AS window_start
      FROM failures)
GROUP BY source_ip, window_start HAVING count(*) >= 5"""

AUTH_LINES_PRIVILEGE_ESCALATION_SQL = _AUTH + r"""
SELECT 'PRIV_ESCALATION' AS alert_type, l.agent_ip, l."user", l.source_ip, s.command,
       l.event_time AS login_time, s.event_time AS sudo_time
FROM successes l JOIN sudos s
  ON l.agent_ip = s.agent_ip AND l."user" = s."user"
 AND s.event_time > l.event_time AND s.event_time < l.event_time + INTERVAL 2 MINUTE"""

PARSE_PROCESSES_SQL = "WITH " + HOST_TOKENS + r"""
SELECT agent_ip, collected_at AS event_time, tok[1] AS "user", TRY_CAST(tok[2] AS INTEGER) AS pid,
       TRY_CAST(tok[3] AS FLOAT) AS cpu_p, TRY_CAST(tok[4] AS FLOAT) AS mem_p,
       array_to_string(tok[11:], ' ') AS command
FROM lines WHERE source = 'ps' AND len(tok) >= 2 AND tok[2] <> 'PID'"""

PROCESS_LINES_HIGH_CPU_SQL = "WITH procs AS (" + PARSE_PROCESSES_SQL + r""")
SELECT 'HIGH_CPU' AS alert_type, agent_ip, command, cpu_p, event_time FROM procs WHERE cpu_p > 50"""

ORDER_PROCESSES_SQL = "WITH procs AS (" + PARSE_PROCESSES_SQL + r""")
SELECT agent_ip, event_time,
       CAST(row_number() OVER (PARTITION BY agent_ip, event_time
                               ORDER BY cpu_p DESC NULLS LAST, pid ASC NULLS LAST) AS INTEGER) AS rank,
       "user", pid, cpu_p, command
FROM procs"""

_SS = "WITH " + HOST_TOKENS + r""", ss AS (
  SELECT agent_ip, collected_at AS event_time, line, tok[1] AS protocol, tok[5] AS local_address,
         tok[6] AS remote_address,
         CASE WHEN strpos(line, 'users:((') > 0
              THEN split_part(substr(line, strpos(line, 'users:((') + 8), '"', 2) ELSE '' END AS process
  FROM lines WHERE source = 'ss'
)"""

PARSE_CONNECTIONS_SQL = _SS + r"""
SELECT agent_ip, event_time, protocol, local_address, remote_address, process,
       'established' AS state
FROM ss WHERE contains(line, 'ESTAB')"""

PARSE_LISTENING_PORTS_SQL = _SS + r"""
SELECT agent_ip, event_time, protocol, local_address, process FROM ss WHERE contains(line, 'LISTEN')"""

CONNECTION_LINES_SUSPICIOUS_PORTS_SQL = _SS + r"""
SELECT 'SUSPICIOUS_PORT' AS alert_type, agent_ip, remote_address,
       regexp_extract(remote_address, ':([^:]*)$', 1) AS suspicious_port, event_time
FROM ss
WHERE contains(line, 'ESTAB') AND remote_address IS NOT NULL AND strpos(remote_address, ':') > 0
  AND regexp_extract(remote_address, ':([^:]*)$', 1)
      IN ('22', '23', '3389', '5900', '445', '1433', '3306', '5432')"""

PARSE_DISK_USAGE_SQL = "WITH " + HOST_TOKENS + r"""
SELECT agent_ip, collected_at AS event_time, tok[1] AS filesystem, tok[2] AS size, tok[3] AS used,
       tok[4] AS available, TRY_CAST(replace(tok[5], '%', '') AS INTEGER) AS use_percent,
       tok[6] AS mount
FROM lines WHERE source = 'df' AND starts_with(line, '/dev')"""

PARSE_MEMORY_SQL = "WITH " + HOST_TOKENS + r""", mem AS (
  SELECT agent_ip, collected_at AS event_time,
         TRY_CAST(NULLIF(regexp_extract(line, '(?m)^MemTotal:\s*([0-9]+)', 1), '') AS BIGINT) AS mem_total_kb,
         TRY_CAST(NULLIF(regexp_extract(line, '(?m)^MemFree:\s*([0-9]+)', 1), '') AS BIGINT) AS mem_free_kb,
         TRY_CAST(NULLIF(regexp_extract(line, '(?m)^MemAvailable:\s*([0-9]+)', 1), '') AS BIGINT) AS mem_available_kb
  FROM lines WHERE source = 'meminfo'
)
SELECT *, mem_total_kb - mem_available_kb AS mem_used_kb,
       CASE WHEN mem_total_kb <> 0 THEN CAST(
         sign((mem_total_kb - mem_available_kb) * 100) * sign(mem_total_kb)
         * (abs((mem_total_kb - mem_available_kb) * 100) // abs(mem_total_kb)) AS INTEGER) END AS mem_used_percent
FROM mem"""

PARSE_SYSLOG_SQL = "WITH " + HOST_TOKENS + r""", sl AS (
  SELECT agent_ip, collected_at,
         regexp_extract(line, '(?s)^([^ ]+ {1,2}[^ ]+ [^ ]+) ([^ ]+) (.*)$', 1) AS time_text,
         regexp_extract(line, '(?s)^([^ ]+ {1,2}[^ ]+ [^ ]+) ([^ ]+) (.*)$', 2) AS host,
         regexp_extract(line, '(?s)^([^ ]+ {1,2}[^ ]+ [^ ]+) ([^ ]+) (.*)$', 3) AS message
  FROM lines
  WHERE source IN ('syslog', 'auth')
    AND regexp_matches(line, '(?s)^([^ ]+ {1,2}[^ ]+ [^ ]+) ([^ ]+) (.*)$')
)
SELECT *, try_strptime(
         CAST(year(collected_at) - CASE WHEN split_part(time_text, ' ', 1) = 'Dec'
                                         AND month(collected_at) = 1 THEN 1 ELSE 0 END AS VARCHAR)
         || ' ' || regexp_replace(time_text, ' +', ' ', 'g'), '%Y %b %d %H:%M:%S') AS log_time
FROM sl"""

OVERSIZED_LINES_SQL = "WITH " + HOST_TOKENS + r"""
SELECT agent_ip, collected_at, source, file, CAST(strlen(line) AS BIGINT) AS bytes
FROM lines WHERE strlen(line) > 524288"""

ENRICH_HOST_SQL = "WITH " + HOST_TOKENS + r"""
SELECT CASE WHEN file IS NULL
            THEN json_object('source', source, 'line', line, 'agent_ip', agent_ip, 'hostname', hostname)
            ELSE json_object('source', source, 'line', line, 'agent_ip', agent_ip, 'hostname', hostname,
                             'file', file) END AS record,
       collected_at AS at_time
FROM lines"""

PARSE_AGENT_JSON_SQL = "WITH " + HOST_TOKENS + r""", agent AS (
  SELECT collected_at, file, line, regexp_extract(line, '(?s)^(\{.*\})', 1) AS x
  FROM lines WHERE source = 'agent_json'
), parsed AS (
  SELECT *, coalesce(json_type(CASE WHEN json_valid(x) THEN x END) = 'OBJECT', false) AS ok FROM agent
), kv AS (
  SELECT *, list_reverse(json_keys(CASE WHEN ok THEN x END)) AS k,
            list_reverse(json_extract(CASE WHEN ok THEN x END, '$.*')) AS v
  FROM parsed
), fields AS (
  SELECT collected_at, file, line, ok,
    json_extract_string(v[list_position(k, 'type')], '$') AS type,
    json_extract_string(v[list_position(k, 'agent_ip')], '$') AS agent_ip,
    json_extract_string(v[list_position(k, 'timestamp')], '$') AS "timestamp",
    json_extract_string(v[list_position(k, 'user')], '$') AS "user",
    json_extract_string(v[list_position(k, 'source_ip')], '$') AS source_ip,
    json_extract_string(v[list_position(k, 'command')], '$') AS command,
    json_extract_string(v[list_position(k, 'hostname')], '$') AS hostname,
    CASE WHEN json_type(v[list_position(k, 'pid')]) IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(v[list_position(k, 'pid')], '$') AS INTEGER) END AS pid,
    CASE WHEN json_type(v[list_position(k, 'port')]) IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(v[list_position(k, 'port')], '$') AS INTEGER) END AS port,
    CASE WHEN json_type(v[list_position(k, 'cpu_p')]) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(v[list_position(k, 'cpu_p')], '$') AS FLOAT) END AS cpu_p
  FROM kv
)
SELECT collected_at, file, type, agent_ip, "timestamp", "user", source_ip, command, hostname,
       pid, port, cpu_p,
       CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
            THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%SZ') END AS record_time,
       CASE WHEN NOT ok THEN line END AS log
FROM fields"""

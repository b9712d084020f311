"""Dashboard tables, sketches and investigation search over the raw topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.operators import dashboards as ops
from logwarden.operators.fulltext import ranked_search, start_indexing
from logwarden.operators.records import archive_documents, decode_events, parse_cpu_metrics
from logwarden.operators.search import search_archive, search_topic
from logwarden.plans.common import ARCHIVED_AT, log_records
from logwarden.plans.detections import _RULES_CTE, topic_alerts
from logwarden.plans.records import PARSE_CPU_METRICS_SQL
from logwarden.plans.sqltext import RECORD_FIELDS
from logwarden.schemas import ARCHIVE
from logwarden.session import new_run_dir, stage
from logwarden.sources.sinks import write_archive
from logwarden.sources.tiled_archive import read_tiles, write_tiles
from logwarden.streaming.runner import await_all


def events_per_type_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events per minute and type, with process CPU mean and peak."""
    ev = decode_events(log_records(spark, data_dir), fields=["cpu_p"])
    return ops.events_per_type_minute(ev)


def host_cpu_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host CPU samples per agent and minute."""
    return ops.host_cpu_per_minute(parse_cpu_metrics(log_records(spark, data_dir), cores=False))


def alerts_per_rule_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per rule and hour."""
    return ops.alerts_per_rule_hour(topic_alerts(spark, data_dir))


def auth_failures_per_source_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed logins per source address and hour, with hosts targeted."""
    ev = decode_events(log_records(spark, data_dir), types=["auth_failure"],
                       fields=["agent_ip", "source_ip"])
    return ops.auth_failures_per_source_hour(ev)


def disk_usage_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reported use of each disk on each agent."""
    extra = {"filesystem": T.StringType(), "size": T.StringType(), "used": T.StringType(),
             "available": T.StringType(), "use_percent": T.IntegerType(), "mount": T.StringType()}
    ev = decode_events(log_records(spark, data_dir), types=["disk_usage"], fields=["agent_ip"],
                       extra=extra)
    return ops.disk_usage_latest(ev)


def memory_usage_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory use per agent and hour."""
    ev = decode_events(log_records(spark, data_dir), types=["memory_detail"], fields=["agent_ip"],
                       extra={"mem_used_percent": T.IntegerType()})
    return ops.memory_usage_hourly(ev)


def distinct_sources_per_agent_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct failed-login sources per agent and day."""
    ev = decode_events(log_records(spark, data_dir), types=["auth_failure"],
                       fields=["agent_ip", "source_ip"])
    return ops.distinct_sources_per_agent_day(ev)


def cpu_percentiles_per_agent_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of process CPU per agent."""
    ev = decode_events(log_records(spark, data_dir), types=["process"], fields=["agent_ip", "cpu_p"])
    return ops.cpu_percentiles_per_agent(ev)


def cpu_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process CPU samples far above their host and command's baseline."""
    ev = decode_events(log_records(spark, data_dir), types=["process"],
                       fields=["agent_ip", "command", "cpu_p"])
    return ops.cpu_baseline_anomalies(stage(ev, "process-events"))


def new_listening_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening sockets opened after each agent's first day of reports."""
    extra = {"process": T.StringType()}
    ev = decode_events(log_records(spark, data_dir), types=["listening_port"],
                       fields=["agent_ip", "local_address"], extra=extra)
    return ops.new_listening_ports(ev)


#: The saved investigation: failed logins from a known attacking address on
#: the busiest agent during two days of the recorded week.
SEARCH_TERMS = ("auth_failure", "203.0.113.66")
SEARCH_FIELDS = {"agent_ip": "10.250.0.1"}
SEARCH_SINCE = "2026-03-03T00:00:00Z"
SEARCH_UNTIL = "2026-03-05T00:00:00Z"


def log_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved investigation search over the archive documents."""
    def ts(text):
        return F.to_timestamp(F.lit(text), "yyyy-MM-dd'T'HH:mm:ssX")
    return search_topic(log_records(spark, data_dir), SEARCH_TERMS, SEARCH_FIELDS,
                        ts(SEARCH_SINCE), ts(SEARCH_UNTIL), 100)


def archive_search_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login failures found in the stored archive, documents without a time of their own included."""
    def ts(text):
        return F.to_timestamp(F.lit(text), "yyyy-MM-dd'T'HH:mm:ssX")
    path = f"{new_run_dir(spark, 'archive-by-day')}/documents"
    write_archive(archive_documents(log_records(spark, data_dir), now=ts(ARCHIVED_AT)), path)
    return search_archive(spark.read.schema(ARCHIVE).parquet(path), ["Auth_Failure"],
                          ts("2026-03-08T12:00:00Z"), ts("2026-03-10T12:00:00Z"))


#: Saved full-text searches: an attacking address, tampering with accounts, and new database users.
RANKED_SEARCHES = ["203.0.113.66 198.51.100.7 root sshd", "etc shadow sudoers.d", "postgres useradd chmod 192.0.2.44"]


def ranked_archive_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 best documents of the archive for each saved search, found through a word index.

    The archive's files are indexed a few at a time, as they would be while it
    grows.
    """
    root = new_run_dir(spark, "ranked-search")
    clock = F.lit(ARCHIVED_AT).cast("timestamp")
    write_archive(archive_documents(log_records(spark, data_dir), now=clock), f"{root}/documents")
    added = spark.readStream.schema(ARCHIVE).option("maxFilesPerTrigger", 64).parquet(f"{root}/documents")
    await_all([start_indexing(added, f"{root}/index", f"{root}/progress", available_now=True)])
    return ranked_search(spark.read.schema(ARCHIVE).parquet(f"{root}/documents"), f"{root}/index", RANKED_SEARCHES)


def host_or_hour_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One host's whole history and one hour of the whole fleet, from an archive laid out for both."""
    path, clock = f"{new_run_dir(spark, 'tiled-archive')}/archive", F.lit(ARCHIVED_AT).cast("timestamp")
    write_tiles(archive_documents(log_records(spark, data_dir), now=clock), path)
    since, until = (F.lit(f"2026-03-04T{hour}:00:00Z").cast("timestamp") for hour in (10, 11))
    found = {"host": read_tiles(spark, path, host="10.250.0.2"), "hour": read_tiles(spark, path, since=since, until=until)}
    host, hour = (rows.select(F.lit(name).alias("search"), "partition", "offset", "at_time", "doc")
                  for name, rows in found.items())
    return host.unionByName(hour)


# Reference SQL (DuckDB) for the exact dashboard tables.

def _bucket(col: str, seconds: int) -> str:
    return f"make_timestamp((epoch_us({col}) // {seconds * 1000000}) * {seconds * 1000000})"


EVENTS_PER_TYPE_MINUTE_SQL = "WITH " + RECORD_FIELDS + f"""
SELECT {_bucket('event_time', 60)} AS bucket_start, type, count(*) AS events,
       avg(CAST(cpu_p AS DOUBLE)) AS mean_cpu_p, max(cpu_p) AS max_cpu_p
FROM records WHERE type IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL"""

HOST_CPU_PER_MINUTE_SQL = "WITH cpu AS (" + PARSE_CPU_METRICS_SQL + f""")
SELECT agent_ip, {_bucket('at_time', 60)} AS bucket_start, count(*) AS samples,
       avg(cpu_p) AS mean_cpu_p, max(cpu_p) AS max_cpu_p
FROM cpu WHERE at_time IS NOT NULL GROUP BY ALL"""

ALERTS_PER_RULE_HOUR_SQL = _RULES_CTE + f""", timed AS (
  SELECT alert_type, CASE alert_type WHEN 'BRUTE_FORCE' THEN window_start
                                     WHEN 'PRIV_ESCALATION' THEN sudo_time
                                     ELSE event_time END AS t
  FROM all_alerts
)
SELECT alert_type, {_bucket('t', 3600)} AS bucket_start, count(*) AS alerts
FROM timed WHERE t IS NOT NULL GROUP BY ALL"""

AUTH_FAILURES_PER_SOURCE_HOUR_SQL = "WITH " + RECORD_FIELDS + f"""
SELECT source_ip, {_bucket('event_time', 3600)} AS bucket_start, count(*) AS failures,
       count(DISTINCT agent_ip) AS agents
FROM records WHERE type = 'auth_failure' AND event_time IS NOT NULL GROUP BY ALL"""

DISK_USAGE_LATEST_SQL = "WITH " + RECORD_FIELDS + r"""
SELECT agent_ip, mount, event_time, filesystem, size, used, available, use_percent
FROM (SELECT *, row_number() OVER (PARTITION BY agent_ip, mount
                                   ORDER BY event_time DESC, part DESC, off DESC) AS rn
      FROM records
      WHERE type = 'disk_usage' AND agent_ip IS NOT NULL AND mount IS NOT NULL
        AND event_time IS NOT NULL)
WHERE rn = 1"""

MEMORY_USAGE_HOURLY_SQL = "WITH " + RECORD_FIELDS + f"""
SELECT agent_ip, {_bucket('event_time', 3600)} AS bucket_start, count(*) AS samples,
       avg(mem_used_percent) AS mean_used_percent, max(mem_used_percent) AS max_used_percent
FROM records WHERE type = 'memory_detail' AND event_time IS NOT NULL GROUP BY ALL"""

LOG_SEARCH_SQL = "WITH " + RECORD_FIELDS + r""", docs AS (
  SELECT o.part, o.off, t.s AS doc,
         json_extract_string(p.v[list_position(p.k, 'agent_ip')], '$') AS agent_ip,
         p.v[list_position(p.k, '@timestamp')] AS at_j
  FROM objects o JOIN raw_text t USING (part, off) JOIN pairs p USING (part, off)
), timed AS (
  SELECT *, CASE
      WHEN json_type(at_j) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN make_timestamp(TRY_CAST(
        CAST(TRY_CAST(json_extract_string(at_j, '$') AS DECIMAL(18, 6)) AS DECIMAL(38, 6)) * 1000000 AS BIGINT))
      WHEN json_type(at_j) = 'VARCHAR' THEN TRY_CAST(json_extract_string(at_j, '$') AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS at_time
  FROM docs
)
SELECT part AS "partition", off AS "offset", at_time, doc
FROM timed
WHERE contains(lower(doc), 'auth_failure') AND contains(lower(doc), '203.0.113.66')
  AND agent_ip = '10.250.0.1'
  AND at_time >= TIMESTAMP '2026-03-03 00:00:00' AND at_time < TIMESTAMP '2026-03-05 00:00:00'
ORDER BY at_time DESC, part, off
LIMIT 100"""

NEW_LISTENING_PORTS_SQL = "WITH " + RECORD_FIELDS + r""", ports AS (
  SELECT agent_ip, local_address,
         coalesce(json_extract_string(p.v[list_position(p.k, 'process')], '$'), '') AS process,
         event_time
  FROM records r JOIN pairs p USING (part, off)
  WHERE type = 'listening_port' AND agent_ip IS NOT NULL AND local_address IS NOT NULL
    AND event_time IS NOT NULL
), sockets AS (
  SELECT agent_ip, local_address, process, min(event_time) AS first_seen, count(*) AS reports
  FROM ports GROUP BY ALL
), agents AS (
  SELECT agent_ip, min(event_time) AS agent_first FROM ports GROUP BY agent_ip
)
SELECT s.agent_ip, s.local_address, s.process, s.first_seen, s.reports
FROM sockets s JOIN agents a USING (agent_ip)
WHERE s.first_seen >= a.agent_first + INTERVAL 1 DAY"""

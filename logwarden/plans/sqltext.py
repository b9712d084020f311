"""SQL building blocks stating, for DuckDB, how raw tables read.

The jobs' reference SQL (``*_SQL`` constants beside each job) starts from
these common table expressions.  They restate the decoding rules
independently of the Spark code: a record is a value holding one JSON object
(text after it ignored), the last of repeated keys wins, string fields keep a
non-string value's JSON text, and numeric fields need a JSON number.
"""

#: Messages of ``log_records`` that hold a JSON object, with the last value
#: of each top-level key (``k`` and ``v`` are the keys and values reversed,
#: so ``list_position`` finds the last occurrence).
RECORD_PAIRS = r"""
raw_text AS (
  SELECT "partition" AS part, "offset" AS off, try(decode(value)) AS s FROM log_records
), objects AS (
  SELECT part, off, x AS j FROM (
    SELECT part, off, regexp_extract(s, '(?s)^(\{.*\})', 1) AS x FROM raw_text)
  WHERE coalesce(json_type(CASE WHEN json_valid(x) THEN x END) = 'OBJECT', false)
), pairs AS (
  SELECT part, off, j, list_reverse(json_keys(j)) AS k,
         list_reverse(json_extract(j, '$.*')) AS v
  FROM objects
)"""

#: Typed fields of every record, with the event time rule: the collectors'
#: ``yyyy-MM-ddTHH:mm:ssZ`` text, else (when absent or null) ``@timestamp``
#: as epoch seconds.
RECORD_FIELDS = RECORD_PAIRS + r""", fields AS (
  SELECT part, off,
    json_extract_string(v[list_position(k, 'type')], '$') AS type,
    json_extract_string(v[list_position(k, 'agent_ip')], '$') AS agent_ip,
    json_extract_string(v[list_position(k, 'timestamp')], '$') AS ts_text,
    json_extract_string(v[list_position(k, 'user')], '$') AS "user",
    json_extract_string(v[list_position(k, 'source_ip')], '$') AS source_ip,
    json_extract_string(v[list_position(k, 'command')], '$') AS command,
    json_extract_string(v[list_position(k, 'remote_address')], '$') AS remote_address,
    json_extract_string(v[list_position(k, 'local_address')], '$') AS local_address,
    json_extract_string(v[list_position(k, 'mount')], '$') AS mount,
    json_extract_string(v[list_position(k, 'filesystem')], '$') AS filesystem,
    json_extract_string(v[list_position(k, 'size')], '$') AS size,
    json_extract_string(v[list_position(k, 'used')], '$') AS used,
    json_extract_string(v[list_position(k, 'available')], '$') AS available,
    CASE WHEN json_type(v[list_position(k, 'cpu_p')]) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(v[list_position(k, 'cpu_p')], '$') AS FLOAT) END AS cpu_p,
    CASE WHEN json_type(v[list_position(k, 'mem_p')]) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(v[list_position(k, 'mem_p')], '$') AS FLOAT) END AS mem_p,
    CASE WHEN json_type(v[list_position(k, 'use_percent')]) IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(v[list_position(k, 'use_percent')], '$') AS INTEGER) END AS use_percent,
    CASE WHEN json_type(v[list_position(k, 'mem_used_percent')]) IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(v[list_position(k, 'mem_used_percent')], '$') AS INTEGER) END AS mem_used_percent,
    json_extract_string(v[list_position(k, '@timestamp')], '$') AS at_text
  FROM pairs
), records AS (
  SELECT *,
    CASE WHEN ts_text IS NULL
           THEN make_timestamp(TRY_CAST(CAST(TRY_CAST(at_text AS DECIMAL(18, 6)) AS DECIMAL(38, 6)) * 1000000 AS BIGINT))
         WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
           THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ')
    END AS event_time
  FROM fields
)"""

#: ``host_lines`` with UTC times and whitespace tokens.
HOST_TOKENS = r"""
lines AS (
  SELECT agent_ip, hostname, collected_at AT TIME ZONE 'UTC' AS collected_at, source, file, line,
         regexp_extract_all(line, '[^ \t\n\r\f\v]+') AS tok
  FROM host_lines
)"""

"""Schemas of the inputs and outputs the operators exchange."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, FL, D = T.StringType(), T.IntegerType(), T.LongType(), T.FloatType(), T.DoubleType()
TS = T.TimestampType()

#: Epoch seconds with microseconds; wide enough for any real clock.
EPOCH = T.DecimalType(18, 6)

#: A message of the raw record topic, as a stream reader receives it.
RAW_TOPIC = T.StructType([
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", S),
    T.StructField("partition", I),
    T.StructField("offset", L),
    T.StructField("timestamp", TS),
])

#: The ten fields the detection rules read from a typed collector record,
#: plus the transport's ``@timestamp``.
EVENT_FIELDS = {
    "type": S, "agent_ip": S, "timestamp": S, "user": S, "source_ip": S,
    "command": S, "remote_address": S, "local_address": S,
    "cpu_p": FL, "mem_p": FL, "@timestamp": EPOCH,
}

#: Columns of a decoded event row.
EVENT_COLUMNS = ["partition", "offset", "type", "agent_ip", "timestamp", "user",
                 "source_ip", "command", "remote_address", "local_address",
                 "cpu_p", "mem_p", "event_time"]

#: Text lines read on the agents.
HOST_LINES = T.StructType([
    T.StructField("agent_ip", S), T.StructField("hostname", S),
    T.StructField("collected_at", TS), T.StructField("source", S),
    T.StructField("file", S), T.StructField("line", S),
])

#: Calls received by the agent registry.
AGENT_REQUESTS = T.StructType([
    T.StructField("request_id", L), T.StructField("received_at", TS),
    T.StructField("path", S), T.StructField("client_ip", S), T.StructField("body", S),
])

#: The registry in its stored text form.
AGENT_REGISTRY_TEXT = T.StructType([
    T.StructField("id", L), T.StructField("agent_ip", S), T.StructField("hostname", S),
    T.StructField("os", S), T.StructField("version", S), T.StructField("arch", S),
    T.StructField("registeredAt", S), T.StructField("lastHeartbeat", S),
])

#: A watch list of networks in CIDR notation.
NETWORK_RANGES = T.StructType([
    T.StructField("range_id", L), T.StructField("cidr", S), T.StructField("kind", S),
])

#: The registry as typed rows.
REGISTRY_COLUMNS = ["agent_ip", "hostname", "os", "version", "arch",
                    "registered_at", "last_heartbeat"]

#: Alert columns of each rule, in the order each rule publishes them.
ALERT_COLUMNS = {
    "BRUTE_FORCE": ["alert_type", "source_ip", "window_start", "window_end",
                    "failures", "users_attempted"],
    "PRIV_ESCALATION": ["alert_type", "agent_ip", "user", "source_ip", "command",
                        "login_time", "sudo_time"],
    "SUSPICIOUS_PORT": ["alert_type", "agent_ip", "remote_address",
                        "suspicious_port", "event_time"],
    "HIGH_CPU": ["alert_type", "agent_ip", "command", "cpu_p", "event_time"],
}

#: The shared, nullable columns of the union of all alerts.
ALL_ALERTS = T.StructType([
    T.StructField("alert_type", S), T.StructField("source_ip", S),
    T.StructField("window_start", TS), T.StructField("window_end", TS),
    T.StructField("failures", L), T.StructField("users_attempted", T.ArrayType(S)),
    T.StructField("agent_ip", S), T.StructField("user", S), T.StructField("command", S),
    T.StructField("login_time", TS), T.StructField("sudo_time", TS),
    T.StructField("remote_address", S), T.StructField("suspicious_port", S),
    T.StructField("cpu_p", FL), T.StructField("event_time", TS),
])

#: A stored archive document.
ARCHIVE = T.StructType([
    T.StructField("partition", I),
    T.StructField("offset", L),
    T.StructField("doc", S),
    T.StructField("at_time", TS),
    T.StructField("day", T.DateType()),
])

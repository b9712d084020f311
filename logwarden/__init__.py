"""logwarden: security-log and host-telemetry analytics on Apache Spark.

The library turns raw collector output (a JSON record topic, host text such
as auth logs, ``ps``, ``ss``, ``df`` and meminfo, and agent registry calls)
into typed events, threat alerts, a searchable archive and fleet dashboards.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
native expressions, so the same rule runs on a historical table and on a
Structured Streaming source.  Query-level jobs that read whole tables live in
:mod:`logwarden.plans`; long-running streaming jobs live in
:mod:`logwarden.streaming`.
"""

__version__ = "0.1.0"

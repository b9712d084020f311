"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwarden.schemas import (
    AGENT_REGISTRY_TEXT, AGENT_REQUESTS, HOST_LINES, NETWORK_RANGES, RAW_TOPIC,
)
from logwarden.sources.tables import read_table

#: The archiving clock: the time of stored documents that carry none.
ARCHIVED_AT = "2026-03-10T00:00:00Z"


def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw record topic as a table."""
    return read_table(spark, data_dir, "log_records", RAW_TOPIC)


def watch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw record topic of the hosts under close watch."""
    return read_table(spark, data_dir, "watch_records", RAW_TOPIC)


def case_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw record topic of the hosts under investigation."""
    return read_table(spark, data_dir, "case_records", RAW_TOPIC)


def network_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watch list of networks."""
    return read_table(spark, data_dir, "network_ranges", NETWORK_RANGES)


def host_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines read on the agents."""
    return read_table(spark, data_dir, "host_lines", HOST_LINES)


def agent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls received by the agent registry."""
    return read_table(spark, data_dir, "agent_requests", AGENT_REQUESTS)


def agent_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored registry snapshot (text form)."""
    return read_table(spark, data_dir, "agent_registry", AGENT_REGISTRY_TEXT)

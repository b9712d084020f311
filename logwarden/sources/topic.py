"""The raw record topic, from Kafka or from files of the same shape.

Both readers return the columns a Kafka source gives:
``value, topic, partition, offset, timestamp``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwarden.schemas import RAW_TOPIC

#: The topic the collectors publish to.
RAW_TOPIC_NAME = "logs.raw"


def read_topic(spark: SparkSession, servers: str, topic: str = RAW_TOPIC_NAME,
               starting: str = "latest", stream: bool = True,
               max_offsets_per_trigger: int | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Spark Kafka connector).

    Detection starts at ``latest``; archiving replays from ``earliest``.
    ``max_offsets_per_trigger`` bounds a micro-batch so a backlog is drained
    in steps of predictable size.  Offsets that have expired raise an error;
    ``options={"failOnDataLoss": "false"}`` accepts the gap.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers) \
                   .option("subscribe", topic).option("startingOffsets", starting)
    if max_offsets_per_trigger and stream:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select("value", "topic", "partition", "offset", "timestamp")


def read_topic_files(spark: SparkSession, path: str, stream: bool = False,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic-shaped Parquet files (a dump or a file sink of the topic)."""
    if not stream:
        return spark.read.schema(RAW_TOPIC).parquet(path)
    reader = spark.readStream.schema(RAW_TOPIC)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)

"""An archive laid out in tiles of hosts and times, with a list of what each file covers.

An archive ordered by time has a host's history in every file; one ordered by host
has each hour in every file.  Here time is cut into slices of about equal numbers of
documents, and each slice is ordered by host.  With as many slices as files in a
slice, either search opens about the square root of all files.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.functions import json_record

#: Text in one file, about, and the number of files that small archives are cut into.
FILE_BYTES, LEAST_FILES = 256 << 20, 64
TILES = "partition int, offset long, at_time timestamp, doc string, agent_ip string"
COVERAGE = "file string, documents long, first_host string, last_host string, first_time timestamp, last_time timestamp"


def write_tiles(archive: DataFrame, path: str) -> None:
    """Store archive documents anew in tiles, and then list what each file covers.

    No document is changed, lost or repeated.  Documents without a host lie
    together.  A host with very many documents fills files of its own.
    """
    spark = archive.sparkSession
    host = json_record(F.col("doc"), {"agent_ip": T.StringType()}).getField("agent_ip")
    documents = archive.select("partition", "offset", "at_time", "doc", host.alias("agent_ip"))
    size = archive.agg(F.sum(F.octet_length("doc"))).first()[0] or 0
    slices = math.ceil(math.sqrt(max(LEAST_FILES, size / FILE_BYTES)))
    edges = archive.agg(F.percentile_approx(F.unix_micros("at_time"), [i / slices for i in range(1, slices)])).first()[0] or []
    part_of_time = sum((F.when(F.unix_micros("at_time") > edge, 1).otherwise(0) for edge in sorted(set(edges))), F.lit(0))
    documents.withColumn("slice", part_of_time).repartitionByRange(slices * slices, "slice", "agent_ip", "at_time") \
        .sortWithinPartitions("agent_ip", "at_time").drop("slice").write.parquet(f"{path}/tiles")
    spark.read.schema(TILES).parquet(f"{path}/tiles").groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("documents"), F.min("agent_ip").alias("first_host"), F.max("agent_ip").alias("last_host"),
        F.min("at_time").alias("first_time"), F.max("at_time").alias("last_time")) \
        .coalesce(1).write.parquet(f"{path}/coverage")


def coverage(spark: SparkSession, path: str) -> DataFrame:
    """What each file holds: its number of documents, and its first and last host and time."""
    return spark.read.schema(COVERAGE).parquet(f"{path}/coverage")


def read_tiles(spark: SparkSession, path: str, host: str | None = None, since: Column | None = None,
               until: Column | None = None) -> DataFrame:
    """Documents of one host, of a time range (``since <= at_time < until``), or both.

    Only files that can hold such documents are opened.
    """
    files, wanted = coverage(spark, path), F.lit(True)
    if host is not None:
        files = files.where((F.col("first_host") <= host) & (F.col("last_host") >= host))
        wanted &= F.col("agent_ip") == host
    if since is not None:
        files, wanted = files.where(F.col("last_time") >= since), wanted & (F.col("at_time") >= since)
    if until is not None:
        files, wanted = files.where(F.col("first_time") < until), wanted & (F.col("at_time") < until)
    names = [r["file"] for r in files.select("file").collect()]
    if not names:
        return spark.createDataFrame([], TILES)
    return spark.read.schema(TILES).parquet(*names).where(wanted)

"""Log files read as lines, the way the agents' file reader tails them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators.hostlines import line_bytes


def read_log_files(spark: SparkSession, glob: str, tag: str,
                   max_line_bytes: int | None = None,
                   stream: bool = False) -> DataFrame:
    """Lines of the files matching ``glob``, tagged with ``source`` and ``file``.

    With ``max_line_bytes``, longer lines are skipped as the agents' reader
    skips them.  Spark does not tail a growing file: on a stream, each
    rotated (immutable) file is read once when it appears.
    """
    reader = spark.readStream if stream else spark.read
    df = reader.format("text").load(glob)
    df = df.select(F.lit(tag).alias("source"), F.col("_metadata.file_path").alias("file"),
                   F.col("value").alias("line"))
    if max_line_bytes is not None:
        df = df.where(line_bytes(F.col("line")) <= max_line_bytes)
    return df

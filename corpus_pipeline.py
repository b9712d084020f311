"""From raw documents to packed training sequences, one operator after another.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; its result
is written as Parquet and read again as the next stage's ``docs``.  All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm import mixing, packing, private_data, quality, simhash_dedup
from logwarden.llm.queries import trusted_documents
from logwarden.session import stage
from logwarden.sources.tables import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date after the text has changed."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents unlike the trusted ones."""
    return quality.select_documents(docs, trusted_documents(spark, sf_dir)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash_dedup.keep_one_of_each_group(docs, shingle=3, max_bits=2)


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; no document is dropped."""
    return _with_length(private_data.redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by their sources' weights; a row for each time one is taken."""
    return _with_length(mixing.mixed(docs, weights=[1, 2, 3], most=3))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack everything into sequences of 4,096 tokens."""
    return packing.pack(docs, max_tokens=4096, end_id=1)


STAGES = [
    ("quality", select_quality),
    ("near-duplicates", drop_near_duplicates),
    ("private data", redact_private_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

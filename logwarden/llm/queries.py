"""The corpus operators applied to whole tables: each job takes a session and a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm import (
    collocations, lattice_dedup, metric_search, mixing, packing, passage_dedup, private_data, quality, sharded_lloyd,
    sharding, simhash_dedup, token_counts, toxicity,
)
from logwarden.sources.tables import read_table


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), max_tokens=4096, end_id=1)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents: three-word shingles, at most two differing bits."""
    found = simhash_dedup.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: cosine of 0.95 or more."""
    return lattice_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"), least=0.95)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products for each embedding whose id is divisible by 50, over all rows."""
    rows = read_table(spark, data_dir, "embeddings")
    return metric_search.top_inner_products(rows, rows.where(F.col("vec_id") % 50 == 0), k=5, scale=256)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 takes of every document."""
    return mixing.words_taken(read_table(spark, data_dir, "documents"), weights=[1, 2, 3], most=3)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    found = sharding.shard_by_bytes(read_table(spark, data_dir, "documents"), shards=16)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 20 or more words that occur earlier in the corpus."""
    found = passage_dedup.without_repeated_passages(read_table(spark, data_dir, "documents"), window=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and digests of the spans."""
    rows = private_data.find_private_data(read_table(spark, data_dir, "documents"))
    by_pattern = F.filter("spans", lambda s: s["by_pattern"])

    def digest(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return rows.select("doc_id", *map(number, private_data.KINDS), F.sha2(digest(by_pattern), 256).alias("base_sha256"),
                       digest(F.col("spans")).alias("spans"))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents labelled as good and not toxic."""
    return read_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that quality resampling keeps, with their log importance."""
    kept = quality.select_documents(read_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))
    return kept.select("doc_id", "log_importance")


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in eight clusters, with each cluster's inertia and a digest of its centroid."""
    found, centroids = sharded_lloyd.cluster(read_table(spark, data_dir, "embeddings"), k=8, rounds=10, dims=64)
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digests = centroids.select("cluster", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    # One row per cluster.
    about = inertia.crossJoin(inertia.agg(F.sum("cluster_inertia").alias("inertia"))).join(digests, "cluster")
    return found.join(F.broadcast(about), "cluster") \
        .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"), least=100, longest=5, top=2000)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a third of the labels is held out to check the scores."""
    docs, held_out = read_table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.toxicity(docs, model).withColumnRenamed("id", "doc_id") \
        .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                (F.col("score") >= 0.7).cast("int").alias("predicted"))

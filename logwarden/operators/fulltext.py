"""Ranked full-text search over the archive, by a stored word index.

The index holds one posting for each word of each document: how often the word
occurs there, and how many words the document has.  In each file postings lie
sorted by word, so a search reads only the pages that can hold its words, and then
only the documents it returns.  Newly archived documents are added as another
part; what is there already is never written again.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwarden.operators.records import last_of_runs, sorted_entries
from logwarden.session import path_exists
from logwarden.streaming.runner import with_trigger

#: Runs of letters, digits and underscores, also across single dots between them.
#: Possessive, as a shorter run is never wanted and going back takes time.
WORD = r"[\p{L}\p{Nd}_]++(?:\.[\p{L}\p{Nd}_]++)*+"
POSTINGS = "partition int, offset long, word string, times int, length int"
PARTS = "documents long, words long"
#: How fast further occurrences of a word in a document lose weight, and how much long documents do.
SATURATION, BY_LENGTH = 1.2, 0.75


def words_of(text: Column) -> Column:
    """The lower-cased words of a text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def document_words(archive: DataFrame) -> DataFrame:
    """``partition, offset, words``: the words in the top-level text values of each document.

    Of a repeated key the last value counts.  Numbers, lists and objects have no words.
    """
    entries = F.map_entries(F.from_json("doc", "map<string,variant>"))
    values = F.transform(entries, lambda e: F.struct(e["key"].alias("key"), F.when(
        F.schema_of_variant(e["value"]) == "STRING", e["value"].cast("string")).alias("value")))
    # A generator holds the sorted entries, which are read several times.
    found = archive.select("partition", "offset", F.inline(F.array(F.struct(sorted_entries(values).alias("entries")))))
    texts = F.transform(last_of_runs(F.col("entries")), lambda e: e["value"])
    return found.select("partition", "offset", F.coalesce(words_of(F.array_join(texts, "\n")), F.array()).alias("words"))


def add_to_index(archive: DataFrame, index: str, part: int) -> None:
    """Index some archived documents as part number ``part``; a part written before is replaced.

    Every task sorts and writes the postings of the documents that it reads, so
    no posting moves between machines, and the documents are read once.
    """
    totals = Observation()
    words = document_words(archive).select("partition", "offset", F.size("words").alias("length"), F.sort_array("words").alias("words")) \
        .observe(totals, F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("words"))
    # Where each different word begins among the sorted ones; the next beginning tells how often it occurs.
    starts = F.filter(F.sequence(F.lit(0), F.col("length") - 1), lambda i: ~F.get("words", i).eqNullSafe(F.get("words", i - 1)))
    counted = F.transform("starts", lambda at, i: F.struct(
        F.get("words", at).alias("word"), (F.coalesce(F.get("starts", i + 1), "length") - at).alias("times")))
    words.where("length > 0").withColumn("starts", starts).select("partition", "offset", "length", F.inline(counted)) \
        .select(*[c.split()[0] for c in POSTINGS.split(", ")]).sortWithinPartitions("word", "partition", "offset") \
        .write.mode("overwrite").parquet(f"{index}/postings/part={part}")
    # Written last: a part counts from when its totals are there.
    archive.sparkSession.range(1, numPartitions=1).select(*[F.lit(totals.get[c]).cast("long").alias(c) for c in ("documents", "words")]) \
        .write.mode("overwrite").parquet(f"{index}/totals/part={part}")


def start_indexing(archive: DataFrame, index: str, checkpoint: str, trigger: str | None = "1 minute",
                   available_now: bool = False) -> StreamingQuery:
    """Keep the word index up with a stream of the archive's files.

    Each micro-batch becomes a part of its own, written again from the start when
    it is retried, so no document is missed or counted twice.
    """
    writer = archive.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda batch, number: add_to_index(batch, index, number))
    return with_trigger(writer, trigger, available_now).start()


def best_matches(spark: SparkSession, index: str, text: str, limit: int = 100) -> DataFrame:
    """``rank, partition, offset, score`` of the documents that match a search best, by the index alone.

    A document matches when it has any of the search's words.  Rare words weigh
    more, repeated ones less and less, and long documents count for less (Okapi
    BM25).  Equal scores go by partition and offset.  An index without documents
    gives no rows.
    """
    words = spark.range(1).select(F.array_distinct(words_of(F.lit(text)))).first()[0]
    if not words or not path_exists(spark, f"{index}/totals"):
        return spark.createDataFrame([], "rank int, partition int, offset long, score double")
    postings = spark.read.schema(POSTINGS + ", part int").parquet(f"{index}/postings")
    totals = spark.read.schema(PARTS + ", part int").parquet(f"{index}/totals")
    size = totals.agg(F.sum("documents").alias("n"), F.sum("words").alias("words")).first()
    # Compared word by word, so that the filter reaches the files' statistics however many words there are.
    # Documents of one part that share a place have their counts added up.
    found = postings.where(reduce(or_, [F.col("word") == word for word in words])).repartition("partition", "offset") \
        .groupBy("part", "partition", "offset", "length", "word").agg(F.sum("times").alias("times"))
    held = {r["word"]: r["n"] for r in found.groupBy("word").agg(F.count("*").alias("n")).collect()}
    if not held:
        return spark.createDataFrame([], "rank int, partition int, offset long, score double")
    rare = F.create_map(*[F.lit(x) for word, n in held.items() for x in (word, float(n))])[F.col("word")]
    weight = F.log(1 + (size["n"] - rare + 0.5) / (rare + 0.5))
    long_ = 1 - BY_LENGTH + BY_LENGTH * F.col("length") / (size["words"] / size["n"])
    scores = found.groupBy("partition", "offset") \
        .agg(F.round(F.sum(weight * F.col("times") / (F.col("times") + SATURATION * long_)), 6).alias("score")) \
        .orderBy(F.desc("score"), "partition", "offset").limit(limit)
    order = Window.orderBy(F.desc("score"), "partition", "offset")
    return scores.select(F.row_number().over(order).alias("rank"), "partition", "offset", "score")


def ranked_search(archive: DataFrame, index: str, searches: list[str], limit: int = 100) -> DataFrame:
    """``search, rank, partition, offset, score, doc``: the best documents for each search, numbered from 1.

    Only documents that are returned are read from the archive: their places, at
    most ``limit`` for each search, filter its files by their statistics.
    """
    spark = archive.sparkSession
    hits = [(number, *hit) for number, text in enumerate(searches, 1)
            for hit in best_matches(spark, index, text, limit).collect()]
    found = spark.createDataFrame(hits, "search int, rank int, partition int, offset long, score double")
    # A set of offsets for each partition: a condition for each place would be tested on every row.
    places = {p: sorted({hit[3] for hit in hits if hit[2] == p}) for p in {hit[2] for hit in hits}}
    wanted = reduce(or_, [(F.col("partition") == p) & F.col("offset").isin(offsets) for p, offsets in places.items()], F.lit(False))
    return found.join(archive.where(wanted).select("partition", "offset", "doc"), ["partition", "offset"]) \
        .select("search", "rank", "partition", "offset", "score", "doc")

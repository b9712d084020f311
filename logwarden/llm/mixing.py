"""Mixing text sources to target weights, with exact quotas and native expressions only.

Every source receives a target number of words: its weight's share of all
words, held to a multiple of its own size.  Its documents fall into random
blocks, about as many as the square root of their number.  Whole passes take
every block; the last pass takes blocks in random order until the target is
met, and only part of the block where it is reached.  The one document there is
cut, or taken whole or not at all, whichever comes nearer to the target.

The chosen blocks are then divided among output shards by a splitting tree.  At
each level a node's blocks are put in random order and the first half goes
left, so the sources' counts on either side are multivariate hypergeometric
draws from exact quotas and no block is drawn twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.llm.columns import free_name

#: Blocks up to which their plan, some 100 bytes each, is sent to every executor.
BROADCAST_BLOCKS = 200_000
#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 when it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], most: int) -> DataFrame:
    """Target words of each source: ``source, documents, source_size, target``.

    Weights repeat over the sources in code-point order, null last.  A target
    stops at ``most`` times its source's size; the excess is shared again by
    weight until no target is above.  Sources in order of the level at which
    they stop show where the final level lies, so one pass finds it.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source"))) - 1
    cycle = F.array(*map(F.lit, weights))
    by_stop = Window.orderBy("stop", "place")
    earlier = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_stop.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    later = by_stop.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return sizes.withColumn("place", place) \
        .withColumn("weight", cycle[F.pmod("place", F.lit(len(weights)))].cast("double")) \
        .withColumn("stop", most * F.col("source_size") / F.col("weight")) \
        .withColumn("level", (F.sum("source_size").over(everything)
                              - F.coalesce(F.sum(most * F.col("source_size")).over(earlier), F.lit(0)))
                    / F.sum("weight").over(later)) \
        .withColumn("level", F.first(F.when(F.col("level") <= F.col("stop"), F.col("level")), ignorenulls=True)
                    .over(everything)) \
        .select("source", "documents", "source_size",
                F.coalesce(F.least(F.col("weight") * F.col("level"), most * F.col("source_size")),
                           F.lit(0.0)).cast("double").alias("target"))


def random_of(*columns: str | Column, seed: int) -> Column:
    """A repeatable random number that depends on the columns' values."""
    return F.xxhash64(*columns, F.lit(seed))


def split_among_shards(draws: DataFrame, shards: int, seed: int) -> DataFrame:
    """Draws of blocks with a column ``shard``: halved at random, level by level."""
    draws = draws.withColumn("shard", F.lit(0))
    for level in range((shards - 1).bit_length()):
        node = Window.partitionBy("shard")
        order = node.orderBy(random_of("source", "block", "pass", seed=seed + level + 1), "source", "block", "pass")
        right = F.row_number().over(order) > F.ceil(F.count("*").over(node) / 2)
        draws = draws.withColumn("right", right.cast("int")) \
            .withColumn("shard", 2 * F.col("shard") + F.col("right")).drop("right")
    return draws


def with_draws(docs: DataFrame, weights: list[int], most: int = 3, shards: int = 16, seed: int = 7,
               id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               keep: list[str] | None = None, cut_above: float = 0.0) -> tuple[DataFrame, str]:
    """Documents with a struct column that says how the mix takes them, and that column's name.

    The struct holds ``size, source_size, target`` and ``draws``: for each time the
    mix takes the document, its output ``shard`` and the ``words`` taken.  ``keep``
    names the columns to carry along, all by default.  Only a document beyond
    ``cut_above`` times its source's target may be taken in part.
    """
    own = free_name(docs, "mix")
    row = F.struct(word_count(F.col(text_col)).alias("size"), F.col(source_col).alias("source"),
                   random_of(F.col(id_col), F.col(text_col), seed=seed).alias("order"))
    rows = docs.select(*(docs.columns if keep is None else keep), row.alias(own))
    if keep is None:  # texts are read again rather than written
        slim = docs.select(row.alias("row")).select("row.*").checkpoint()
    else:
        rows = rows.checkpoint()
        slim = rows.select(f"{own}.*")
    sources = source_targets(slim.groupBy("source").agg(F.count("*").alias("documents"),
                                                        F.sum("size").alias("source_size")), weights, most) \
        .withColumn("blocks", F.ceil(F.sqrt("documents"))) \
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                    .otherwise(0)) \
        .withColumn("rest", F.round("target").cast("long") - F.col("passes") * F.col("source_size")) \
        .withColumnRenamed("source", "of").checkpoint()

    filed = slim.join(sources, F.col("source").eqNullSafe(F.col("of"))) \
        .withColumn("block", F.pmod("order", "blocks"))
    last_pass = Window.partitionBy("source").orderBy(random_of("block", seed=seed), "block")
    blocks = filed.groupBy("source", "block").agg(F.sum("size").alias("block_size"), F.first("passes").alias("passes"),
                                                  F.first("rest").alias("rest")) \
        .withColumn("extra", F.col("rest") - F.sum("block_size").over(last_pass) + F.col("block_size")) \
        .withColumn("extra", F.greatest(F.lit(0), F.least("extra", "block_size"))).checkpoint()
    draws = blocks.select("source", "block", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("passes") + (F.col("extra") > 0).cast("long"))).alias("pass")).where("pass > 0")
    dealt = split_among_shards(draws, shards, seed).groupBy("source", "block") \
        .agg(F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("draws"))
    split = blocks.where("extra > 0 and extra < block_size").select(F.col("source").alias("s"), F.col("block").alias("b"))
    members = filed.join(split, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))) \
        .groupBy("s", "b").agg(F.collect_list(F.struct("order", "size")).alias("members"))
    named = dealt.select(F.col("source").alias("ds"), F.col("block").alias("db"), "draws")
    blocks = blocks.join(named, F.col("source").eqNullSafe(F.col("ds")) & (F.col("block") == F.col("db")), "left") \
        .join(members, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")), "left") \
        .select(F.struct("source", "block", "passes", "extra", "draws", "members").alias("plan")).checkpoint()
    # There are about as many blocks as the square root of the documents; beyond the limit, texts are shuffled.
    blocks = F.broadcast(blocks) if blocks.count() <= BROADCAST_BLOCKS else blocks

    doc, plan = F.col(own), F.col("plan")
    ahead = F.aggregate(F.filter(plan["members"], lambda m: m["order"] < doc["order"]), F.lit(0).cast("long"),
                        lambda total, m: total + m["size"])
    missing = F.greatest(F.lit(0), F.least(doc["size"], plan["extra"] - ahead))
    part = F.when(plan["members"].isNull(), doc["size"]) \
        .when(doc["size"] > cut_above * F.col("about.target"), missing) \
        .otherwise(F.when(2 * missing >= doc["size"], doc["size"]).otherwise(0))
    taken = F.transform(plan["draws"], lambda d: F.struct(
        d["shard"].alias("shard"), F.when(d["pass"] <= plan["passes"], doc["size"]).otherwise(part).alias("words")))
    mix = F.struct(doc["size"].alias("size"), F.col("about.source_size"), F.col("about.target"), F.coalesce(
        F.filter(taken, lambda d: (d["words"] > 0) | (doc["size"] == 0)),
        F.array().cast("array<struct<shard:int,words:bigint>>")).alias("draws"))
    columns = [c for c in rows.columns if c != own]
    found = rows.join(sources.select(F.struct(*sources.columns).alias("about")), doc["source"].eqNullSafe(F.col("about.of"))) \
        .join(blocks, doc["source"].eqNullSafe(plan["source"])
              & (F.pmod(doc["order"], F.col("about.blocks")) == plan["block"]))
    return found.select(*columns, mix.alias(own)), own


def words_taken(docs: DataFrame, weights: list[int], most: int = 3, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """``doc_id, size, source_size, target, taken``: what the mix takes of every document.

    Null texts have size 0; null sources form one source of their own; repeated
    rows are counted one by one; an empty table gives no rows.
    """
    rows, mix = with_draws(docs, weights, most, id_col=id_col, text_col=text_col, source_col=source_col, keep=[id_col])
    taken = F.aggregate(F.col(mix)["draws"], F.lit(0).cast("long"), lambda total, d: total + d["words"])
    return rows.select(F.col(id_col).alias("doc_id"), f"{mix}.size", f"{mix}.source_size", f"{mix}.target",
                       taken.alias("taken"))


def mixed(docs: DataFrame, weights: list[int], most: int = 3, shards: int = 16, cut_above: float = 0.05,
          id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus, with the columns of ``docs``: a row for each time a document is taken.

    Rows come in the order of their shards' blocks, shuffled among themselves
    inside each output file.  Documents are taken whole.  Only one that is more
    than ``cut_above`` of its source's target can be cut to its first words, where
    the source would miss its target by much otherwise.  Null ids and null or empty
    texts are allowed, and an empty table gives no rows.
    """
    rows, mix = with_draws(docs, weights, most, shards, id_col=id_col, text_col=text_col, source_col=source_col,
                           cut_above=cut_above)
    draw = free_name(rows, "draw")
    rows = rows.withColumn(draw, F.explode(F.col(mix)["draws"]))
    words = F.split(F.regexp_replace(F.col(text_col), r"^[\x20\x09-\x0D]+", ""),
                    r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    text = F.when(F.col(draw)["words"] == F.col(mix)["size"], F.col(text_col)) \
        .otherwise(F.array_join(F.slice(words, F.lit(1), F.col(draw)["words"].cast("int")), ""))
    return rows.repartition(F.col(draw)["shard"], F.pmod(F.xxhash64(F.col(id_col)), F.lit(64))) \
        .sortWithinPartitions(random_of(F.col(id_col), F.col(draw), seed=11)) \
        .withColumn(text_col, text).select(*docs.columns)

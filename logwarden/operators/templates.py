"""Reducing log messages to their templates."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.operators.components import connected_components
from logwarden.session import stage

#: What stands for digits, and for words that differ within a template.
ANY = "<*>"
#: Patterns of one group that are compared with each other directly.
COMPARED = 1_000
#: Patterns differ in at most one of so many words.
ONE_IN = 5


def message_patterns(messages: DataFrame) -> DataFrame:
    """``words, agent_ip, messages, first_seen, last_seen``: messages by their words, digits left out, and agent."""
    words = F.regexp_extract_all("message", F.lit(r"[^ \t\n\x0B\f\r]+"), F.lit(0))
    return messages.withColumn("words", F.transform(words, lambda w: F.regexp_replace(w, "[0-9]+", ANY))) \
        .where(F.size("words") > 0).groupBy("words", "agent_ip") \
        .agg(F.count("*").alias("messages"), F.min("collected_at").alias("first_seen"), F.max("collected_at").alias("last_seen"))


def _links_within(rows: pd.DataFrame) -> pd.DataFrame:
    """A link from each pattern of a group to an earlier one that it is connected with through alike ones."""
    table = np.stack(rows["open"].map(lambda w: np.array(w, object)).tolist()) if len(rows["open"].iloc[0]) else \
        np.empty((len(rows), 0), object)
    codes = np.stack([pd.factorize(column)[0] for column in table.T], axis=1) if table.shape[1] else np.empty((len(rows), 0))
    ids, root = rows["pattern"].to_numpy(), np.arange(len(rows))
    for i in range(1, len(rows)):
        alike = np.flatnonzero((codes[:i] != codes[i]).sum(axis=1) <= rows["allowed"].iloc[0])
        joined = np.unique(root[alike])
        if len(joined):
            root[np.isin(root, joined)] = joined[0]
            root[i] = joined[0]
    return pd.DataFrame({"a": ids, "b": ids[root]})


def alike_patterns(patterns: DataFrame) -> DataFrame:
    """``a, b``: links that connect all patterns that are alike, directly or through others.

    Alike patterns have the same number of words, the same first two words, and
    different words in at most a fifth of the places.  Small groups are compared
    as they are.  In a large group, the places still open are cut into one part more
    than may differ: two alike patterns agree on one part at least, so they meet
    again in a smaller group of patterns that agree there.  Where no more places
    are open than may differ, all patterns of a group are alike.
    """
    allowed = F.floor(F.size("words") / ONE_IN).cast("int")
    groups = patterns.select("pattern", allowed.alias("allowed"),
                             F.concat(F.size("words").cast("string"), F.lit(" "), F.array_join(F.slice("words", 1, 2), " ")).alias("same"),
                             F.expr("slice(words, 3, greatest(size(words) - 2, 0))").alias("open"))
    links = None
    while True:
        groups = stage(groups, "pattern-groups")
        sizes = groups.groupBy("same").agg(F.count("*").alias("patterns"), F.min("pattern").alias("smallest"))
        sized = groups.join(sizes, "same").where("patterns > 1")
        settled = F.size("open") <= F.col("allowed")
        small = ~settled & (F.col("patterns") <= COMPARED)
        found = sized.where(settled).select(F.col("pattern").alias("a"), F.col("smallest").alias("b")).unionByName(
            sized.where(small).select("same", "pattern", "allowed", "open").groupBy("same")
            .applyInPandas(_links_within, "a long, b long"))
        links = stage(found if links is None else links.unionByName(found), "pattern-links")
        large = sized.where(~settled & ~small)
        if large.isEmpty():
            return links
        parts = F.col("allowed") + 1
        place = F.posexplode(F.transform(F.sequence(F.lit(0), F.col("allowed")), lambda part: F.struct(
            F.filter("open", lambda w, i: i % parts == part).alias("agreed"),
            F.filter("open", lambda w, i: i % parts != part).alias("rest")))).alias("part", "cut")
        # The text of what a group agrees on may be long; its digest is as good.
        groups = large.select("same", "pattern", "allowed", place).select(
            "pattern", "allowed", F.sha2(F.concat_ws("\n", "same", F.col("part").cast("string"), F.array_join("cut.agreed", " ")), 256)
            .alias("same"), F.col("cut.rest").alias("open"))


def log_templates(messages: DataFrame) -> DataFrame:
    """The templates behind log messages (``message, agent_ip, collected_at``), and how often and when each occurs.

    Digits count as one thing.  Patterns of words that are alike, directly or
    through others, make one template, with ``<*>`` where they differ.  The result
    does not depend on the order or partitioning of the messages.
    """
    seen = stage(message_patterns(messages), "message-patterns")
    patterns = stage(seen.select("words").distinct().withColumn("pattern", F.monotonically_increasing_id()), "patterns")
    groups = connected_components(alike_patterns(patterns), "a", "b")
    member = patterns.join(groups, F.col("pattern") == F.col("node"), "left") \
        .select("words", "pattern", F.coalesce("component", "pattern").alias("template_id"))
    word = F.when(F.min("word") == F.max("word"), F.min("word")).otherwise(ANY)
    spelled = member.select("template_id", F.posexplode("words").alias("at", "word")).groupBy("template_id", "at").agg(word.alias("word")) \
        .groupBy("template_id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))),
                                                             lambda w: w["word"]), " ").alias("template"))
    return seen.join(member, "words").groupBy("template_id").agg(
        F.count_distinct("pattern").alias("patterns"), F.sum("messages").alias("messages"),
        F.count_distinct("agent_ip").alias("agents"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")) \
        .join(spelled, "template_id").select("template", "patterns", "messages", "agents", "first_seen", "last_seen")

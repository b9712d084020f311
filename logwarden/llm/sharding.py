"""Dealing documents into shards of nearly equal bytes, with equal texts kept together.

Texts are put in order of their hash and summed up over a fixed number of
units, so equal texts share a unit and the driver only sees 65,536 sums.  The
smallest capacity for which consecutive units fit into the wanted number of
shards is found by binary search, each guess being checked greedily; the greedy
cuts at that capacity are the shards.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ordered units that the texts are summed up in: an upper bound on what the driver receives.
UNITS = 1 << 16
#: Rows that are numbered together within a shard, on average.
RUN_ROWS = 2048


def cuts_at(capacity: int, ends: list[int], shards: int) -> list[int] | None:
    """First unit of each further shard when shards are filled up to ``capacity``; None if too few."""
    cuts, full = [], 0
    while full < ends[-1]:
        unit = bisect_right(ends, full + capacity)
        if len(cuts) == shards or (full == (ends[unit - 1] if unit else 0)):
            return None
        full = ends[unit - 1]
        cuts.append(unit)
    return cuts[:-1]


def smallest_cuts(sizes: list[int], shards: int) -> list[int]:
    """Cuts of ordered atomic sizes into ``shards`` consecutive parts whose largest sum is smallest."""
    ends = list(accumulate(sizes))
    if not ends or not ends[-1]:
        return []
    low, high = max(max(sizes), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if cuts_at(middle, ends, shards) is None:
            low = middle + 1
        else:
            high = middle
    return cuts_at(low, ends, shards)


def shard_by_bytes(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every document.

    ``size`` is the text's UTF-8 bytes plus one (a null text counts as empty),
    shards are numbered from 0 and differ as little in total size as the order
    allows, and ``slot`` numbers a shard's rows without gaps from 0.  Repeated
    rows each take a slot; other columns are ignored; an empty table gives no
    rows.  Reruns give the same shards.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.pmod(F.xxhash64(text), F.lit(UNITS)).alias("unit"))
    rows = rows.checkpoint()
    sums = {r["unit"]: (r["size"], r["rows"])
            for r in rows.groupBy("unit").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()}
    cuts = smallest_cuts([sums.get(u, (0, 0))[0] for u in range(UNITS)], shards)
    total = sum(count for _, count in sums.values())
    runs = max(1, round(total / shards / RUN_ROWS))
    dealt = rows.withColumn("shard", F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("unit")))
                            if cuts else F.lit(0)) \
        .withColumn("run", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(runs)))
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("run")) - F.col("count")
    starts = dealt.groupBy("shard", "run").count().select("shard", "run", before.alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32", "size")) - 1
    return dealt.withColumn("place", place).join(starts, ["shard", "run"]) \
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"))

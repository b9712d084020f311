"""Near-duplicate texts by SimHash fingerprints and an index of byte positions.

Two 64-bit fingerprints that differ in at most two bits share at least six of
their eight positional bytes.  An index of single bytes would hold 1/256 of
all fingerprints in every posting list, so the lists are keyed by six positions
at once: two fingerprints meet in a list exactly when their tally of shared
positional bytes reaches six.  A list then holds at most 65,536 different
fingerprints, whatever the corpus, and the bit distance is verified inside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.llm.columns import free_name
from logwarden.operators.components import connected_components

#: Shingles whose bits are counted at a time.
BLOCK = 1 << 16


def simhash(text: bytes, shingle: int, seed: int = 42) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 when it has no words.

    A-Z are lower-cased, words are split at ASCII white space, shingles count
    as often as they occur, and a bit is set when over half the hashes set it.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(words), seed)).astype(np.int64))
    count = len(words) - shingle + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, BLOCK):
        octets = hashes[start:start + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column, shingle: int) -> Column:
    """SimHash of a text column (long); a null text counts as empty."""
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py() or b"", shingle) for t in texts.cast(pa.binary())], pa.int64())

    return F.arrow_udf(hashed, "long")(text)


def local_roots(members: np.ndarray, max_bits: int) -> np.ndarray:
    """The fingerprints of one posting list, and below each the smallest that links reach.

    Every fingerprint looks up all values within ``max_bits`` of itself, so the
    work grows with the list and not with its pairs.
    """
    members = np.sort(members.view(np.uint64))
    free = int(np.bitwise_or.reduce(members ^ members[0]))
    bits = [np.uint64(1 << i) for i in range(64) if free >> i & 1]
    root = np.arange(len(members))
    pairs = []
    for n in range(1, max_bits + 1):
        for flipped in combinations(bits, n):
            other = members ^ np.bitwise_or.reduce(flipped)
            at = np.minimum(np.searchsorted(members, other), len(members) - 1)
            found = np.flatnonzero((members[at] == other) & (members < other))
            pairs.append((found, at[found]))
    low, high = (np.concatenate(x) if x else np.empty(0, int) for x in zip(*pairs)) if pairs else ([], [])
    while len(low):
        before = root.copy()
        np.minimum.at(root, high, root[low])
        np.minimum.at(root, low, root[high])
        root = root[root]
        if np.array_equal(root, before):
            break
    return np.stack([members, members[root]]).view(np.int64)


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that join all fingerprints (column ``fp``) within ``max_bits`` of each other."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    masks = [sum(0xFF << 8 * p for p in kept) for kept in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = prints.select("fp", F.posexplode(F.array(*map(F.lit, signed))).alias("positions", "mask")) \
        .groupBy("positions", F.col("fp").bitwiseAND(F.col("mask")).alias("shared")) \
        .agg(F.collect_set("fp").alias("members")).where(F.size("members") > 1).select("members").checkpoint()
    a, b = F.col("members")[0], F.col("members")[1]
    pairs = lists.where((F.size("members") == 2) & (F.bit_count(a.bitwiseXOR(b)) <= max_bits)) \
        .select(a.alias("a"), b.alias("b"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column(0):
                found = local_roots(members.values.to_numpy(), max_bits)
                found = found[:, found[0] != found[1]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["a", "b"])

    return pairs.unionByName(lists.where(F.size("members") > 2).mapInArrow(verify, "a long, b long")).distinct()


def _grouped(docs: DataFrame, shingle: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, content, fp, component_id`` of every document; ``content`` is a hash of the exact text."""
    prints = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("content"),
                         fingerprint(F.col(text_col), shingle).alias("fp")).checkpoint()
    lowest = prints.groupBy("fp").agg(F.min("doc_id").alias("lowest")).checkpoint()
    groups = connected_components(fingerprint_links(lowest, max_bits), "a", "b")
    grouped = lowest.join(groups, F.col("fp") == F.col("node"), "left") \
        .select("fp", "lowest", F.coalesce("component", "fp").alias("component"))
    named = grouped.groupBy("component").agg(F.min("lowest").alias("component_id"))
    return prints.join(grouped.join(named, "component").select("fp", "component_id", F.col("component").alias("group")), "fp")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, simhash, component_id`` for every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
    and ``component_id`` is the smallest id that links reach.  Null and blank
    texts have fingerprint 0 and are linked like any other.  Repeated rows each
    keep their row; ids that are null are passed over when the smallest is
    chosen.  Other columns are ignored; an empty table gives no rows.
    """
    return _grouped(docs, shingle, max_bits, id_col, text_col) \
        .select("doc_id", F.col("fp").alias("simhash"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows that repeat a kept id and its text are dropped as well; a group whose
    ids are all null keeps one text.  All columns stay as they are.
    """
    first = _grouped(docs, shingle, max_bits, id_col, text_col).groupBy("group") \
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "content")).alias("first")) \
        .select(F.col("first.doc_id").alias("kept_id"), F.col("first.content").alias("kept_content"))
    content = free_name(docs, "content")
    marked = docs.withColumn(content, F.xxhash64(text_col))
    same = marked[id_col].eqNullSafe(first["kept_id"]) & (marked[content] == first["kept_content"])
    return marked.join(first, same, "left_semi").dropDuplicates([id_col, content]).select(*docs.columns)

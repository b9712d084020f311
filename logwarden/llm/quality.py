"""Quality selection by importance resampling against trusted example texts.

Two generative models count in how many documents each hashed n-gram occurs:
one over the trusted (target) documents, one over the raw corpus.  A document's
importance is the ratio of the two over its n-grams.  Each log ratio is shrunk
towards zero by the chance that it is due to luck, so that the many rare n-grams
of a long text do not outweigh the few that tell.  Documents are then drawn
without replacement by Gumbel top-k: the highest values of log importance plus
Gumbel noise are kept.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.llm.columns import free_name

#: Hashed n-grams: the size of both models, whatever the corpus.
BUCKETS = 1 << 20
#: Odds, before any counting, that the target avoids an n-gram.
AVOIDED = 0.001
#: How often an avoided n-gram still occurs in the target, as a share of its frequency in the corpus.
LEFT_OVER = 0.05
TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")


def ngrams(text: str) -> np.ndarray:
    """Buckets of the n-grams in a text, each once: its words and marks, and any six equal words in a row."""
    text = text.lower()
    found = {zlib.crc32(t.encode()) % BUCKETS for t in set(TOKEN.findall(text))}
    words = text.split()
    if b"\1" * 5 in bytes(map(eq, words, words[1:])):
        found.add(0)
    return np.fromiter(found, np.int64, len(found))


def shrunk_log_ratios(raw: np.ndarray, target: np.ndarray, share: float) -> np.ndarray:
    """Log ratios of target to raw frequency, each times the probability that the target avoids the n-gram.

    ``raw`` and ``target`` count documents, ``share`` is the target's share of all
    documents.  An n-gram is either as frequent in the target as elsewhere or
    avoided there; its counts say how likely the second is.
    """
    evidence = math.log(AVOIDED) + target * math.log(LEFT_OVER) \
        + (raw - target) * math.log((1 - LEFT_OVER * share) / (1 - share))
    return np.log((target + 0.5) / (raw * share + 0.5)) / (1 + np.exp(-np.clip(evidence, -500, 500)))


def fit_weights(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
                text_col: str = "text") -> np.ndarray | None:
    """Shrunk log ratio of target to raw frequency for each bucket, or None without a trusted document.

    ``trusted`` holds ids of trusted documents in column ``id_col``; the target
    model is fitted on all of them.
    """
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([np.append(ngrams(t.as_py() or ""), BUCKETS).astype(np.int32).tobytes() for t in texts],
                        pa.binary())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS + 1, np.int64), np.zeros(BUCKETS + 1, np.int64)  # the last counts documents
        for batch in batches:
            for model, part in ((raw, batch), (target, batch.filter(batch.column(1)))):
                found = np.frombuffer(b"".join(part.column(0).to_pylist()), np.int32)
                model += np.bincount(found, minlength=BUCKETS + 1)
        seen = np.flatnonzero(raw)
        for part in np.array_split(seen, len(seen) // 50_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(raw[part]), pa.array(target[part])],
                                             ["bucket", "raw", "target"])

    chosen = trusted.select(F.col(id_col).alias("trusted_id")).where("trusted_id is not null").distinct()
    # Hashed n-grams are shuffled, not texts: they take less room.
    counts = docs.select(F.col(id_col).alias("id"), F.arrow_udf(hashed, "binary")(F.col(text_col)).alias("ngrams")) \
        .join(chosen.hint("shuffle_hash"), F.col("id") == F.col("trusted_id"), "left") \
        .select("ngrams", F.col("trusted_id").isNotNull().alias("is_target")) \
        .mapInArrow(count, "bucket long, raw long, target long") \
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()
    raw, target = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    bucket = counts["bucket"].to_numpy()
    raw[bucket], target[bucket] = counts["raw"].to_numpy(), counts["target"].to_numpy()
    if not target[BUCKETS]:
        return None
    share = (target[BUCKETS] + 0.5) / (raw[BUCKETS] + 1)
    return shrunk_log_ratios(raw[:BUCKETS], target[:BUCKETS], share).astype(np.float32)


def log_importance(text: str | Column, weights: np.ndarray | None) -> Column:
    """Log ratio of a text's probability under the target and the raw model; 0 for null and blank texts."""
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([float(weights[ngrams(t.as_py() or "")].sum(dtype=np.float64)) for t in texts], pa.float64())

    return F.lit(0.0) if weights is None else F.arrow_udf(score, "double")(text)


def gumbel_key(importance: str | Column, *identity: str | Column, sharpness: float) -> Column:
    """Log importance, sharpened, plus Gumbel noise that depends on the row's identity."""
    uniform = (F.pmod(F.xxhash64(*identity), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return F.greatest(F.lit(-1000.0), sharpness * F.col(importance)) - F.log(-F.log(uniform))


def kth_highest(rows: DataFrame, key: str, k: int) -> float:
    """A bound that ``k`` rows reach with ``key``, found from counts in ever finer steps."""
    step, bound, left = 1.0, None, k
    for _ in range(4):
        near = rows if bound is None else rows.where((F.col(key) >= bound) & (F.col(key) < bound + step * 4096))
        counts = near.groupBy(F.floor(F.col(key) / step).alias("at")).count().collect()
        for at, count in sorted(counts, reverse=True):
            if count >= left:
                bound = at * step
                break
            left -= count
        else:
            return -math.inf
        step /= 4096
    return bound


def select_documents(docs: DataFrame, trusted: DataFrame, least: float = 0.1, sharpness: float = 10.0,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that the resampling keeps, with all their columns and a last one, the log importance.

    As many are drawn as have an importance of ``least`` or more.  ``sharpness``
    is the power that importances are raised to before the draw, so that noise
    decides among documents of like quality only.  Null and blank texts lack
    nothing and have importance 1, repeated rows share their fate, and without
    trusted documents everything is kept.  Reruns keep the same documents.
    """
    weights = fit_weights(docs, trusted, id_col, text_col)
    importance = free_name(docs, "log_importance")
    scored = docs.withColumn(importance, log_importance(F.col(text_col), weights))
    key = gumbel_key(importance, F.col(id_col), F.col(text_col), sharpness=sharpness)
    keys = scored.select(importance, key.alias("key")).checkpoint()
    wanted = keys.where(F.col(importance) >= math.log(least)).count()
    return scored.where(key >= kth_highest(keys, "key", wanted)) if wanted else scored.limit(0)

"""Removing passages that already occur earlier in the corpus.

Every window of consecutive words is compared with all windows of the corpus by
hash.  A window is filed under its anchor, the smallest hash among the short
word runs inside it, so equal windows always meet, and neighbouring windows
mostly share an anchor and travel together in one row.  Each task first settles
the repeats among its own documents, so a passage found everywhere is sent once
per batch of text and not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose windows are hashed together (a longer document is hashed alone).
BATCH_WORDS = 400_000
#: Bytes that tell windows under one 64-bit anchor apart.
TAG = 6
MIX = np.uint64(0x9E3779B97F4A7C15)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, from the words' hashes."""
    factor = 0xD6E8FEB86659FD93
    total, done, power, have = None, 0, words, 1
    while True:  # combine runs of 1, 2, 4, ... words as the bits of ``length`` ask
        if length & have:
            if total is None:
                total, done = power, have
            else:
                n = len(words) - length + 1 if done + have == length else len(power) - done
                total = power[:n] * np.uint64(pow(factor, done, 1 << 64)) + total[have:have + n]
                done += have
        if done == length:
            break
        power = power[:-have] * np.uint64(pow(factor, have, 1 << 64)) + power[have:]
        have *= 2
    total = total[:len(words) - length + 1] * MIX
    return (total ^ (total >> np.uint64(31))) * MIX


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    have = 1
    while 2 * have <= width:
        values, have = np.minimum(values[:-have], values[have:]), 2 * have
    return np.minimum(values[:len(values) - (width - have)], values[width - have:]) if have < width else values


def starts_of_runs(*columns: np.ndarray, longest: int = 64) -> np.ndarray:
    """First index of every run in which all columns stay equal, split after ``longest`` rows."""
    change = np.ones(len(columns[0]), bool)
    change[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    starts = np.flatnonzero(change)
    within = np.arange(len(change)) - np.repeat(starts, np.diff(np.append(starts, len(change))))
    return np.flatnonzero(within % longest == 0)


def as_rows(anchor: np.ndarray, doc: np.ndarray, at: np.ndarray, tags: np.ndarray | None) -> pa.RecordBatch:
    """Windows packed into rows of consecutive windows with one anchor; no tags mark them as repeats."""
    index = np.arange(len(at))
    first = starts_of_runs(anchor, doc, at - index)
    count = np.diff(np.append(first, len(at)))
    if tags is None:
        packed = pa.nulls(len(first), pa.binary())
    else:
        octets = np.ascontiguousarray(tags.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :TAG])
        offsets = (np.append(first, len(at)) * TAG).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(octets)])
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor[first].view(np.int64)), pa.array(doc[first]), pa.array(at[first]), packed, pa.array(count)],
        ["anchor", "doc", "at", "tags", "count"])


def first_of_equal(anchor: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """For each window the index of the first equal one."""
    _, first, group = np.unique(anchor * MIX ^ tags, return_index=True, return_inverse=True)
    return first[group]


def file_windows(docs: list[tuple[int, int, list[bytes]]], window: int, anchor_words: int) -> Iterator[pa.RecordBatch]:
    """Rows for the windows of some documents, given as id, text hash and words.

    Windows that an earlier document of this batch has are reported as repeats
    at once; only the first of each kind is sent to be compared with others.
    """
    docs = sorted(d for d in docs if len(d[2]) >= window)
    if not docs:
        return
    lengths = np.array([len(words) for _, _, words in docs])
    hashes = np.concatenate([np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
                             for _, _, words in docs])
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    whole = np.flatnonzero(place <= np.repeat(lengths, lengths) - window)
    anchor = smallest_within(run_hashes(hashes, anchor_words), window - anchor_words + 1)[whole]
    tags = run_hashes(hashes, window)[whole] >> np.uint64(64 - 8 * TAG)
    doc = np.repeat(np.array([d[0] for d in docs], np.int64), lengths)[whole]
    at = (np.repeat(np.array([d[1] for d in docs], np.int64), lengths) << 32)[whole] + place[whole]
    first = first_of_equal(anchor, tags)
    new = first == np.arange(len(first))
    repeats = ~new & ((doc[first] != doc) | (at[first] != at))
    yield as_rows(anchor[new], doc[new], at[new], tags[new])
    if repeats.any():
        yield as_rows(doc[repeats].view(np.uint64) * MIX, doc[repeats], at[repeats], None)


def repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that occur earlier, from rows sorted by anchor, document and place.

    Of the anchor at the end of a batch, the different windows seen so far are
    carried on to the next batch.
    """
    held = [np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)]
    for batch in batches:
        settled = batch.column(3).is_null().to_numpy(zero_copy_only=False)
        if settled.any():
            known = batch.filter(pa.array(settled))
            yield pa.RecordBatch.from_arrays([known.column(i) for i in (1, 2, 4)], ["doc", "at", "count"])
            batch = batch.filter(pa.array(~settled))
        if not len(batch):
            continue
        anchor = batch.column(0).to_numpy().view(np.uint64)
        shared = (anchor == anchor[-1]) | np.isin(anchor, held[0][:1])
        shared[1:] |= anchor[1:] == anchor[:-1]
        shared[:-1] |= anchor[1:] == anchor[:-1]
        rows = batch.filter(pa.array(shared))
        count = rows.column(4).to_numpy()
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        octets = np.zeros((len(step), 8), np.uint8)
        octets[:, :TAG] = np.frombuffer(b"".join(rows.column(3).to_pylist()), np.uint8).reshape(-1, TAG)
        found = [np.repeat(anchor[shared], count), octets.view("<u8").ravel(),
                 np.repeat(rows.column(1).to_numpy(), count), np.repeat(rows.column(2).to_numpy(), count) + step]
        anchors, tags, doc, at = (np.concatenate(x) for x in zip(held, found))
        first = first_of_equal(anchors, tags)
        index = np.arange(len(first))
        repeats = (first != index) & ((doc[first] != doc) | (at[first] != at))
        repeats[:len(held[0])] = False
        if repeats.any():
            out = as_rows(anchors[repeats], doc[repeats], at[repeats], None)
            yield pa.RecordBatch.from_arrays([out.column(i) for i in (1, 2, 4)], ["doc", "at", "count"])
        keep = (anchors == anchor[-1]) & (first == index)
        held = [x[keep] for x in (anchors, tags, doc, at)]


def drop_words(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Texts without the words that their repeated windows cover."""
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for text, spans in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
            words = (text.as_py() or b"").split()
            n_words.append(len(words))
            if spans.is_valid:
                cover = np.zeros(len(words) + 1, np.int64)
                start, count = (spans.values.field(i).to_numpy() for i in (0, 1))
                np.add.at(cover, start, 1)
                np.add.at(cover, start + count + window - 1, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0).tolist()]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def without_repeated_passages(docs: DataFrame, window: int = 20, anchor_words: int = 10,
                              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every document.

    Words are runs of anything but ASCII white space.  A word goes when a window
    of ``window`` words covers it whose words also start earlier: in a document
    with a smaller id, or earlier in the same one.  Windows are judged on the
    input, not on what is left.  Null texts have no words.  Documents with a null
    id lose nothing and take nothing from others; rows that repeat an id and its
    text count as one document and each keep their row.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"),
                       F.pmod(F.xxhash64(text_col), F.lit(1 << 31)).alias("version"))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for doc, text, version in zip(
                    batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2).to_pylist()):
                words = (text.as_py() or b"").split()
                waiting.append((doc, version, words))
                size += len(words)
                if size >= BATCH_WORDS:
                    yield from file_windows(waiting, window, anchor_words)
                    waiting, size = [], 0
        yield from file_windows(waiting, window, anchor_words)

    filed = rows.where("doc is not null") \
        .mapInArrow(file, "anchor long, doc long, at long, tags binary, count long")
    repeats = filed.repartition("anchor").sortWithinPartitions("anchor", "doc", "at") \
        .mapInArrow(repeated_windows, "doc long, at long, count long")
    spans = repeats.groupBy("doc", F.shiftright("at", 32).alias("version")) \
        .agg(F.collect_list(F.struct(F.col("at").bitwiseAND((1 << 32) - 1).alias("start"), "count")).alias("spans"))
    return rows.join(spans, ["doc", "version"], "left").select("doc", "text", "spans") \
        .mapInArrow(lambda batches: drop_words(batches, window),
                    "doc_id long, n_words long, n_removed long, kept_text string")

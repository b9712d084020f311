"""Vector best-fit packing of tokenised documents into training sequences.

Texts are tokenised where they are read; only small piece descriptions travel.
They are dealt at random into packing groups of bounded size, so no task sees
the whole corpus.  In a group, pieces are placed from the longest down.  A
sequence has three capacities: tokens, documents and attention cost (the sum of
squared piece lengths).  Among the open sequences with room in all three, the
piece goes where the room left over has the smallest weighted norm.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logwarden.llm.token_counts import WordMemory, WordSplitter, default_tokenizer, text_slices

#: Pieces in one packing group, on average; each group leaves about one sequence part full.
GROUP_PIECES = 40_000


class _Ids:
    """Token ids of words, as little-endian 32-bit bytes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.splitter = WordSplitter(json.load(file))
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.ids = WordMemory(self.find)

    def find(self, word: str) -> bytes:
        special = self.splitter.special.get(word)
        numbers = [t.id for t in self.model.tokenize(word)] if special is None else [special]
        return struct.pack(f"<{len(numbers)}I", *numbers)


@lru_cache(maxsize=1)
def _ids(path: str) -> _Ids:
    return _Ids(path)


def token_ids(texts: pa.Array, path: str, end_id: int) -> Iterator[memoryview]:
    """Each text's token ids and ``end_id``, as little-endian unsigned 32-bit numbers."""
    for some in text_slices(texts):
        words, levels = _ids(path).splitter.words(some)
        known = [*map(_ids(path).ids.__getitem__, words)]
        offsets, ids = np.append(0, np.cumsum([len(k) // 4 for k in known])), np.frombuffer(b"".join(known), "<u4")
        for places, ends in levels:
            found = pa.LargeListArray.from_arrays(offsets, ids).take(pa.array(places))
            offsets, ids = found.offsets.to_numpy()[np.append(0, ends)], found.values.to_numpy()
        closed = memoryview(np.insert(ids, offsets[1:], end_id).astype("<u4")).cast("B")
        edges = (4 * (offsets + np.arange(len(offsets)))).tolist()
        yield from (closed[a:b] for a, b in zip(edges, edges[1:]))


def tokenised_pieces(docs: DataFrame, max_tokens: int, end_id: int, tokenizer: str,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as pieces of at most ``max_tokens`` ids, each document closed by ``end_id``.

    Only documents longer than a sequence are cut.  Null text counts as empty.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, ids in enumerate(token_ids(batch.column(1), tokenizer, end_id)):
                for start in range(0, len(ids), 4 * max_tokens):
                    part = ids[start:start + 4 * max_tokens]
                    rows.append((i, start // (4 * max_tokens), start // 4, len(part) // 4, zlib.crc32(part)))
            index, *columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(index)), pa.array(columns[0].astype(np.int32)),
                 *map(pa.array, columns[1:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, max_tokens: int, max_docs: int, max_cost: int,
             weights: tuple[float, float, float] = (1.0, 0.1, 0.1)) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each piece, under all three capacities.

    A piece that is too large for an empty sequence in some capacity gets a
    sequence of its own.
    """
    full = np.array([max_tokens, max_docs, max_cost], np.float64)
    sequence = np.empty(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    room = np.empty((1024, 3))
    numbers = np.empty(1024, np.int64)
    used, count = 0, 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        open_ = room[:used]
        fits = np.flatnonzero((open_[:, 0] >= need[0]) & (open_[:, 1] >= need[1]) & (open_[:, 2] >= need[2]))
        if len(fits):
            left = (open_[fits] - need) / full
            best = fits[np.argmin((left * left) @ np.array(weights))]
            offset[i] = max_tokens - room[best, 0]
        else:
            if used == len(room):
                room = np.concatenate([room, np.empty_like(room)])
                numbers = np.concatenate([numbers, np.empty_like(numbers)])
            best, used = used, used + 1
            room[best], numbers[best] = full, count
            count += 1
        sequence[i] = numbers[best]
        room[best] -= need
        if room[best, 0] < 1 or room[best, 1] < 1 or room[best, 2] < 1:  # nothing fits any more: close it
            used -= 1
            room[best], numbers[best] = room[used], numbers[used]
    return sequence, offset


def pack(docs: DataFrame, max_tokens: int = 4096, max_docs: int | None = None, max_cost: int | None = None,
         end_id: int = 1, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document into sequences; one row per piece with its sequence and offset.

    ``max_docs`` and ``max_cost`` default to what ``max_tokens`` allows anyway.
    Null texts are packed as empty documents (the end id alone), repeated rows
    are packed one by one, other columns are ignored, and an empty table gives
    no rows.  Sequence numbers are unique but not consecutive.
    """
    path = tokenizer or default_tokenizer()
    pieces = tokenised_pieces(docs, max_tokens, end_id, path, id_col, text_col).checkpoint()
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    schema = pieces.schema.simpleString()[len("struct<"):-1].replace(":", " ")

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        sequence, offset = best_fit(rows["length"].to_numpy(), max_tokens, max_docs or max_tokens,
                                    max_cost or max_tokens**2)
        return rows.drop(columns="pack_group").assign(sequence_id=sequence * groups + key[0], offset=offset)

    return dealt.groupBy("pack_group").applyInPandas(place, f"{schema}, sequence_id long, offset long")

"""Token counts by byte-pair merging, without producing token identifiers.

A text's token count is its number of initial symbols minus the number of
merges.  Merges are applied to one word at a time: adjacent pairs wait in a
heap by merge rank, the symbols form a linked list, and the lowest-ranked pair
is joined until no known pair is left.  Words repeat, so texts are taken in
slices whose different words are looked up once, and each Python worker remembers
the counts of short words it has seen, up to a fixed number.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words each memory of a worker holds before it starts afresh, and the longest it holds.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 500_000, 64
#: Bytes of text that are split into words at a time.
SLICE_BYTES = 16 << 20


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left once every known pair is merged, lowest rank first."""
    left = len(symbols)
    after = [*range(1, left), -1]
    before = [*range(-1, left - 1)]
    waiting = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:]))
               if (rank := ranks.get(pair)) is not None]
    heapq.heapify(waiting)
    while waiting:
        _, i, pair = heapq.heappop(waiting)
        j = after[i]
        if j < 0 or (symbols[i], symbols[j]) != pair:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = pair[0] + pair[1], ""
        left -= 1
        after[i] = k = after[j]
        if k >= 0:
            before[k] = i
        for a, b in ((before[i], i), (i, k)):
            if a >= 0 and b >= 0:
                pair = (symbols[a], symbols[b])
                if (rank := ranks.get(pair)) is not None:
                    heapq.heappush(waiting, (rank, a, pair))
    return left


#: How supported tokenizers split text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: In ASCII text, all words but runs of letters, which are apart once these are, and white space.
NOT_LETTERS = r"('s|'t|'re|'ve|'m|'ll|'d|[0-9]|[^a-z0-9\x09-\x0D ]+)|[\x09-\x0D]"


#: The number of the part at each place, and how many places there are up to the end of each whole.
Parts = tuple[np.ndarray, np.ndarray]


def parts(texts: pa.Array) -> tuple[pa.Array, Parts]:
    """The different parts of texts between spaces, and where they are."""
    lists = pc.split_pattern(texts, " ")
    coded = lists.flatten().dictionary_encode()
    return coded.dictionary, (coded.indices.to_numpy(), np.cumsum(pc.list_value_length(lists).to_numpy()))


class WordSplitter:
    """Normalises and splits texts as a tokenizer file says, many at a time."""

    def __init__(self, spec: dict):
        steps = [s["type"] for s in (spec.get("normalizer") or {}).get("normalizers", [])]
        splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if steps != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splits] != ["Split", "ByteLevel"] \
                or splits[0]["behavior"] != "Removed" or splits[0]["pattern"] != {"Regex": WORDS}:
            raise ValueError("only byte-pair tokenizers that lower-case and drop white space are supported")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.alphabet = byte_alphabet()
        self.pattern = regex.compile(WORDS)

    def words(self, texts: pa.Array) -> tuple[list[str], list[Parts]]:
        """The different words of texts, and how they make up space-free pieces and those make up the texts.

        Words come as byte symbols.  A special token's own string is a word as it
        stands; the empty word stands between spaces.
        """
        marks = {}
        for special in self.special:
            if pc.any(pc.match_substring(texts, special)).as_py():
                # A character of private use that the texts don't have keeps its place.
                mark = next(c for c in map(chr, range(0xE000, 0xF8FF))
                            if c not in marks and not pc.any(pc.match_substring(texts, c)).as_py())
                marks[mark] = special
                texts = pc.replace_substring(texts, special, f" {mark} ")
        if pc.any(pc.invert(pc.string_is_ascii(texts))).as_py():
            # Only one letter has a lower-case form of two characters.
            texts = pa.array([normalize("NFC", text).replace("\u0130", "i\u0307") for text in texts.to_pylist()],
                             pa.string())
        pieces, in_texts = parts(pc.replace_substring(pc.utf8_lower(texts), "\n", " "))
        split = pc.replace_substring_regex(pieces, NOT_LETTERS, r" \1 ")
        other = pc.invert(pc.string_is_ascii(pieces))
        split = pc.replace_with_mask(split, other, pa.array(
            [" ".join(self.pattern.findall(piece)) for piece in pieces.filter(other).to_pylist()], pa.string()))
        words, in_pieces = parts(split)
        return [marks.get(word) or self.symbols(word) for word in words.to_pylist()], [in_pieces, in_texts]

    def symbols(self, word: str) -> str:
        """A word in byte symbols."""
        if word.isascii() and word.isprintable():
            return word
        return "".join(map(self.alphabet.__getitem__, word.encode()))


class WordMemory(dict):
    """Values of words, found by ``find`` when first asked for.

    Only words of up to :data:`REMEMBERED_LENGTH` characters are kept, and only
    :data:`REMEMBERED_WORDS` of them, so the memory stays within about 150 MB on
    any text, also on scripts that write without spaces.
    """

    def __init__(self, find: Callable[[str], Any]):
        self.find = find

    def __missing__(self, word: str) -> Any:
        found = self.find(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = found
        return found


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive parts of an array of texts, each of about :data:`SLICE_BYTES` or of one text; null becomes empty."""
    texts = pc.fill_null(texts, "")
    part = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // SLICE_BYTES
    edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(texts))
    yield from (texts.slice(a, b - a) for a, b in zip(edges, edges[1:]))


class _Counter:
    """Counts tokens by merging, each different word once while it is remembered."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        merges = spec["model"]["merges"]
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(merges)}
        self.suffix = spec["model"]["end_of_word_suffix"] or ""
        self.splitter = WordSplitter(spec)
        self.counts = WordMemory(self.count)

    def count(self, word: str) -> int:
        if not word or word in self.splitter.special:
            return min(1, len(word))
        return merged_length([*word[:-1], word[-1] + self.suffix], self.ranks)


@lru_cache(maxsize=1)
def _counter(path: str) -> _Counter:
    return _Counter(path)


def count_texts(texts: pa.Array, path: str) -> np.ndarray:
    """Tokens of each text."""
    counter, found = _counter(path), [np.empty(0, np.int64)]
    for some in text_slices(texts):
        words, levels = counter.splitter.words(some)
        counts = np.fromiter(map(counter.counts.__getitem__, words), np.int64, len(words))
        for places, ends in levels:
            counts = np.diff(np.append(0, np.cumsum(counts[places]))[np.append(0, ends)])
        found.append(counts)
    return np.concatenate(found)


def token_counts(docs: DataFrame, tokenizer: str | None = None, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, UTF-8 bytes, tokens and whether they exceed ``limit``.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    A null text counts as empty (0 bytes, 0 tokens); repeated rows are counted
    one by one; other columns are ignored.  No shuffle: each task handles the
    texts it reads, whole.
    """
    path = tokenizer or default_tokenizer()
    kind = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = count_texts(batch.column(1), path)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    text = F.col(text_col)
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), n_bytes.alias("n_bytes")) \
        .mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")

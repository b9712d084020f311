"""Phrase collocations by FM-indexes over word numbers.

Texts are numbered word by word into shards of bounded size.  A shard's
bidirectional FM-index (the words before and after every place, in the order of
what follows and of what precedes) turns the interval of a phrase into those of
all its one-word extensions, for all phrases of one length at once.  The counts
of all shards are then added up.

A phrase cannot be more frequent than its parts.  So word pairs are counted only
where both words are frequent in the whole corpus, triples where both pairs are,
and longer phrases where all triples are; every shard learns which of its own
phrases remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logwarden.session import stage

#: Words after which a task closes a shard, and words that its open shards of all languages hold at most.
SHARD_WORDS, OPEN_WORDS = 1 << 21, 1 << 22
#: Bits of a word's number within its shard.
NUMBER_BITS = 24
#: Bytes of a text that are split into words at a time, up to the next end of a piece.
SLICE = 1 << 22
#: Characters that end a piece of text; no phrase crosses them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_TO_BREAK = bytes.maketrans(BREAKS, b"." * len(BREAKS))


class _Shard:
    """Word numbers of texts in one language, from 1; 0 separates pieces."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {b".": 0}
        self.texts: list[np.ndarray] = []
        self.size = 0

    def add(self, pieces: bytes) -> None:
        numbers, found = self.numbers, []
        for word in pieces.replace(b".", b" . ").split():
            number = numbers.get(word)
            if number is None:
                number = numbers[word] = len(numbers)
            found.append(number)
        found.append(0)
        self.texts.append(np.array(found, np.int32))
        self.size += len(found)


def packed(text: np.ndarray) -> bytes:
    """Word numbers compressed, byte by byte: the higher bytes are mostly alike."""
    return zstandard.compress(text.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 5)


def unpacked(data: bytes) -> np.ndarray:
    """The word numbers that :func:`packed` was given."""
    octets = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(octets.T).view("<i4").ravel()


def slices(text: bytes) -> Iterator[bytes]:
    """A text in lower case with every break as a full stop, cut at breaks into parts of about equal size."""
    text, start = text.lower().translate(_TO_BREAK), 0
    while start < len(text):
        end = text.find(b".", start + SLICE) if start + SLICE < len(text) else -1
        yield text[start:end if end >= 0 else None]
        start = end if end >= 0 else len(text)


def numbered_shards(docs: DataFrame, text_col: str, group_col: str, no_group: str) -> DataFrame:
    """``shard, lang, text, words, counts``: texts as word numbers, with the words and their counts by number."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, open_ = TaskContext.get().partitionId() << 16, {}

        def close(lang: str) -> pa.RecordBatch:
            nonlocal shard
            held = open_.pop(lang)
            text = np.concatenate(held.texts)
            counts = np.bincount(text, minlength=len(held.numbers))
            shard += 1
            return pa.RecordBatch.from_arrays(
                [pa.array([shard]), pa.array([lang]), pa.array([packed(text)]),
                 pa.array([list(held.numbers)], pa.list_(pa.binary())).cast(pa.list_(pa.string())),
                 pa.array([counts], pa.list_(pa.int64()))], ["shard", "lang", "text", "words", "counts"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                for some in slices(text.as_py() or b""):
                    held = open_.setdefault(lang, _Shard())
                    held.add(some)
                    if held.size >= SHARD_WORDS:
                        yield close(lang)
                    elif sum(other.size for other in open_.values()) >= OPEN_WORDS:
                        yield close(max(open_, key=lambda name: open_[name].size))
        for lang in [*open_]:
            yield close(lang)

    return docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit(no_group)).alias("lang"),
                       F.col(text_col).alias("text")) \
        .mapInArrow(number, "shard long, lang string, text binary, words array<string>, counts array<long>")


class PhraseIndex:
    """Bidirectional FM-index of a text of word numbers for phrases of up to ``longest`` words.

    Suffixes and reversed prefixes are sorted by their first ``longest - 1`` words
    only, which is as deep as extensions look.  A phrase is a pair of intervals of
    one size: its places among the sorted suffixes and, reversed, among the
    sorted prefixes.
    """

    def __init__(self, text: np.ndarray, longest: int):
        self.text, self.depth = text, longest - 1
        self.size, self.words = len(text), int(text.max(initial=0)) + 1
        self.side = lru_cache(maxsize=2)(self._side)

    def _side(self, side: int) -> tuple[np.ndarray, np.ndarray]:
        """The word before every sorted suffix (the transform), and all (word, place) pairs of it in order."""
        text, order = self.text[::-1] if side else self.text, np.arange(self.size)
        for ahead in range(self.depth - 1, -1, -1):
            order = order[np.argsort(np.roll(text, -ahead)[order], kind="stable")]
        before = np.roll(text, 1)[order].astype(np.int64)
        return before, np.sort(before * self.size + np.arange(self.size))

    def single_words(self) -> tuple[np.ndarray, np.ndarray]:
        """All words of the text as phrases of one word: the phrases and their intervals."""
        counts = np.bincount(self.text, minlength=self.words)
        start = np.cumsum(counts) - counts
        word = np.flatnonzero(counts)
        word = word[word > 0]
        return word[:, None], np.stack([start[word], start[word], counts[word]], axis=1)

    def extended(self, phrases: np.ndarray, intervals: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
        """Every extension by one word: to the left for ``side`` 0, to the right for 1."""
        before, ranked = self.side(side)
        start, size = intervals[:, side], intervals[:, 2]
        first = np.cumsum(size) - size
        place = np.arange(size.sum()) + np.repeat(start - first, size)
        key, count = np.unique(np.repeat(np.arange(len(start)), size) * self.words + before[place], return_counts=True)
        parent, word = np.divmod(key, self.words)
        # Backward search: where the word's occurrences before the interval end.
        new = np.searchsorted(ranked, word * self.size + start[parent])
        # On the other side the extensions lie in the phrase's own interval, in the order of their words.
        ahead = np.cumsum(count) - count
        other = intervals[parent, 1 - side] + ahead - first[parent]
        real = word > 0
        both = [new, other] if side == 0 else [other, new]
        joined = [word[:, None], phrases[parent]] if side == 0 else [phrases[parent], word[:, None]]
        return np.concatenate(joined, axis=1)[real], np.stack([*both, count], axis=1)[real]


def cut_between(text: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """The text with a separator after every word that is not ``joined`` to the next; words alone go."""
    kept = joined | np.append(False, joined[:-1])
    pairs = np.stack([text, np.zeros_like(text)], axis=1)
    return np.append(pairs[np.stack([kept, kept & ~joined], axis=1)], 0)


def phrase_counts(index: PhraseIndex, shortest: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases of ``shortest`` to ``longest`` words, length by length, with their counts; sides take turns."""
    phrases, intervals = index.single_words()
    for length in range(2, longest + 1):
        phrases, intervals = index.extended(phrases, intervals, length % 2)
        if length >= shortest:
            yield phrases, intervals[:, 2]


def places_of(text: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """Whether one of some phrases of equal length starts at each place of a text."""
    size = int(max(text.max(initial=0), phrases.max(initial=0))) + 1
    known, names = np.unique(phrases[:, 0], return_inverse=True)
    here = text.astype(np.int64)
    for k in range(phrases.shape[1]):
        if k:  # phrases so far and the next word, named anew
            here = np.where(here < 0, -1, here * size + np.append(text[k:], np.zeros(k, text.dtype)))
            known, names = np.unique(names * size + phrases[:, k], return_inverse=True)
        at = np.searchsorted(known, here).clip(max=len(known) - 1)
        here = np.where(known[at] == here, at, -1)
    return here >= 0


COUNTED = "shard long, phrase array<long>, count long"
_COUNTED = pa.schema([("shard", pa.int64()), ("phrase", pa.list_(pa.int64())), ("count", pa.int64())])


def count_in_shard(shard: pa.Table, known: pa.Table, shortest: int, longest: int) -> pa.Table:
    """Counts of a shard's phrases all of whose parts of ``shortest - 1`` words are ``known``.

    ``known`` holds the shard's frequent words, by number, and its frequent phrases
    of that length.  Phrases are lists of words' corpus-wide ids.
    """
    words = known.filter(pc.is_valid(known["number"]))
    phrases = known.filter(pc.equal(pc.list_value_length(known["phrase"]), shortest - 1))
    if not len(shard) or not len(phrases):
        return _COUNTED.empty_table()
    ids, numbers = words["phrase"].combine_chunks().flatten().to_numpy(), words["number"].to_numpy()
    order = np.argsort(ids)
    parts = phrases["phrase"].combine_chunks().flatten().to_numpy()
    parts = numbers[order][np.searchsorted(ids[order], parts)].reshape(-1, shortest - 1)
    text = unpacked(shard["text"][0].as_py())
    starts = places_of(text, parts)
    joined = starts & np.append(starts[1:], False)  # two of them, one word apart, make a longer phrase
    for _ in range(shortest - 2):
        joined[1:] |= joined[:-1]
    by_number = np.zeros(int(numbers.max()) + 1, np.int64)
    by_number[numbers] = ids
    index, tables = PhraseIndex(cut_between(text, joined), longest), []
    for found, counts in phrase_counts(index, shortest, longest):
        lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], by_number[found].ravel())
        tables.append(pa.table([np.full(len(found), shard["shard"][0].as_py()), lists, counts], _COUNTED))
    return pa.concat_tables(tables)


def same(*columns: str) -> WindowSpec:
    """Rows with equal values.

    They are sorted by a hash first, which is compared faster than texts and lists.
    Rows dealt out by these columns before need not carry the hash.
    """
    return Window.partitionBy(F.xxhash64(*columns), *columns)


def frequent_only(counted: DataFrame, least: int) -> DataFrame:
    """Shards' counts with the corpus-wide ``total`` of each phrase, for phrases that reach ``least``."""
    total = F.sum("count").over(same("phrase"))
    return counted.repartition("phrase").withColumn("total", total).where(F.col("total") >= least)


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, text_col: str = "text",
                     group_col: str = "lang", no_group: str = "und") -> tuple[DataFrame, DataFrame]:
    """``lang, length, phrase, total`` of phrases that occur ``least`` times, and ``lang, n``: all word occurrences.

    Letters A-Z are lower-cased.  Phrases have 1 to ``longest`` words and lie
    within pieces between punctuation marks or line ends; overlapping
    occurrences count.  Each language is counted for itself, null as ``no_group``.
    """
    shards = stage(numbered_shards(docs, text_col, group_col, no_group), "numbered-texts")
    words = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("number", "word")) \
        .where("number > 0").select("shard", "lang", "number", "word.words", F.col("word.counts").alias("count"))
    sizes = stage(words.groupBy("lang").agg(F.sum("count").alias("n")), "words-by-language")
    # A word's id is its number in the first shard that has it.
    word, own = same("lang", "words"), F.shiftleft("shard", NUMBER_BITS) + F.col("number")
    totals = words.repartition("lang", "words") \
        .withColumn("total", F.sum("count").over(word)).withColumn("id", F.min(own).over(word))
    known = stage(totals.where(F.col("total") >= least), "frequent-words")
    names = known.where(F.col("id") == own).select("lang", "id", F.col("words").alias("word"), "total")
    numbers = known.select("shard", "number", F.array("id").alias("phrase"))
    texts, parts, found = shards.select("shard", "text").groupBy("shard"), numbers, []
    for shortest in range(2, min(longest, 4) + 1):
        last = longest if shortest == 4 else shortest
        counted = texts.cogroup(parts.groupBy("shard")) \
            .applyInArrow(partial(count_in_shard, shortest=shortest, longest=last), COUNTED)
        if last == longest:
            totals = counted.groupBy("phrase").agg(F.sum("count").alias("total")).where(F.col("total") >= least)
        else:
            frequent = stage(frequent_only(counted, least), "frequent-phrases")
            parts = numbers.unionByName(frequent.select("shard", "phrase"), allowMissingColumns=True)
            totals = frequent.select("phrase", "total").distinct()
        found.append(totals)
    spelled = reduce(DataFrame.unionByName, found).select("phrase", "total", F.posexplode("phrase").alias("at", "id")) \
        .join(names.select("lang", "id", "word"), "id").groupBy("phrase", "total") \
        .agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words")) \
        .select("lang", F.size("words").alias("length"), F.array_join("words.word", " ").alias("phrase"), "total")
    single = names.select("lang", F.lit(1).alias("length"), F.col("word").alias("phrase"), "total")
    return stage(single.unionByName(spelled), "phrases"), sizes


def part(phrase: Column, start: int | Column, length: int | Column) -> Column:
    """Some consecutive words of a phrase."""
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, absorbed: int = 100,
                 text_col: str = "text", group_col: str = "lang", no_group: str = "und") -> DataFrame:
    """The phrases whose words attract each other most: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of ``a`` occurrences is cut in two where its parts, with ``l`` and
    ``r`` occurrences, explain it best; ``score`` is ``floor(1000 a n / (l r))``
    there, with ``n`` words in the language.  A phrase is left out when a longer
    one around it has at least ``absorbed`` percent of its occurrences.  The first
    ``top`` of each language come back, ties by count and phrase.  Null and empty
    texts have no words, repeated rows count again, and an empty table gives no
    rows.  Texts of any length are taken whole.
    """
    phrases, sizes = frequent_phrases(docs, least, longest, text_col, group_col, no_group)
    found = phrases.where("length > 1")
    around = found.where("length > 2").select("lang", F.col("total").alias("around"), F.explode(F.array(
        part(F.col("phrase"), 1, F.col("length") - 1), part(F.col("phrase"), 2, F.col("length") - 1))).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    left = found.join(around, ["lang", "phrase"], "left") \
        .where(F.coalesce(100 * F.col("around") < absorbed * F.col("total"), F.lit(True)))
    cuts = left.select("lang", "phrase", "length", F.col("total").alias("a"),
                       F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")) \
        .withColumn("left", part(F.col("phrase"), 1, F.col("k"))) \
        .withColumn("right", part(F.col("phrase"), F.col("k") + 1, F.col("length") - F.col("k")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("total").alias(name)), ["lang", side])
    exact = F.expr("(cast(1000 as decimal(4,0)) * cast(a as decimal(17,0)) * cast(n as decimal(15,0)))"
                   " div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    best = cuts.join(sizes, "lang").withColumn("score", exact.cast("long")) \
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

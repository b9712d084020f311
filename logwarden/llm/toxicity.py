"""Toxicity by a weighted finite-state grammar over clauses.

A lexicon turns words into classes: insults, threats, people addressed,
negations, verbs of speech, and marks that end a clause or a sentence.  Four
small transducers are composed into one: negation takes the edge off what
follows in the clause, reported speech off what follows in the sentence, a
person addressed sharpens it, and the last one gives each clause the gravest
thing found in it.  A document's score is a weighted sum over its matched
clauses, turned into a probability.

Insults differ by language and community, so their stems are learned from
labelled texts, beside a short list of common ones; so are the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts that stems and weights are learned from, at most.
TRAINING_TEXTS = 6_000
#: Learned stems have this many letters at least and tell toxic texts from others this surely.
SHORTEST_STEM, LEAST_TEXTS, LEAST_SHARE = 4, 7, 0.8

TOKEN = regex.compile(r"\p{L}+(?:'\p{L}+)?|[.!?\n,;:]")

#: Common insults in English, German, French and Spanish.
INSULTS = """idiot idiots moron morons stupid loser losers scum trash worthless pathetic disgusting dumb fool clown
bastard jerk imbecile retard dummkopf trottel abschaum arschloch wertlos erbärmlich crétin imbécile connard ordure
minable salaud estúpido imbécil escoria basura inútil patético""".split()
#: Words of violence.
THREATS = """kill hurt beat destroy stab shoot strangle murder töten umbringen verprügeln tuer frapper égorger matar
golpear destruir""".split()
#: People addressed or spoken of.
TARGETS = """you your you're he she they them him her du dich ihr euch sie er tu toi vous il elle ils tú usted ustedes
él ella ellos""".split()
NEGATIONS = "not no never isn't aren't wasn't don't won't nobody nicht kein keine nie pas jamais aucun no nunca jamás".split()
#: Verbs that report what somebody else said.
REPORTS = """said says wrote writes called calls claimed quoted shouted sagte schrieb nannte a-dit disait écrivit dijo
escribió llamó""".split()

#: What a clause can hold, from the mildest to the gravest, with the weight that is expected of it.
FOUND = {"denied": 0.3, "reported": 0.7, "insult": 2.0, "aimed insult": 2.5, "threat": 2.0, "aimed threat": 3.0}
KINDS = list(FOUND)
_END = {"clause", "sentence"}


@dataclass
class Transducer:
    """A finite-state transducer: ``moves`` maps (state, symbol) to (next state, symbol put out).

    What is not listed leaves the state and passes the symbol on.
    """

    start: str
    moves: Mapping[tuple[str, str], tuple[str, str | None]] = field(default_factory=dict)

    def step(self, state: str, symbol: str | None) -> tuple[str, str | None]:
        return self.moves.get((state, symbol), (state, symbol)) if symbol else (state, None)


def _gravest() -> Transducer:
    """Holds back the gravest find of a clause until the clause ends."""
    moves = {}
    for held in ["nothing", *KINDS]:
        for kind in KINDS:
            graver = held == "nothing" or KINDS.index(kind) > KINDS.index(held)
            moves[held, kind] = (kind if graver else held, None)
        moves |= {(held, end): ("nothing", None if held == "nothing" else held) for end in _END}
        moves |= {(held, other): (held, None) for other in ("target", "report", "negation")}
        moves[held, "target"] = {"insult": "aimed insult", "threat": "aimed threat"}.get(held, held), None
    return Transducer("nothing", moves)


GRAMMAR = [
    Transducer("plain", {("plain", "negation"): ("denying", None), ("denying", "insult"): ("denying", "denied"),
                         ("denying", "threat"): ("denying", "denied")}
               | {("denying", end): ("plain", end) for end in _END}),
    Transducer("direct", {("direct", "report"): ("telling", None), ("telling", "sentence"): ("direct", "sentence"),
                          ("telling", "insult"): ("telling", "reported"), ("telling", "threat"): ("telling", "reported")}),
    Transducer("nobody", {("nobody", "target"): ("somebody", "target"), ("somebody", "insult"): ("somebody", "aimed insult"),
                          ("somebody", "threat"): ("somebody", "aimed threat")}
               | {("somebody", end): ("nobody", end) for end in _END}),
    _gravest(),
]
SYMBOLS = ["insult", "threat", "target", "negation", "report", "clause", "sentence"]


def composed(grammar: list[Transducer] = GRAMMAR) -> list[list[tuple[int, int]]]:
    """The transducers as one: for each state and symbol number the next state and the kind put out, or -1."""
    start = tuple(t.start for t in grammar)
    numbers, table = {start: 0}, []
    for states in (waiting := [start]):
        row = []
        for symbol in SYMBOLS:
            after = []
            for transducer, state in zip(grammar, states):
                state, symbol = transducer.step(state, symbol)
                after.append(state)
            if tuple(after) not in numbers:
                numbers[tuple(after)] = len(numbers)
                waiting.append(tuple(after))
            row.append((numbers[tuple(after)], KINDS.index(symbol) if symbol else -1))
        table.append(row)
    return table


class Lexicon(dict):
    """Symbol number of a word or mark, None for words without a class; remembers words it has seen."""

    LISTS = {"insult": INSULTS, "threat": THREATS, "target": TARGETS, "negation": NEGATIONS, "report": REPORTS,
             "clause": ",;:", "sentence": ".!?\n"}

    def __init__(self, stems: frozenset[str]):
        self.stems = stems
        self.listed = {word: SYMBOLS.index(name) for name, words in self.LISTS.items() for word in words}
        self.update(self.listed)

    def __missing__(self, word: str) -> int | None:
        found = 0 if any(word[:k] in self.stems for k in range(SHORTEST_STEM, min(len(word), 40) + 1)) else None
        if len(self) > 200_000:
            self.clear()
            self.update(self.listed)
        if len(word) <= 40:
            self[word] = found
        return found


def matched_clauses(text: str, lexicon: Lexicon, table: list[list[tuple[int, int]]]) -> list[int]:
    """How many clauses of a text hold each kind of find."""
    counts, state = [0] * len(KINDS), 0
    symbols = [s for s in map(lexicon.__getitem__, (m[0] for m in TOKEN.finditer(text.lower()))) if s is not None]
    if 0 in symbols or 1 in symbols:
        for symbol in [*symbols, SYMBOLS.index("sentence")]:
            state, kind = table[state][symbol]
            if kind >= 0:
                counts[kind] += 1
    return counts


def with_clauses(docs: DataFrame, stems: frozenset[str]) -> DataFrame:
    """Rows of ``id, text`` and further columns with ``clauses`` in the place of the text."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, table = Lexicon(stems), composed()
        for batch in batches:
            counts = [matched_clauses(t.as_py() or "", lexicon, table) for t in batch.column("text")]
            yield batch.drop_columns("text").append_column("clauses", pa.array(counts, pa.list_(pa.int32())))

    rest = docs.drop("text")
    return docs.mapInArrow(match, ", ".join(f"{c} {t}" for c, t in rest.dtypes) + ", clauses array<int>")


def learned_stems(training: DataFrame) -> frozenset[str]:
    """Word stems that hardly occur outside toxic texts, from rows ``text, toxic``.

    Each text counts once for a stem, by the two words where it first occurs
    there; so copies of a text count as one, and words met in harmless texts are
    harmless there.  Of stems that grow into one another
    with the same texts only the longest stays.
    """
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                words, places = regex.findall(r"\p{L}+", (text.as_py() or "").lower()), {}
                for before, word in zip(["", *words], words):
                    for k in range(SHORTEST_STEM, min(len(word), 40) + 1):
                        places.setdefault(word[:k], f"{before} {word}"[:80])
                yield pa.RecordBatch.from_arrays([pa.array(places.keys(), pa.string()), pa.array(places.values(), pa.string()),
                                                  pa.array([toxic] * len(places), pa.int32())], ["stem", "place", "toxic"])

    counted = training.mapInArrow(spell, "stem string, place string, toxic int") \
        .groupBy("stem", F.xxhash64("place").alias("place")).agg(F.min("toxic").alias("toxic")) \
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all"))
    sure = counted.where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") >= LEAST_SHARE * F.col("all")))
    texts = {r["stem"]: r["toxic"] for r in sure.select("stem", "toxic").collect()}
    return frozenset(texts) - {stem[:-1] for stem, toxic in texts.items() if texts.get(stem[:-1]) == toxic}


def strengths(clauses: np.ndarray) -> np.ndarray:
    """Matched clauses as inputs of the score: one, two, four, ... clauses are one step more each."""
    return np.log2(1 + clauses)


@dataclass(frozen=True)
class Model:
    """Stems of insults, the weight of each kind of find and the score of nothing found, as log odds."""

    stems: frozenset[str]
    weights: tuple[float, ...]
    bias: float


def fit_weights(clauses: np.ndarray, toxic: np.ndarray, count: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights and bias of a logistic model, held near what :data:`FOUND` expects."""
    x = np.column_stack([strengths(clauses), np.ones(len(clauses))])
    expected = np.array([*FOUND.values(), -3.0])
    weights = expected.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (toxic - count * p) - (weights - expected)
        weights = weights + np.linalg.solve((x.T * (count * p * (1 - p))) @ x + np.eye(x.shape[1]), slope).clip(-2, 2)
    return weights


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> Model:
    """Learn from the labelled documents, from :data:`TRAINING_TEXTS` of them if there are more.

    Null labels and null ids are left out.  Without labels the listed words and
    expected weights hold.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna() \
        .orderBy(F.xxhash64("id"), "toxic").limit(TRAINING_TEXTS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The chosen labels are a bounded number of small rows.
    training = texts.join(F.broadcast(chosen), "id").select("text", "toxic").checkpoint()
    stems = learned_stems(training)
    rows = with_clauses(training, stems).groupBy("clauses").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")) \
        .orderBy("clauses").collect()
    table = np.array([[*r["clauses"], r["toxic"], r["all"]] for r in rows], np.float64).reshape(-1, len(KINDS) + 2)
    weights = fit_weights(table[:, :-2], table[:, -2], table[:, -1])
    return Model(stems, tuple(weights[:-1].tolist()), float(weights[-1]))


def toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score, clauses`` for every document: how likely it is toxic, and its matched clauses by kind.

    Whole texts are read, in one pass without a shuffle.  Null and empty texts
    hold no clause and get the score of nothing found; repeated rows are scored
    one by one, and an empty table gives no rows.
    """
    found = with_clauses(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), model.stems)
    odds = sum((F.lit(w) * F.log2(1 + F.col("clauses")[i]) for i, w in enumerate(model.weights)), F.lit(model.bias))
    return found.select("id", (1 / (1 + F.exp(-odds))).alias("score"), "clauses")

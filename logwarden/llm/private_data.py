"""Finding personal data with patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers
that pass their checks.  People also write the same data in forms that no
pattern accepts, such as a phone number without its plus sign.  A conditional
random field labels these: its nodes are the number groups and address-like
words of a document, neighbours share a potential, and so do a match and all
distant nodes that repeat its digits or address.  What the patterns found is observed, and
loopy message passing carries it to the repeats, so one document labels one
thing one way.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Groups of seven or more digits, in whatever way they are written.  What follows is tested after the match:
#: in the pattern, a long group that ends in a letter would be tried again from each of its digits.
NUMBER = re.compile(r"(?<![A-Za-z0-9])\+?[0-9](?:[ ().-]{0,2}[0-9]){6,}+")
LETTER_OR_DIGIT = re.compile(r"[A-Za-z0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
#: Documents that the potentials are estimated on, at most.
TRAINING_DOCUMENTS = 20_000
#: Characters between nodes that still count as neighbours.
NEAR = 40
#: Rounds of message passing.
ROUNDS = 8


def emails(text: str) -> Iterator[tuple[int, int, bool]]:
    """Spans around each @, without overlap, and whether they are whole e-mail addresses."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = at - len(before) + len(before.rstrip(LOCAL))
        match = DOMAIN.match(text, at + 1) if start < at else None
        if start < at:
            yield start, match.end() if match else at + 1, match is not None
        free = match.end() if match else at + 1
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def pattern_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Checked matches as ``start, kind, end`` in order, and those that failed their check."""
    found, failed = [], []
    for start, end, whole in emails(text) if "@" in text else ():
        (found if whole else failed).append((start, 0, end))
    if any(digit in text for digit in "0123456789"):
        for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
            for match in pattern.finditer(text) if kind != 3 or "+" in text else ():
                digits = NOT_DIGIT.sub("", match[0])
                if kind == 1:
                    parts = [p.lstrip("0") for p in match[0].split(".")]
                    good = all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
                elif kind == 2:
                    good = 12 <= len(digits) <= 19 and passes_luhn(digits)
                else:
                    good = 9 <= len(digits) <= 15
                if good or kind != 2 or len(digits) >= 12:
                    (found if good else failed).append((match.start(), kind, match.end()))
    return sorted(found), sorted(failed)


#: Labels of the random field: the kinds, then "not personal".
NONE = len(KINDS)
LABELS = NONE + 1
#: Shapes of nodes: an address, or a number by its digits up to 20.
SHAPES = 21


def nodes_of(text: str, found: list, failed: list) -> list[tuple[int, int, int, int, str]]:
    """Nodes of one document in order: start, end, observed label or -1, shape, and what repeats share.

    Numbers are alike when their last seven digits agree, addresses when the
    part before the @ does.  Failed matches are observed as not personal, except
    cut-off addresses and repeats of a match, which are left open: a phone number
    without its plus sign can look like a wrong card number.  Those that overlap
    a match are no nodes of their own.
    """
    nodes, matched = [], set()
    starts, reach = [start for start, _, _ in found], list(accumulate((end for _, _, end in found), max))
    for spans, good in ((found, True), (failed, False)):
        for start, kind, end in spans:
            before = bisect_left(starts, end)
            if not good and before and reach[before - 1] > start:
                continue
            digits = NOT_DIGIT.sub("", text[start:end])
            alike = text[start:end].partition("@")[0].lower() if kind == 0 else digits[-7:]
            if good:
                matched.add(alike)
            label = kind if good else -1 if kind == 0 or alike in matched else NONE
            nodes.append((start, end, label, 0 if kind == 0 else min(len(digits), SHAPES - 1), alike))
    nodes.sort()
    known, i, open_ = nodes, 0, []
    for match in NUMBER.finditer(text) if any(n[2] != NONE for n in known) else ():
        if LETTER_OR_DIGIT.match(text, match.end()):
            continue
        while i < len(known) and known[i][1] <= match.start():
            i += 1
        if i == len(known) or known[i][0] >= match.end():
            digits = NOT_DIGIT.sub("", match[0])
            open_.append((*match.span(), -1, min(len(digits), SHAPES - 1), digits[-7:]))
    return sorted(nodes + open_)


def is_match(node: tuple[int, int, int, int, str]) -> bool:
    """Whether a pattern found the node to be personal."""
    return 0 <= node[2] < NONE


def edges_of(nodes: list) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Edges between neighbours, and from one node to all that repeat it: the first match among them, if any."""
    near = [(i, i + 1) for i in range(len(nodes) - 1) if nodes[i + 1][0] - nodes[i][1] <= NEAR]
    hubs: dict[str, int] = {}
    for i, node in enumerate(nodes):
        if node[4] not in hubs or (is_match(node) and not is_match(nodes[hubs[node[4]]])):
            hubs[node[4]] = i
    return near, [(hubs[node[4]], i) for i, node in enumerate(nodes) if hubs[node[4]] != i]


def fit_potentials(docs: DataFrame, id_col: str, text_col: str, most: int = TRAINING_DOCUMENTS) -> dict[str, np.ndarray]:
    """Log potentials of shapes, neighbours and repeats, estimated piecewise from what the patterns find.

    Uses at most ``most`` documents, picked by the hash of their id.
    """
    chosen = docs.select(F.col(id_col).alias("chosen")).where("chosen is not null").distinct() \
        .orderBy(F.xxhash64("chosen")).limit(most)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .join(F.broadcast(chosen), F.col("id") == F.col("chosen"), "left_semi").select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or ""
                nodes = nodes_of(text, *pattern_spans(text))
                seen.update(("shape", n[3], n[2] if n[2] >= 0 else NONE, n[2] >= 0) for n in nodes)
                for name, edges in zip(("near", "skip"), edges_of(nodes)):
                    seen.update((name, nodes[i][2], nodes[j][2], True) for i, j in edges
                                if nodes[i][2] >= 0 and nodes[j][2] >= 0)
        rows = [(*key, n) for key, n in seen.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["piece", "a", "b", "observed", "n"])

    counts = texts.mapInArrow(count, "piece string, a long, b long, observed boolean, n long") \
        .groupBy("piece", "a", "b", "observed").agg(F.sum("n").alias("n")).collect()
    shape = np.full((SHAPES, LABELS), 0.5)
    pairs = {"near": np.full((LABELS, LABELS), 5.0), "skip": np.full((LABELS, LABELS), 0.5)}
    pairs["skip"] += 5 * np.eye(LABELS)  # repeats agree unless the corpus says otherwise
    for piece, a, b, observed, n in counts:
        if piece == "shape":
            shape[a, b] += n
        else:
            pairs[piece][a, b] += n
            pairs[piece][b, a] += n
    # A form that no pattern accepts is not personal by itself: only its neighbours and repeats can say so.
    shape[:, NONE] += 9 * shape[:, :NONE].sum(axis=1)
    out = {"shape": np.log(shape / shape.sum(axis=1, keepdims=True))}
    for piece, table in pairs.items():
        share = table.sum(axis=1) / table.sum()
        out[piece] = np.log(table / table.sum() / np.outer(share, share))
    return out


def infer(nodes: list, potentials: dict[str, np.ndarray]) -> np.ndarray:
    """Label probabilities of each node by loopy sum-product message passing."""
    own = potentials["shape"][[n[3] for n in nodes]].copy()
    label = np.array([n[2] for n in nodes])
    near, skip = edges_of(nodes)
    # What repeats a match is judged by the match, not by its own form.
    own[[i for hub, i in skip if is_match(nodes[hub])]] = 0.0
    seen = np.flatnonzero(label >= 0)
    own[seen] = -50.0
    own[seen, label[seen]] = 0.0
    ends = np.array(near + skip, np.int64).reshape(-1, 2)
    table = np.stack([potentials["near"]] * len(near) + [potentials["skip"]] * len(skip)) \
        if len(ends) else np.empty((0, LABELS, LABELS))
    source, target = np.concatenate([ends, ends[:, ::-1]]).T
    table = np.concatenate([table, table.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(ends))
    sent = np.zeros((len(source), LABELS))
    for _ in range(ROUNDS):
        belief = own.copy()
        np.add.at(belief, target, sent)
        new = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + table, axis=1)
        sent = 0.5 * sent + 0.5 * (new - new.max(axis=1, keepdims=True))
    belief = own.copy()
    np.add.at(belief, target, sent)
    belief = np.exp(belief - belief.max(axis=1, keepdims=True))
    return belief / belief.sum(axis=1, keepdims=True)


def private_spans(text: str, potentials: dict[str, np.ndarray]) -> list[tuple[int, int, int, bool]]:
    """Spans of personal data in order: start, kind, end, and whether a pattern found it."""
    found, failed = pattern_spans(text)
    spans = [(*span, True) for span in found]
    if found:
        nodes = nodes_of(text, found, failed)
        if any(n[2] < 0 for n in nodes):
            for node, chance in zip(nodes, infer(nodes, potentials)):
                if node[2] < 0 and chance.argmax() != NONE and chance.max() > 0.5:
                    spans.append((node[0], int(chance.argmax()), node[1], False))
            spans.sort()
    return spans


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` of every document.

    ``spans`` is an array of ``kind, start, end, by_pattern`` in order of start and
    then kind; positions count characters, the end excluded.  Null texts count
    as empty, repeated rows are searched one by one, other columns are ignored.
    """
    potentials = fit_potentials(docs, id_col, text_col)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])

    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": s, "end": e, "by_pattern": base}
                          for s, k, e, base in private_spans(t.as_py() or "", potentials)] for t in texts],
                        pa.list_(span))

    found = F.arrow_udf(find, "array<struct<kind:string,start:int,end:int,by_pattern:boolean>>")
    return docs.select(F.col(id_col).alias("doc_id"), found(F.col(text_col)).alias("spans"))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text_col`` replaced by its kind in brackets.

    Overlapping spans become one, named for the first.  Null texts stay null.
    """
    potentials = fit_potentials(docs, id_col, text_col)

    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([None if not t.is_valid else without(t.as_py(), private_spans(t.as_py(), potentials))
                         for t in texts], pa.string())

    return docs.withColumn(text_col, F.arrow_udf(clean, "string")(F.col(text_col)))


def without(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """``text`` with each span replaced by its kind."""
    parts, done = [], 0
    for start, kind, end, _ in spans:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])

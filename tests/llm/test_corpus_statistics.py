"""Clusters, collocations and toxicity against plain Python versions on small made-up rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logwarden.llm import collocations, sharded_lloyd, toxicity
from tests.llm.rows import documents, odd_documents

SEPARATOR = re.compile(r"[.,;:!?\x0A-\x0D]")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_clusters_equal_plain_rounds(spark):
    random_ = np.random.default_rng(4)
    points = random_.standard_normal((700, 6)) + 4 * random_.integers(0, 3, (700, 1))
    rows = [(i, v.astype(np.float32).tolist(), i) for i, v in enumerate([*points, points[0], points[0]])]
    odd = [(-1, None, 1), (-2, [1.0] * 5, 1), (-3, [None] + [1.0] * 5, 1), (-4, [float("nan")] * 6, 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster int").repartition(5)
    found, centroids = sharded_lloyd.cluster(df, k=4, rounds=5, dims=6, blocks=4)
    whole = {i: np.floor(1024 * np.array(v, np.float64)).astype(int) for i, v, _ in rows}
    order = sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    table, middle = np.stack([whole[i] for i in order]), np.stack([whole[i] for i in order[:4]])
    for turn in range(6):
        distance = ((table[:, None] - middle) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        for c in set(nearest.tolist()) if turn < 5 else ():
            middle[c] = table[nearest == c].sum(axis=0) // (nearest == c).sum()
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == \
        {i: (c, d) for i, c, d in zip(order, nearest.tolist(), distance.min(axis=1).tolist())}
    assert {r.cluster: r.centroid for r in centroids.collect()} == dict(enumerate(middle.tolist()))


def test_clusters_of_few_or_no_vectors(spark):
    df = spark.createDataFrame([(None, [1.0, 2.0]), (7, [3.0, 4.0])], "vec_id long, embedding array<double>")
    found, centroids = sharded_lloyd.cluster(df, dims=2, blocks=2)
    assert sorted(r.distance for r in found.collect()) == [0, 0] and centroids.count() == 2
    found, centroids = sharded_lloyd.cluster(df.limit(0), dims=2)
    assert found.count() == centroids.count() == 0
    with pytest.raises(ValueError):
        sharded_lloyd.scaled(np.array([1e9]), 1024)


def plain_collocations(rows, least, longest, top):
    """The same definition, phrase by phrase."""
    count, size, out = Counter(), Counter(), []
    for lang, text in rows:
        for piece in SEPARATOR.split((text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang or "und"] += len(words)
            count.update((lang or "und", tuple(words[i:i + k])) for k in range(1, longest + 1)
                         for i in range(len(words) - k + 1))
    known = {key: n for key, n in count.items() if n >= least and len(key[1]) > 1}
    covered = {(lang, p[i:j]) for (lang, p), n in known.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) and n >= known[lang, p[i:j]]}
    for lang in size:
        ranked = []
        for (_, p), a in ((key, n) for key, n in known.items() if key[0] == lang and key not in covered):
            score, k = min((1000 * a * size[lang] // (count[lang, p[:k]] * count[lang, p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), count[lang, p[:k]], count[lang, p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, size[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def test_collocations_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SLICE", 50)  # texts are cut at breaks; no phrase is lost
    random.seed(2)
    words = ["New", "york", "city", "of", "the", "é", "漢字", "a.b", "x\x1cy"]
    rows = [(i, random.choice(["en", "de", None]),
             "".join(random.choice(words) + random.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(60)))
            for i in range(80)]
    rows += [(90, "en", None), (91, "fr", ""), (92, "en", " ... "), (93, "en", "new york city " * 400), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(6)
    want = plain_collocations([r[1:] for r in rows], least=12, longest=5, top=40)
    got = sorted(tuple(r) for r in collocations.collocations(docs, least=12, longest=5, top=40).collect())
    assert len(want) > 60 and got == want


def test_phrase_index_extends_to_both_sides():
    text = np.array([1, 2, 1, 2, 3, 0, 2, 1, 2, 3, 3, 0])
    index = collocations.PhraseIndex(text, 4)
    got = {tuple(p): n for phrases, counts in collocations.phrase_counts(index, 2, 4)
           for p, n in zip(phrases.tolist(), counts.tolist())}
    want = Counter(tuple(text[i:i + k].tolist()) for k in (2, 3, 4) for i in range(len(text) - k + 1)
                   if 0 not in text[i:i + k])
    assert got == want


def test_grammar_judges_clauses_not_words():
    lexicon, table = toxicity.Lexicon(frozenset()), toxicity.composed()

    def found(text):  # insults made up for the test
        return {k: n for k, n in zip(toxicity.KINDS, toxicity.matched_clauses(text, lexicon, table)) if n}

    assert found("What an idiot.") == {"insult": 1}
    assert found("You are an idiot, and a moron.") == {"aimed insult": 1, "insult": 1}
    assert found("That is not stupid") == {"denied": 1}
    assert found("They wrote: what a loser!\nWhat a loser!") == {"reported": 1, "insult": 1}
    assert found("I will hurt you") == {"aimed threat": 1}
    assert found("idiot idiot moron") == {"insult": 1}
    assert found("You said nothing, the weather is fine.") == found("") == {}


def test_toxic_words_are_learned_from_labels(spark):
    random.seed(5)
    plain = [f"{a}{b}" for a in ("so", "la", "mi", "re", "do", "fa") for b in ("nati", "tiko", "kobe", "bexu", "xuna")]

    def text(toxic):
        words = random.choices(plain, k=40)
        for _ in range(3 if toxic else 0):
            words.insert(random.randrange(40), random.choice(["zorgling", "zorglers", "quaxic"]))  # made-up insults
        return " ".join(words) + "."

    rows = [(i, text(i % 5 == 0), "s") for i in range(400)]
    docs = documents(spark, rows + [(1000 + i, rows[1][1], "s") for i in range(30)])  # copies of a clean text
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")).where("doc_id < 300")
    model = toxicity.fit(docs, labels)
    assert {stem[:4] for stem in model.stems} == {"zorg", "quax"}
    scores = {r.id: r.score for r in toxicity.toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 5 == 0) for i in range(300, 400))


def test_toxicity_of_odd_rows(spark):
    odd = odd_documents(spark)
    model = toxicity.fit(odd, odd.select("doc_id", F.lit(None).cast("int").alias("toxic")))
    rows = toxicity.toxicity(odd, model).collect()
    assert len(rows) == odd.count() and all(0 <= r.score < 0.7 for r in rows)
    assert toxicity.toxicity(odd.limit(0), model).count() == 0


def test_held_out_labels_are_predicted(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit(docs, labels.where("doc_id % 3 > 0"))
    judged = toxicity.toxicity(docs.where("doc_id % 3 = 0"), model).join(labels, F.col("id") == F.col("doc_id")).collect()
    caught = np.mean([r.score >= 0.7 for r in judged if r.toxic])
    wrong = np.mean([r.score >= 0.7 for r in judged if not r.toxic])
    assert caught > 0.8 and wrong < 0.01

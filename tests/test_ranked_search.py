"""Ranked search through the word index, against scores computed document by document."""

import json
import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from logwarden.operators.fulltext import add_to_index, best_matches, ranked_search
from logwarden.operators.records import archive_documents
from logwarden.plans.common import log_records
from logwarden.plans.dashboards import ARCHIVED_AT, RANKED_SEARCHES, ranked_archive_search
from tests.helpers import topic

WORD = re.compile(r"\w+(?:\.\w+)*")


def words(text):
    return WORD.findall(text.lower())


def plain_search(documents, searches, limit=100):
    """Every document's score, in plain Python; ``documents`` are (partition, offset, text)."""
    held = {}
    for partition, offset, doc in documents:
        values = json.JSONDecoder(strict=False).raw_decode(doc.strip())[0].values()
        held[partition, offset] = Counter(w for v in values if isinstance(v, str) for w in words(v))
    mean = sum(sum(c.values()) for c in held.values()) / len(held)
    out = {}
    for number, search in enumerate(searches, 1):
        scores = Counter()
        for word in dict.fromkeys(words(search)):
            having = [place for place, c in held.items() if word in c]
            weight = math.log(1 + (len(held) - len(having) + 0.5) / (len(having) + 0.5))
            for place in having:
                times, length = held[place][word], sum(held[place].values())
                scores[place] += weight * times / (times + 1.2 * (0.25 + 0.75 * length / mean))
        best = sorted((-round(s, 6), place) for place, s in scores.items())[:limit]
        out |= {(number, rank): (place, -score) for rank, (score, place) in enumerate(best, 1)}
    return out


def check(found, documents, searches):
    want, doc = plain_search(documents, searches), {(p, o): d for p, o, d in documents}
    assert len(found) == len(want) > 0
    for r in found:
        place, score = want[r.search, r.rank]
        assert (r.partition, r.offset) == place and abs(r.score - score) < 2e-6 and r.doc == doc[place]


def test_saved_searches_equal_plain_scores(spark, data_root):
    for folder in ("sf0.01", "odd"):
        raw = log_records(spark, f"{data_root}/{folder}").where("partition is not null")
        documents = archive_documents(raw, F.lit(ARCHIVED_AT).cast("timestamp")).select("partition", "offset", "doc")
        check(ranked_archive_search(spark, f"{data_root}/{folder}").collect(), documents.collect(), RANKED_SEARCHES)


def test_new_documents_join_the_index_and_old_parts_stay(spark, tmp_path):
    # Made-up messages; the second delivery changes how rare words are.
    raw = topic(spark, [{"user": "Ana", "message": "needle.x needle_y ÄRGER", "n": 7, "user ": "b"}, "plain needle.x",
                        '{"a":"gone","a":"kept kept"}', {"message": "x" * 50}, "[1]", {}, {"message": "kept needle.x"}])
    archive = archive_documents(raw, F.lit(ARCHIVED_AT).cast("timestamp")).persist()
    index, searches = str(tmp_path / "index"), ["needle.x kept", "ärger", "gone absent"]
    assert best_matches(spark, index, "needle.x").count() == 0
    add_to_index(archive.where("offset < 4"), index, 0)
    files = {p: p.stat().st_mtime_ns for p in Path(index).rglob("*.parquet")}
    add_to_index(archive.where("offset >= 4"), index, 1)
    add_to_index(archive.where("offset >= 4"), index, 1)  # a retried part replaces itself
    assert files.items() <= {p: p.stat().st_mtime_ns for p in Path(index).rglob("*.parquet")}.items()
    found = ranked_search(archive, index, searches).collect()
    check(found, archive.select("partition", "offset", "doc").collect(), searches)
    assert {r.search for r in found} == {1, 2}


def test_each_task_writes_the_sorted_postings_of_its_documents(spark, tmp_path):
    raw = topic(spark, [{"message": f"b a b number{n % 7} a b"} for n in range(60)])  # made-up messages
    archive = spark.createDataFrame(archive_documents(raw).select("partition", "offset", "doc").collect()).repartition(3)
    add_to_index(archive, str(tmp_path), 0)
    add_to_index(archive.where("false"), str(tmp_path), 1)
    files = [spark.read.parquet(str(p)).collect() for p in (tmp_path / "postings" / "part=0").glob("*.parquet")]
    assert len(files) == 3 and all([r.word for r in rows] == sorted(r.word for r in rows) for rows in files)
    assert sum(len({r.offset for r in rows}) for rows in files) == 60
    assert {(r.word, r.times, r.length) for rows in files for r in rows} == \
        {("a", 2, 6), ("b", 3, 6)} | {(f"number{n}", 1, 6) for n in range(7)}
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/totals").collect())) == [(0, 0, 1), (60, 360, 0)]


def test_a_search_filters_the_index_by_word(spark, data_root, tmp_path):
    raw = log_records(spark, f"{data_root}/sf0.001")
    add_to_index(archive_documents(raw), str(tmp_path), 0)
    plan = spark.read.parquet(f"{tmp_path}/postings").where("word = 'root' or word = 'sshd'") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(EqualTo(word,root),EqualTo(word,sshd))]" in plan

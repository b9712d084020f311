"""Text operators against plain Python versions on small made-up documents."""

import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from logwarden.llm import mixing, packing, passage_dedup, private_data, quality, sharding, simhash_dedup, token_counts
from tests.llm.rows import documents, odd_documents, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")

OPERATORS = {
    "passages": passage_dedup.without_repeated_passages,
    "private": private_data.find_private_data,
    "redact": private_data.redact,
    "simhash": simhash_dedup.near_duplicates,
    "taken": lambda d: mixing.words_taken(d, [1, 2, 3]),
    "shards": sharding.shard_by_bytes,
    "pack": packing.pack,
    "tokens": token_counts.token_counts,
    "quality": lambda d: quality.select_documents(d, d.select("doc_id")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    odd = odd_documents(spark)
    rows = OPERATORS[name](odd).collect()
    assert len(rows) >= odd.count()
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_repeated_passages_equal_brute_force(spark):
    seen, want = set(), {}
    for doc, text, _ in sorted(texts()):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone |= set(range(i, i + 20))
            seen.add(window)
        want[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    got = passage_dedup.without_repeated_passages(documents(spark).repartition(5)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == want


def test_simhash_groups_equal_brute_force(spark):
    prints = {}
    for doc, text, _ in texts():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {doc: doc for doc in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    got = simhash_dedup.near_duplicates(documents(spark)).collect()
    assert {r.doc_id: (r.simhash % (1 << 64), r.component_id) for r in got} == \
        {doc: (prints[doc], group[doc]) for doc in prints}
    kept = simhash_dedup.keep_one_of_each_group(odd_documents(spark)).collect()
    assert {r.doc_id for r in kept if r.doc_id is not None} == set(group.values())
    assert max(Counter(r.doc_id for r in kept).values()) == 1


def test_dense_list_of_fingerprints_is_joined_through_its_links():
    chain = np.array([0, 3, 15, 63, 1 << 12 | 63], np.int64)  # each two bits or fewer from the next
    alone = np.array([0xFF00], np.int64)
    members, roots = simhash_dedup.local_roots(np.concatenate([chain, alone]), 2)
    assert dict(zip(members.tolist(), roots.tolist())) == {**dict.fromkeys(chain.tolist(), 0), 0xFF00: 0xFF00}


def test_tokens_and_packing_agree_with_the_library(spark):
    library = Tokenizer.from_file(PATH)
    ids = {doc: library.encode(text or "", add_special_tokens=False).ids for doc, text, _ in texts()}
    counts = token_counts.token_counts(documents(spark)).collect()
    assert {r.doc_id: r.n_tokens for r in counts} == {doc: len(x) for doc, x in ids.items()}
    packed = packing.pack(documents(spark), max_tokens=512).collect()
    used = defaultdict(int)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 512
    length = Counter()
    for r in packed:
        length[r.doc_id] += r.length
        part = [*ids[r.doc_id], 1][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    assert length == {doc: len(x) + 1 for doc, x in ids.items()}
    assert len(used) <= sum(length.values()) / 512 + 2


def test_text_without_spaces_is_not_remembered():
    random = np.random.default_rng(6)
    lines = ["".join(map(chr, random.integers(0x4E00, 0x9FA5, 2000))) for _ in range(200)]
    texts_ = pa.array([*lines, "a few words", None, "<|endoftext|>'s\u3000it's\t1\x1c2"])
    library = Tokenizer.from_file(PATH)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts_.to_pylist()]
    assert token_counts.count_texts(texts_, PATH).tolist() == [len(x) for x in want]
    assert [np.frombuffer(x, "<u4").tolist() for x in packing.token_ids(texts_, PATH, 1)] == [[*x, 1] for x in want]
    for memory in (token_counts._counter(PATH).counts, packing._ids(PATH).ids):
        assert max(map(len, memory)) <= token_counts.REMEMBERED_LENGTH


def test_packing_keeps_all_three_capacities():
    lengths = np.array([30, 30, 20, 20, 10, 10, 5, 5, 5])
    sequence, _ = packing.best_fit(lengths, max_tokens=60, max_docs=3, max_cost=1500)
    for s in set(sequence):
        part = lengths[sequence == s]
        assert part.sum() <= 60 and len(part) <= 3 and (part**2).sum() <= 1500


def test_mix_meets_its_targets(spark):
    docs = documents(spark)
    rows = mixing.words_taken(docs, [1, 2, 3]).join(docs.select("doc_id", "source"), "doc_id").collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.target <= 3 * r.source_size
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    mixed = mixing.mixed(docs, [1, 2, 3], cut_above=0)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text or "")) for r in mixed.collect()) == sum(taken.values())


def test_mix_targets_share_the_excess_of_full_sources(spark):
    docs = documents(spark, [(i, "w " * n, s) for i, (n, s) in enumerate(
        [(100, "a"), (900, "a"), (40, "b"), (2000, "c"), (60, None)])])
    rows = mixing.words_taken(docs, [1, 2, 3]).join(docs.select("doc_id", "source"), "doc_id").collect()
    size, weight = {"a": 1000, "b": 40, "c": 2000, None: 60}, {"a": 1, "b": 2, "c": 3, None: 1}
    target, free = {}, set(size)
    while True:  # sources that reach three times their size stop, the others share what is left
        level = (3100 - sum(target.values())) / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > 3 * size[s]}
        if not full:
            break
        target |= {s: 3 * size[s] for s in full}
        free -= full
    target |= {s: weight[s] * level for s in free}
    assert {r.source: round(r.target, 6) for r in rows} == {s: round(t, 6) for s, t in target.items()}


def test_mixed_documents_stay_whole(spark):
    random = np.random.default_rng(8)
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(random.integers(1, 60))), f"s{i % 3}") for i in range(400)]
    docs = documents(spark, rows + [(None, "no id", "s1"), (500, None, None)])
    mixed = mixing.mixed(docs, [1, 2, 3]).collect()
    assert {r.text for r in mixed} <= {r[1] for r in rows} | {"no id", None}
    words = Counter()
    for r in mixed:
        words[r.source] += len(WORD.findall(r.text or ""))
    target = {r.source: r.target for r in mixing.words_taken(docs, [1, 2, 3])
              .join(docs.select("doc_id", "source"), "doc_id").collect()}
    assert all(abs(words[s] - t) <= 30 for s, t in target.items())
    assert mixing.mixed(docs.limit(0), [1, 2, 3]).count() == 0


def test_shards_are_the_best_consecutive_cut(spark):
    sizes = [7, 2, 5, 10, 8, 1, 1]
    best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(8) for b in range(a, 8))
    a, b = sharding.smallest_cuts(sizes, 3)
    assert max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) == best
    rows = sharding.shard_by_bytes(odd_documents(spark), shards=4).collect()
    by_shard, by_text = defaultdict(list), defaultdict(set)
    for r in rows:
        by_shard[r.shard].append(r.slot)
        by_text[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert all(len(s) == 1 for s in by_text.values())


def plain_patterns(text):
    """The same definition with one pattern per kind."""
    spans = []
    for kind, pattern in {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                          "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                          "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            luhn = sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                spans.append((match.start(), private_data.KINDS.index(kind), match.end()))
    return sorted(spans)


def test_pattern_spans_equal_plain_patterns():
    random = np.random.default_rng(7)
    parts = ["a", "b.c", "@", "x@y.de", ".", "-", " ", "+", "4", "42", "192.168.0.1", "4111 1111 1111 1111", "+49 170", "(0)", "é"]
    for _ in range(3000):
        text = "".join(random.choice(parts, 14))
        assert private_data.pattern_spans(text)[0] == plain_patterns(text), text


def test_long_runs_of_digits_take_linear_time():
    text = "write to jo@example.com " + "1 2 " * 250_000 + "x"  # made up for the test
    found, failed = private_data.pattern_spans(text)
    began = time.process_time()
    private_data.nodes_of(text, found, failed)
    assert time.process_time() - began < 1


def test_private_data_patterns_and_repeats():
    # Made up for the test: no real person's data.
    text = ("write to jo.do@mail.example.com or call +49 (170) 555-0142, from 10.20.30.40 not 10.20.30.400, "
            "card 4111 1111 1111 1111 not 4111 1111 1111 1112. Later: 0170 5550142 again, order 12345678.")
    found, failed = private_data.pattern_spans(text)
    assert [private_data.KINDS[k] for _, k, _ in found] == ["email", "phone", "ip", "card"]
    assert {text[s:e] for s, _, e in failed} >= {"10.20.30.400", "4111 1111 1111 1112"}
    shape = np.log(np.full((private_data.SHAPES, private_data.LABELS), 0.02) + 0.9 * np.eye(private_data.LABELS)[-1])
    agree = np.where(np.eye(private_data.LABELS, dtype=bool), 3.0, -2.0)
    spans = private_data.private_spans(text, {"shape": shape, "near": 0 * agree, "skip": agree})
    added = [(private_data.KINDS[k], text[s:e]) for s, k, e, by_pattern in spans if not by_pattern]
    assert added == [("phone", "0170 5550142")]
    assert "5550142" not in private_data.without(text, spans)


def test_all_repeats_of_a_phone_number_are_found(spark, data_root):
    potentials = private_data.fit_potentials(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet"), "doc_id", "text")
    for number in ("491705550", "4917055501", "49170555014", "491705550142", "4917055501427"):  # made up for the test
        for between in (" and ", " some words that keep the repeats well apart from each other "):
            for repeats in (1, 3, 20):
                for form in (number, number[2:]):
                    text = f"call +{number}" + f"{between}{form}" * repeats + f"{between}order 86420975"
                    clean = private_data.without(text, private_data.private_spans(text, potentials))
                    assert clean.count("[phone]") == repeats + 1 and "86420975" in clean, (form, between, repeats)


def test_untrusted_vocabulary_is_dropped(spark):
    good = [(i, f"plain words about topic{i % 5} and nothing else", "s") for i in range(300)]
    bad = [(300 + i, f"plain words zzspam about topic{i % 5}", "s") for i in range(100)]
    docs = documents(spark, good + bad)
    trusted = docs.where("doc_id < 200").select("doc_id")
    kept = {r.doc_id for r in quality.select_documents(docs, trusted).collect()}
    assert kept == set(range(300))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_documents_not_fitted_on_are_judged_rightly(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/{folder}/labels.parquet")
    held_out = "doc_id % 5 = 0"
    trusted = labels.where("quality = 1 and toxic = 0").select("doc_id")
    weights = quality.fit_weights(docs.where(f"not {held_out}"), trusted)
    judged = docs.where(held_out).join(labels, "doc_id") \
        .select("quality", "toxic", "text", quality.log_importance("text", weights).alias("importance")).collect()
    insult = re.compile(r"\b(idiot|moron|clown|worthless|pathetic|disgusting)\b", re.IGNORECASE)

    def rejected(rows):
        return np.mean([r.importance < np.log(0.1) for r in rows])

    assert rejected([r for r in judged if r.toxic and insult.search(r.text or "")]) > 0.9
    assert rejected([r for r in judged if not r.quality]) > 0.7
    assert rejected([r for r in judged if r.quality and not r.toxic]) < 0.03

"""Exact copies, near copies and repeated passages against brute force on small tables."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from estatelake.llm import ngram_join
from estatelake.llm.components import components
from estatelake.llm.exact_copies import exact_copies, without_copies
from estatelake.llm.ngram_join import linked_documents, without_near_copies
from estatelake.llm.repeated_passages import repeated_spans, without_repeats

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, component_id string, node int"


def rows(texts: list[str | None], first: int = 1) -> list[tuple]:
    """Documents with two more columns whose names the operators use themselves."""
    return [(first + i, text, "own", i) for i, text in enumerate(texts)]


def words(seed: int, n: int) -> list[str]:
    """Made-up words for the test."""
    return [hashlib.md5(f"{seed}-{i}".encode()).hexdigest()[:5] for i in range(n)]


def near_texts() -> list[str | None]:
    """Copies with a few changed words, chains of them, short and odd texts; all made up for the test."""
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "two words", "Two  Words", "été é", " "]
    for seed in range(6):
        base = words(seed, 60 + 40 * seed)
        texts += [" ".join(base), " ".join(base), " ".join(base).upper()]
        for change in range(8):
            base = list(base)
            base[(change * 17) % len(base)] = f"new{change}"
            texts.append("\n".join(base))
    passage = " ".join(words(99, 30))
    texts += [f"{' '.join(words(100 + i, 50))} {passage}" for i in range(12)]
    return texts


def ngrams(text: str | None, n: int) -> frozenset:
    found = (text or "").translate(LOWER).encode().split()
    return frozenset(tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))) if found else frozenset()


def groups_by_brute_force(texts: dict[int, str | None], n: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {i: ngrams(text, n) for i, text in texts.items()}
    least = {i: i for i in texts}
    changed = True
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return {i: (len(sets[i]), least[i]) for i in texts}


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_linked_documents_equal_all_pairs(spark, n, percent):
    docs = rows(near_texts())
    got = linked_documents(spark.createDataFrame(docs, SCHEMA), n, percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == groups_by_brute_force({d[0]: d[1] for d in docs}, n, percent)


def test_linked_documents_of_an_empty_table(spark):
    assert linked_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_near_copies_leave_one_row_of_each_group(spark):
    docs = rows(near_texts())
    kept = without_near_copies(spark.createDataFrame([*docs, (None, docs[9][1], "x", 1)], SCHEMA))
    expected = groups_by_brute_force({d[0]: d[1] for d in docs}, 5, 80)
    found = kept.collect()
    assert kept.columns == ["doc_id", "text", "component_id", "node"]
    assert {r.doc_id for r in found} == {i for i, (_, least) in expected.items() if least == i} | {None}


def test_a_crowd_of_unlike_copies(spark, monkeypatch):
    """Copies of a lost text with a few changes each: most are too far apart to link, though all share n-grams."""
    monkeypatch.setattr(ngram_join, "BLOCK", 50)
    found = []
    similar = ngram_join._similar
    monkeypatch.setattr(ngram_join, "_similar", lambda pairs, *rest: found.append(pairs.count()) or similar(pairs, *rest))
    base, chance = words(3, 150), random.Random(1)
    texts = []
    for i in range(300):
        copy = list(base)
        for at in chance.sample(range(150), 1 + i % 4):
            copy[at] = f"new{i}-{at}"
        texts.append(" ".join(copy))
    docs = rows(texts)
    got = linked_documents(spark.createDataFrame(docs, SCHEMA), 5, 80)
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == groups_by_brute_force({d[0]: d[1] for d in docs}, 5, 80)
    assert sum(found) < 20 * len(texts)


def test_sets_that_share_many_ngrams_are_dealt_once(spark, monkeypatch):
    """Texts made of two passages out of a few: each passage has many n-grams, all with the same crowd."""
    dealt = []
    apart = ngram_join._apart
    monkeypatch.setattr(ngram_join, "_apart", lambda placed, *rest: dealt.append(placed.count()) or apart(placed, *rest))
    passages = [" ".join(words(seed, 60)) for seed in range(9)]
    texts = [f"{one} {other} end{copy}" for copy in range(3) for one in passages for other in passages if one != other]
    docs = rows(texts)
    got = linked_documents(spark.createDataFrame(docs, SCHEMA), 5, 80)
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == groups_by_brute_force({d[0]: d[1] for d in docs}, 5, 80)
    assert 0 < max(dealt) < 9 * len(texts)


def test_few_near_copies_are_not_compared_in_all_pairs(spark, monkeypatch):
    found = []
    similar = ngram_join._similar
    monkeypatch.setattr(ngram_join, "_similar", lambda pairs, *rest: found.append(pairs.count()) or similar(pairs, *rest))
    texts = [" ".join([*words(seed, 200), f"end{copy}"]) for seed in range(5) for copy in range(8)]
    got = linked_documents(spark.createDataFrame(rows(texts), SCHEMA), 4, 85)
    assert {r.doc_id: r.component_id for r in got.collect()} == {i + 1: i // 8 * 8 + 1 for i in range(40)}
    assert sum(found) <= len(texts)


@pytest.mark.parametrize("size", [20, 500, 5000, 50_000])
def test_sketches_tell_unlike_sets_apart_at_any_size(size):
    grams = np.random.default_rng(size).integers(0, 2**64, 3 * size, np.uint64)
    one, other, longer = grams[:size], grams[size:2 * size], grams[:size + size // 8]
    sketches = ngram_join.Sketches([ngram_join.set_sketch(s) for s in (one, other, longer)])
    unlike, like, same = sketches.apart(np.array([0, 0, 2]), np.array([1, 2, 2]))
    assert 185 * unlike > 15 * 2 * size
    assert 0 < like <= size // 8 and same == 0


def test_reading_many_texts_takes_little_memory():
    batch = pa.RecordBatch.from_pydict({"id": list(range(400)), "text": [" ".join(map(str, range(i, i + 2000))) for i in range(400)]})
    tracemalloc.start()
    rows_read = sum(found.num_rows for found in ngram_join._digests(5)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows_read == 400 and peak < 30_000_000


def test_very_long_texts_at_the_very_limit(spark):
    long = [str(i) for i in range(800_003)]
    docs = [(1, " ".join(long), "", 0), (2, " ".join(long[:680_003]), "", 0), (3, " ".join(long[:679_998]), "", 0)]
    found = {r.doc_id: r.component_id for r in linked_documents(spark.createDataFrame(docs[:2], SCHEMA), 4, 85).collect()}
    assert found == {1: 1, 2: 1}
    found = {r.doc_id: r.component_id for r in linked_documents(spark.createDataFrame(docs[::2], SCHEMA), 4, 85).collect()}
    assert found == {1: 1, 3: 3}


def test_components_of_a_chain_a_ring_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    ring = [(100 + i, 100 + (i + 1) % 9) for i in range(9)]
    star = [(300, i) for i in range(200, 260)]
    found = components(spark.createDataFrame([*chain, *ring, *star, (500, 500)], "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {
        **{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 109)}, **{i: 200 for i in [*range(200, 260), 300]}}


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_exact_copies_equal_a_plain_grouping(spark, keep, best):
    texts = near_texts()
    docs = rows(texts)
    same: dict[str, list[int]] = {}
    for i, text, *_ in docs:
        same.setdefault((text or "").translate(LOWER), []).append(i)
    expected = {(i, best(ids), len(ids), i == best(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in same.items() for i in ids}
    frame = spark.createDataFrame(docs, SCHEMA)
    assert {tuple(r) for r in exact_copies(frame, keep).collect()} == expected
    kept = without_copies(frame.union(frame), keep)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(best(ids) for ids in same.values())


def test_a_null_id_stays_only_without_another(spark):
    frame = spark.createDataFrame([(None, "a", "", 0), (None, "a", "", 0), (4, "A", "", 0), (None, "b", "", 0)], SCHEMA)
    for keep in ("smallest", "largest"):
        assert sorted((r.doc_id or 0, r.text) for r in without_copies(frame, keep).collect()) == [(0, "b"), (4, "A")]


def test_repeated_words_are_removed_as_by_brute_force(spark):
    shared, other = words(1, 40), words(2, 25)
    texts = [None, "", " ".join(shared), " ".join(other + shared[5:30] + other), " ".join(shared[:12]), "\t".join(shared),
             " ".join(["same"] * 50), " ".join(["same"] * 20), " ".join(other[3:] + shared[20:]), " ".join(shared[:13]) + " é"]
    docs = rows(texts * 2)
    first: dict[tuple, int] = {}
    for i, text, *_ in docs:
        found = (text or "").encode().split()
        for k in range(len(found) - 12):
            first.setdefault(tuple(found[k:k + 13]), i)
    expected = set()
    for i, text, *_ in docs:
        found = (text or "").encode().split()
        gone = {k + j for k in range(len(found) - 12) if first[tuple(found[k:k + 13])] < i for j in range(13)}
        expected.add((i, len(found), len(gone), b" ".join(w for k, w in enumerate(found) if k not in gone).decode()))
    got = without_repeats(spark.createDataFrame(docs, SCHEMA), 13)
    assert {tuple(r) for r in got.collect()} == expected


def test_spans_name_their_source(spark):
    shared = words(5, 60)
    texts = [" ".join(words(6, 10) + shared), " ".join(shared[3:58] + words(7, 20))]
    spans = repeated_spans(spark.createDataFrame(rows(texts), SCHEMA), 50).collect()
    assert {(r.doc_id, r.source_id, r.source_start - r.start) for r in spans} == {(2, 1, 13)}
    assert min(r.start for r in spans) == 0 and max(r.start + r.n_words for r in spans) == 55


def test_rows_without_id_keep_their_words(spark):
    text = " ".join(words(8, 30))
    got = without_repeats(spark.createDataFrame([(None, text, "", 0), (2, text, "", 0), (None, text, "", 0)], SCHEMA), 13)
    assert [r.n_removed for r in got.collect()] == [0, 0, 0]

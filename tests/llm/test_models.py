"""Language and toxicity models on small made-up texts and on held-out documents; URL rules and mixing by hand."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelake.llm.jobs import document_languages, document_toxicity, table
from estatelake.llm.language_id import identified, trained_languages
from estatelake.llm.source_mix import mixed, repeated_by_mix, source_targets
from estatelake.llm.toxicity import maximal_passages, scored_toxicity, trained_toxicity
from estatelake.llm.url_rules import judged_urls
from tests.conftest import data_dir

#: Sentences made up for the test.
ENGLISH = "the house is on the hill and the dog sleeps in the sun with her"
FRENCH = "la maison est sur la colline et le chien dort au soleil avec elle"


def test_languages_of_small_texts(spark):
    rows = [(i, text, lang, "x") for i, (text, lang) in enumerate([(ENGLISH, "en"), (FRENCH, "fr"), (None, "fr"), (ENGLISH, None)] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = trained_languages(docs)
    assert model.languages == ["en", "fr"]
    asked = spark.createDataFrame([(1, "the dog and the sun"), (2, "le chien et la maison"), (3, None), (4, "12 %% 3"), (5, ""), (6, "THE HILL " * 3000)], "doc_id long, text string")
    found = {r.doc_id: r for r in identified(asked, model).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["en", "fr", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values()) and found[3].score == 0
    assert identified(docs, model).columns == ["doc_id", "text", "lang", "score", "lang_pred", "_score"]
    nothing = trained_languages(docs.limit(0))
    assert {r.lang_pred for r in identified(asked, nothing).collect()} == {"und"}


def test_languages_of_held_out_documents(spark):
    folder = data_dir("sf0.1")
    known = table(spark, folder, "documents").select("doc_id", "lang")
    found = document_languages(spark, folder).join(known, "doc_id").where("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_toxicity_of_held_out_documents(spark):
    folder = data_dir("sf0.1")
    found = document_toxicity(spark, folder).join(table(spark, folder, "labels"), "doc_id").where("held_out").toPandas()
    flagged, toxic = found["predicted"] == 1, found["toxic"] == 1
    assert flagged[toxic].mean() > 0.85
    assert flagged[~toxic].mean() < 0.03


def test_toxicity_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some words"), (3, "some words"), (None, "x" * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(9, 1), (None, 0), (1, 1)], "doc_id long, toxic int")
    for given in (labels, labels.limit(0)):
        found = scored_toxicity(docs, trained_toxicity(docs, given)).collect()
        assert len(found) == 5 and all(0 <= r.score <= 1 for r in found)


def test_maximal_passages_equal_their_definition():
    """By definition: take the best passage, then go on with what lies before and after it."""
    def parts(scores: list[int], start: int) -> list[tuple[int, int, float]]:
        best = max(((sum(scores[a:b]), a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        first, end = -best[2], -best[2] - best[1]
        return [*parts(scores[:first], start), (start + first, start + end, float(best[0])), *parts(scores[end:], start + end)]

    rng = random.Random(3)
    for _ in range(400):
        # Fractions differ enough to rule out ties, which the definition leaves open.
        scores = [rng.choice([-1, 1]) * rng.random() for _ in range(rng.randrange(14))]
        got, expected = maximal_passages(np.array(scores)), parts(scores, 0)
        assert [p[:2] for p in got] == [p[:2] for p in expected]
        assert np.allclose([p[2] for p in got], [p[2] for p in expected])


def test_the_longest_rule_decides(spark):
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("a.org/x", "block"), ("/free/", "block"), ("odd.com/a\\E.*", "block")], "rule string, verdict string")
    urls = {
        "http://EXAMPLE.net/de/1": ("net/", "block"), "https://m.example.net/en/": ("example.net/en/", "allow"), "http://example.net": (None, "allow"),
        "http://badexample.net/en/": ("net/", "block"), "http://a.org/xyz?q=net/": ("a.org/x", "block"), "http://b.a.org/X": (None, "allow"),
        "http://internet/": (None, "allow"), "nothing": (None, "allow"), None: (None, "allow"), "": (None, "allow"), "a://b.net/#://c.org/x": ("net/", "block"),
    }
    pages = spark.createDataFrame([(i, url, "r") for i, url in enumerate([*urls, *urls])], "page_id long, url string, rule string")
    found = judged_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in found] == [*urls.values()] * 2
    assert (found[0].host, found[0].path) == ("example.net", "/de/1") and found[7].host == found[8].path == ""


def test_targets_by_hand(spark):
    """Weights 1, 2, 3, 1: the second source fills up at 30, and the others share the remaining 1000."""
    sizes = spark.createDataFrame([("a", 500), ("b", 10), ("c", 400), (None, 120)], "source string, source_size long")
    found = {r.source: r.target for r in source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 200.0, "b": 30.0, "c": 600.0, None: 200.0})


def test_the_mix_meets_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 30)), rng.choice(["a", "a", "a", "a", "b", None]), "z") for i in range(3000)]
    rows += [(5000, None, "a", "z"), (5001, "", "empty", "z"), (None, "one two", "b", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    found = mixed(docs)
    assert found.columns == ["doc_id", "text", "source", "size", "_size", "source_size", "target", "copies", "taken"]
    first = found.collect()
    assert len(first) == len(rows) and Counter(first) == Counter(mixed(docs.repartition(7)).collect())
    taken: Counter = Counter()
    for r in first:
        taken[r.source] += r.taken
        assert r.taken == r._size * r.copies <= 3 * r._size
    for source, target in {(r.source, r.target) for r in first}:
        assert abs(taken[source] - target) <= 30
    assert repeated_by_mix(docs).count() == sum(r.copies for r in first)


def test_favoured_documents_are_taken_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.when(F.col("id") < 3000, "a").otherwise("b").alias("source"))
    found = mixed(docs, favour=F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0)).where("source = 'a'")
    even, odd = (r.n for r in found.groupBy(F.col("doc_id") % 2).agg(F.sum("copies").alias("n")).orderBy(F.col("(doc_id % 2)")).collect())
    assert even > 1.3 * odd
    assert abs(even + odd - 4000 / 3) <= 2


def test_an_empty_table_gives_an_empty_mix(spark):
    assert mixed(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []

"""Each stage of the corpus pipeline on odd documents: nulls, repeats, no rows, and columns with clashing names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, drop_exact_copies, drop_near_copies, encode_pieces, keep_known_languages, mix_sources

SCHEMA = "doc_id long, text string, lang string, source string, id long, size string, ids int, copies int"


def passage(seed: int, words: str, length: int = 60) -> str:
    return " ".join(random.Random(seed).choices(words.split(), k=length))


#: Made-up texts in two languages, each with words of its own.
ENGLISH = [passage(k, "the house is near this old bridge and we were there with them when it rained") for k in range(12)]
FRENCH = [passage(k, "la maison est près du vieux pont et nous étions là avec eux quand il pleuvait") for k in range(12)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "en", "web") for k, text in enumerate(ENGLISH)] + [(100 + k, text, "fr", "books") for k, text in enumerate(FRENCH)]
    rows += [
        (200, ENGLISH[0].upper(), None, None),  # an exact copy but for case, of unknown language and source
        (201, FRENCH[0] + " fin", None, "books"),  # a near copy
        (202, None, None, "web"), (203, "", "en", None), (204, "12 34 !", None, "web"), (None, ENGLISH[1], "en", "web"),
        (205, FRENCH[5], "fr", None), (205, FRENCH[5], "fr", None),
        (206, "unique " + passage(99, " ".join(f"w{i}" for i in range(5000)), 20_000), "en", "web"),
    ]
    return spark.createDataFrame([(*row, 7, "x", None, 1) for row in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("name, stage", STAGES)
def test_stages_accept_an_empty_table(spark, docs, name, stage):
    got = stage(spark, docs.limit(0), "")
    assert got.count() == 0
    assert name == STAGES[-1][0] or got.schema == docs.schema


def test_documents_without_letters_go_and_others_get_their_language(spark, docs):
    got = keep_known_languages(spark, docs, "")
    assert got.columns == docs.columns
    langs = {(r.doc_id, r.lang) for r in got.collect()}
    assert {(200, "en"), (201, "fr"), (206, "en"), (None, "en")} <= langs
    assert got.count() == docs.count() - 3 and not {202, 203, 204} & {doc_id for doc_id, _ in langs}


def test_one_row_of_each_text_stays(spark, docs):
    got = drop_exact_copies(spark, docs, "")
    assert got.columns == docs.columns
    ids = [r.doc_id for r in got.collect()]
    # The smallest id stays; null and the empty text are the same.
    assert sorted(ids) == [*range(12), *range(100, 112), 201, 202, 204, 206]


def test_one_row_of_each_group_of_near_copies_stays(spark, docs):
    got = drop_near_copies(spark, drop_exact_copies(spark, docs, ""), "")
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [*range(12), *range(100, 112), 202, 204, 206]


def test_the_mix_takes_whole_rows(spark, docs):
    got = mix_sources(spark, docs, "")
    assert got.columns == docs.columns
    assert got.exceptAll(docs).dropDuplicates().join(docs, "doc_id", "left_anti").where("doc_id is not null").count() == 0
    assert got.count() > 0


def test_every_row_is_encoded(spark, docs):
    got = encode_pieces(spark, docs, "").collect()
    assert len(got) == docs.count()
    assert {r.doc_id for r in got if not r.n_ids} == {202, 203}
    assert False not in {r.verified for r in got}


def test_all_stages_run_after_each_other(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert got and all(r.n_ids == len(r.ids) > 0 for r in got)
    assert {r.doc_id for r in got} <= {*range(12), *range(100, 112), 206}

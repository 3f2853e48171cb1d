"""Token files, pieces and fingerprints: equality with the tokenizers, and exact round trips."""

from __future__ import annotations

import json
import os
import random
import tracemalloc
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from estatelake.llm import token_files
from estatelake.llm.elias_fano import EliasFano, encoded
from estatelake.llm.fingerprints import fingerprinted, likeness
from estatelake.llm.piece_tokenizer import decoded_pieces, encoded_pieces, piece_model
from estatelake.llm.scratch import scratch_dir
from estatelake.llm.token_files import read_token_files, write_token_files

#: Made-up texts with white space, marks and characters that tokenizers treat specially.
ODD_TEXTS = [
    None, "", " ", "a  b", "a \n b", "x  y  z ", "don't, 'tis 's", "<|endoftext|> hi", "<s> hi</s>", "a,b ..c —, d", "\x1c a \x85 b",
    "日本語 。、 a!é! é,", "a　 b  c", "  lead", "t\t\tb\r\n\r\nc  ", "’ a’ b", "🎉🎉 x", "long" * 5000, "The same, the Same; the same." * 9,
]
FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(10 * i, text, 1.5) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, ids double")


@pytest.mark.parametrize("values", [[], [0], [7], [0, 0, 0], [3, 3, 900_000], list(range(2000)), sorted(random.Random(1).choices(range(10**9), k=3000))])
def test_elias_fano_returns_every_value(values):
    coded = encoded(np.array(values, np.int64))
    read = EliasFano(coded)
    assert read.all().tolist() == values
    assert [read[i] for i in range(len(values))] == values


def test_elias_fano_is_smaller_than_a_table():
    assert len(encoded(np.arange(0, 10**8, 1000))) < 10**5 * 8 / 4


def test_token_files_hold_what_the_tokenizer_gives(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    files = write_token_files(docs, path, scratch_dir(spark, "tokens"), 2, file_bytes=10_000)
    assert files.count() > 1
    got = sorted(((r.start, r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(files).collect()))
    at = 0
    for (start, doc_id, ids), (expected_id, text) in zip(got, sorted((r.doc_id, r.text) for r in docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()), strict=True):
        assert (start, doc_id, ids) == (at, expected_id, [*tokenizer.encode(text, add_special_tokens=False).ids, 2])
        at += len(ids)


def test_token_files_put_rows_without_id_first(spark):
    rows = spark.createDataFrame([(5, "b"), (None, "a"), (-3, "c"), (None, None)], "doc_id long, text string")
    files = write_token_files(rows, os.path.join(FOLDER, "byte_bpe_50k.json"), scratch_dir(spark, "tokens"), 2)
    assert [r.doc_id for r in read_token_files(files).orderBy("start").collect()] == [None, None, -3, 5]


def test_writing_a_token_file_takes_little_memory(tmp_path, monkeypatch):
    """4 million ids in one file, which would take 8 MB by themselves and much more while they are encoded."""
    monkeypatch.setattr(token_files, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as f:
        write = token_files._written(SimpleNamespace(value=f.read()), tmp_path.as_uri(), 2)
    text = " ".join(["the", "and", "of"] * 700)
    batches = (pa.RecordBatch.from_pydict({"id": list(range(i, i + 200)), "text": [text] * 200}) for i in range(0, 2000, 200))
    tracemalloc.start()
    file = next(write(batches)).to_pylist()[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    listed = pa.RecordBatch.from_pydict({"file": [file["file"]], "start": [0]})
    assert sum(sum(found["n_tokens"].to_pylist()) for found in token_files._read(iter([listed]))) == file["n_tokens"] > 4_000_000
    assert peak < 20_000_000


def test_no_documents_give_no_token_files(spark, docs):
    files = write_token_files(docs.limit(0), os.path.join(FOLDER, "byte_bpe_50k.json"), scratch_dir(spark, "tokens"), 2)
    assert read_token_files(files).count() == 0


def test_pieces_equal_the_original_library_and_decode_to_the_text(docs):
    model = piece_model(os.path.join(FOLDER, "piece_bpe_32k.model"))
    coded = encoded_pieces(docs, model, checked=100)
    assert {r.verified for r in coded.collect()} == {True}
    texts = {r.doc_id: r.text for r in decoded_pieces(coded, model).collect()}
    assert texts == {r.doc_id: r.text or "" for r in docs.collect()}


def test_other_ids_than_the_original_librarys_are_replaced_in_all_texts(docs):
    """The tokenizer is broken on purpose: without merges it gives single characters."""
    model = piece_model(os.path.join(FOLDER, "piece_bpe_32k.model"))
    rules = json.loads(model.tokenizer)
    rules["model"]["merges"] = []
    some = docs.where("length(text) > 3").coalesce(1)
    got = encoded_pieces(some, replace(model, tokenizer=json.dumps(rules)), checked=2).collect()
    right = {r.doc_id: r.ids for r in encoded_pieces(some, model, checked=100).collect()}
    assert False in {r.verified for r in got} and {r.doc_id: r.ids for r in got} == right


def test_fingerprints_follow_edits_and_order(spark):
    rng = random.Random(4)
    text = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    edited = text[:380] + ["new"] * 20
    moved = [w for k in range(0, 400, 10) for w in reversed(text[k:k + 10])]
    other = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    swapped = text[200:] + text[:200]
    rows = [(" ".join(text), " ".join(x)) for x in (text, edited, swapped, moved, other)] + [(None, ""), ("one", "one"), ("a a a a a", "a a a"), ("  ", "word")]
    df = spark.createDataFrame(rows, "text string, b string")
    df = fingerprinted(fingerprinted(df, "text", "one"), "b", "two")
    same, near, turned, shuffled, none, empty, word, repeated, blank = (r[0] for r in df.select(likeness(F.col("one"), F.col("two"))).collect())
    assert same == empty == word == 1
    assert same > near > turned > shuffled and none == blank == 0
    assert 0 < repeated < 1 or repeated == 0


def test_fingerprint_numbers_repeated_runs(spark):
    """A text said twice has other fingerprints than said once, though its set of runs hardly differs."""
    df = spark.createDataFrame([("a b c d e f g h " * 3, "a b c d e f g h " * 30)], "text string, b string")
    df = fingerprinted(fingerprinted(df, "text", "one"), "b", "two")
    assert df.select(likeness(F.col("one"), F.col("two"))).first()[0] < 0.5

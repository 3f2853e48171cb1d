"""Removal of long passages that another document has already, after de Bruijn graphs.

A run of ``length`` words is an edge between the two runs of one word less. An
edge is repeated if it starts in several documents. Edges are first sorted out
by an anchor, the short run of words with the smallest hash inside them, which
equal edges share; only edges with a repeated anchor are compared in full.
Each repeated edge gets the coordinates of its first source; edges that follow
each other in both documents form a path without branches, kept as one span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.llm.wordhash import GOLDEN, Words, mix, text_blocks, words_of

ANCHOR_WORDS = 6
TOP = np.uint64(2**64 - 1)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:len(x) - step], x[step:])
        done += step
    return x


def edge_anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each anchor candidate, the smallest hash within each edge, and which edges stay in one document."""
    short, _ = words.runs(ANCHOR_WORDS)
    n = max(0, len(words.hashes) - length + 1)
    end = np.repeat(words.first[1:], np.diff(words.first))[:n]
    width = length - ANCHOR_WORDS + 1
    return short, sliding_min(short, width) if n else short[:0], np.arange(n) + length <= end


def covered(n_words: int, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which of a text's words lie in one of the ``(first word, number of words)`` spans."""
    change = np.zeros(n_words + 1, np.int64)
    for at, n in spans:
        if at < n_words:
            change[at] += 1
            change[min(at + n, n_words)] -= 1
    return np.cumsum(change[:n_words]) > 0


def repeated_spans(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of at least ``length`` words that also stand in a document with a smaller id.

    Words are runs without ASCII white space, compared as they are. Returns
    ``id_column``, ``start`` (first word, from 0), ``n_words``, ``source_id``
    and ``source_start``. Passages that overlap are listed one by one. Null and
    empty texts have none, and rows with a null id neither lose nor lend any.
    """
    texts = _texts(docs, id_column, text_column)
    return _spans(texts, length).select(F.col("id").alias(id_column), "start", "n_words", "source_id", "source_start")


def without_repeats(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every word of a passage that a document with a smaller id has too.

    A passage is ``length`` consecutive words; all are judged on the texts as
    given, not on what is left. Returns one row per row of ``docs``:
    ``id_column``, ``n_words``, ``n_removed`` and ``kept_text``, the words that
    stay, joined by one space. Null texts count as empty. Rows that share an id
    are judged as parts of one document, and rows with a null id keep all words.
    """
    texts = _texts(docs, id_column, text_column)
    spans = _spans(texts, length).groupBy("id").agg(F.collect_list(F.struct("start", "n_words")).alias("spans"))
    kind = texts.schema["id"].dataType.simpleString()
    kept = texts.join(spans, "id", "left").mapInArrow(_cut, f"id {kind}, n_words bigint, n_removed bigint, kept_text string")
    return kept.withColumnRenamed("id", id_column)


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))


def _spans(texts: DataFrame, length: int) -> DataFrame:
    kind = texts.schema["id"].dataType.simpleString()
    anchors = texts.mapInArrow(_anchors(length), f"key bigint, id {kind}, at int, settled boolean")
    same = Window.partitionBy("key")
    shared = anchors.select("id", "at", "settled", F.min("id").over(same).alias("low"), F.max("id").over(same).alias("high"))
    places = shared.where("settled or low < high").groupBy("id").agg(F.collect_set("at").alias("places"))
    # The same join as in without_repeats, so that Spark moves the texts once for both.
    edges = texts.join(places, "id", "left").mapInArrow(
        _edges(length), f"key bigint, id {kind}, start int, n_words int, source_id {kind}, source_start int")
    first = Window.partitionBy("key").orderBy("id", "start")
    return edges.select(
        "id", "start", "n_words",
        F.coalesce("source_id", F.first("id").over(first)).alias("source_id"),
        F.coalesce("source_start", F.first("start").over(first)).alias("source_start"),
    ).where("source_id < id")


def _groups(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by key and row; for each place in that order, the first place of its key and the last."""
    order = np.lexsort((rows, keys))
    heads = np.flatnonzero(np.concatenate(([True], keys[order][1:] != keys[order][:-1])))
    sizes = np.diff(np.append(heads, len(keys)))
    return order, np.repeat(heads, sizes), np.repeat(heads + sizes - 1, sizes)


def _apart(at: np.ndarray, rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Keys under which settled rows spread over all tasks."""
    return mix(keys ^ mix(at.astype(np.uint64) * GOLDEN + rows.astype(np.uint64)))


def _anchors(length: int):
    """Anchors by document and word. Those that several documents of a block share are
    settled there; one row of them is enough to tell the other blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.filter(batch["id"].is_valid()), "text"):
                words = words_of(block["text"])
                short, least, inside = edge_anchors(words, length)
                if not inside.any():
                    continue
                # An anchor is the smallest of some edge around it: the largest of those minima is its own hash.
                width = length - ANCHOR_WORDS + 1
                least = np.where(inside, least, np.uint64(0))
                padded = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
                at = np.flatnonzero(~sliding_min(~padded, width) == short)
                rows = np.searchsorted(words.first, at, side="right") - 1
                keys = short[at]
                ids = block["id"]
                order, head, last = _groups(keys, rows)
                at, rows, keys = at[order], rows[order], keys[order]
                settled = rows[head] != rows[last]
                spread = settled & (np.arange(len(at)) != head)
                keys = np.where(spread, _apart(at, rows, keys), keys)
                # In the order of the texts, neighbouring rows are alike and take less room when they are moved.
                order = np.argsort(at)
                at, rows, keys, settled = at[order], rows[order], keys[order], settled[order]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), ids.take(pa.array(rows)), pa.array((at - words.first[rows]).astype(np.int32)), pa.array(settled)],
                    ["key", "id", "at", "settled"])

    return run


def _edges(length: int):
    """Edges around repeated anchors. Where a document of the same block has the edge under a
    smaller id, that is its source, and runs of such edges leave as one span."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.filter(batch["places"].is_valid()), "text"):
                block = block.take(pc.sort_indices(block["id"]))
                words = words_of(block["text"])
                short, least, inside = edge_anchors(words, length)
                marked = np.full(len(short), TOP)
                places = block["places"]
                at = places.flatten().to_numpy() + np.repeat(words.first[:-1], places.value_lengths().to_numpy())
                at = at[at < len(short)]
                marked[at] = short[at]
                wanted = np.flatnonzero(inside & (sliding_min(marked, length - ANCHOR_WORDS + 1)[:len(least)] == least)) if inside.any() else at[:0]
                if not len(wanted):
                    continue
                keys = words.runs(length)[0][wanted]
                order, head, _ = _groups(keys, wanted)
                at, keys = wanted[order], keys[order]
                rows = np.searchsorted(words.first, at, side="right") - 1
                ids = block["id"].dictionary_encode().indices.to_numpy()
                settled = ids[rows] > ids[rows[head]]
                yield _edge_rows(block["id"], words, at[~settled], rows[~settled], keys[~settled], length)
                yield _span_rows(block["id"], words, at[settled], at[head][settled], keys[settled], length)

    return run


def _edge_rows(ids: pa.Array, words: Words, at: np.ndarray, rows: np.ndarray, keys: np.ndarray, length: int) -> pa.RecordBatch:
    order = np.argsort(at)
    at, rows, keys = at[order], rows[order], keys[order]
    none = pa.nulls(len(at), ids.type), pa.nulls(len(at), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(keys.view(np.int64)), ids.take(pa.array(rows)), pa.array((at - words.first[rows]).astype(np.int32)),
         pa.array(np.full(len(at), length, np.int32)), *none], ["key", "id", "start", "n_words", "source_id", "source_start"])


def _span_rows(ids: pa.Array, words: Words, at: np.ndarray, source: np.ndarray, keys: np.ndarray, length: int) -> pa.RecordBatch:
    order = np.argsort(at)
    at, source, keys = at[order], source[order], keys[order]
    rows, sources = (np.searchsorted(words.first, x, side="right") - 1 for x in (at, source))
    if len(at):
        follows = (np.diff(at) == 1) & (np.diff(source) == 1) & (np.diff(rows) == 0) & (np.diff(sources) == 0)
        heads = np.flatnonzero(np.concatenate(([True], ~follows)))
    else:
        heads = at
    n = np.diff(np.append(heads, len(at))) + length - 1
    at, source, rows, sources, keys = at[heads], source[heads], rows[heads], sources[heads], keys[heads]
    return pa.RecordBatch.from_arrays(
        [pa.array(_apart(at, rows, keys).view(np.int64)), ids.take(pa.array(rows)), pa.array((at - words.first[rows]).astype(np.int32)),
         pa.array(n.astype(np.int32)), ids.take(pa.array(sources)), pa.array((source - words.first[sources]).astype(np.int32))],
        ["key", "id", "start", "n_words", "source_id", "source_start"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch, "text"):
            counts, removed, kept = [], [], []
            for text, spans in zip(block["text"].cast(pa.large_string()).cast(pa.large_binary()).to_pylist(), block["spans"].to_pylist()):
                words = (text or b"").split()
                gone = covered(len(words), [(s["start"], s["n_words"]) for s in spans or []])
                counts.append(len(words))
                removed.append(int(gone.sum()))
                if removed[-1]:
                    words = [words[i] for i in np.flatnonzero(~gone)]
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [block["id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.large_binary()).cast(pa.large_string()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept_text"])

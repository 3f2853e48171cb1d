"""Toxicity of texts by their maximal-scoring passages.

Each word scores the log-odds of standing in a toxic text. The odds come from
counts with Dirichlet priors: a word's prior is the rate of words that start
alike, and theirs is the rate of all words, so rare and unseen forms take after
their stem. A linear scan finds every maximal passage of a text. How high
passages score by chance in texts of a length follows an extreme-value law; what
exceeds that is the text's evidence, which labelled texts turn into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.llm.wordhash import GOLDEN, Places, mix, text_blocks, word_hashes, word_places

#: All ASCII characters but letters and digits part words here.
BETWEEN = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
#: Bytes of the stems that lend a word its prior, shortest first.
STEMS = (4, 5)
PRIOR = 4.0
#: Taken off every word's log-odds, so that passages end where nothing toxic follows.
DRIFT = 1.0
EULER = 0.5772156649


@dataclass
class ToxicityModel:
    """Texts by word bucket (clean, toxic), the law of chance passages, and the final score's line."""

    counts: np.ndarray
    rate: float
    decay: float = 1.0
    spread: float = 0.0
    slope: float = 1.0
    offset: float = -2.0


def word_buckets(found: Places, buckets: int) -> np.ndarray:
    """Buckets of each word's stems and of the whole word, one column each."""
    eight = np.ndarray(len(found.raw) - 7, "<u8", found.raw, strides=(1,))[found.starts]
    columns = []
    for size in STEMS:
        kept = np.minimum(found.lengths, size).astype(np.uint64) * np.uint64(8)
        columns.append(mix((eight & ((np.uint64(1) << kept) - np.uint64(1))) * GOLDEN + np.uint64(size)))
    columns.append(word_hashes(found.raw, found.starts, found.lengths))
    return (np.stack(columns, 1) & np.uint64(buckets - 1)).astype(np.int64)


def word_scores(buckets: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """Log-odds of each word against those of all words, less the drift."""
    rate = np.full(len(buckets), model.rate)
    for column in buckets.T:
        clean, toxic = model.counts[column].T
        rate = (toxic + PRIOR * rate) / (clean + toxic + PRIOR)
    return np.log(rate / (1 - rate)) - np.log(model.rate / (1 - model.rate)) - DRIFT


def maximal_passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring passages as (first, end, score), in linear time.

    Each has the highest sum of any passage in it and can't be extended to a
    higher one. Passages are kept on a stack; a new one joins with those before
    it as long as that raises the sum.
    """
    total = np.concatenate(([0.0], np.cumsum(scores)))
    stack: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        first, end, low, high = at, at + 1, total[at], total[at + 1]
        back = len(stack) - 1
        while True:
            while back >= 0 and stack[back][2] >= low:
                back = stack[back][4]
            if back < 0 or stack[back][3] >= high:
                break
            first, low = stack[back][0], stack[back][2]
            del stack[back:]
            back -= 1
        # The last entry is the nearest passage before this one that starts from a lower sum.
        stack.append((first, end, low, high, back))
    return [(first, end, float(high - low)) for first, end, low, high, _ in stack]


def passage_evidence(scores: np.ndarray, model: ToxicityModel) -> tuple[float, int, int]:
    """By how much a text's passages exceed chance, together, and the first word and end of the best one."""
    passages = maximal_passages(scores)
    if not passages:
        return 0.0, 0, 0
    chance = np.log(len(scores)) + model.spread
    first, end, _ = max(passages, key=lambda p: p[2])
    return float(sum(max(0.0, model.decay * score - chance) for _, _, score in passages)), first, end


def trained_toxicity(docs: DataFrame, labels: DataFrame, buckets: int = 1 << 20, most_texts: int = 60_000,
                     id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Fit the model on the texts of ``docs`` that ``labels`` (``id_column``, ``label_column`` 0 or 1) covers.

    ``most_texts`` bounds the labelled texts it learns from; with more labels,
    those with the smallest hashed ids are used. Three quarters of the texts
    give the word counts, the rest the law of chance and the final score. A text
    counts once, however many copies of it are labelled.
    """
    marks = labels.select(F.col(id_column).alias("key"), F.col(label_column).cast("int").alias("toxic")).dropna().groupBy("key").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most_texts / max(1, marks.count()))
    marks = marks.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000)) if share < 1 else marks
    # At most about most_texts rows of two numbers each.
    known = docs.join(F.broadcast(marks), F.col(id_column) == F.col("key")).select(F.col(text_column).alias("text"), "toxic").where("text is not null")
    known = known.withColumn("name", F.xxhash64("text"))
    counted = known.where(F.pmod("name", F.lit(4)) != 3).repartition(8, "name").mapInArrow(_counted(buckets), "bucket int, toxic int, n bigint")
    found = counted.groupBy("bucket", "toxic").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    counts = np.zeros((buckets, 2))
    np.add.at(counts, (found["bucket"].to_numpy(int), found["toxic"].to_numpy(int)), found["n"].to_numpy())
    clean, toxic = counts.sum(0) + 1
    model = ToxicityModel(counts.astype(np.float32), float(toxic / (clean + toxic)))
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    rest = known.where(F.pmod("name", F.lit(4)) == 3).dropDuplicates(["name"])
    model = _with_chance(model, rest.mapInArrow(_best_sums(shared), "toxic int, words bigint, best double, mean_exp array<double>").toArrow().to_pandas())
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    return _with_line(model, rest.mapInArrow(_labelled_evidence(shared), "toxic int, evidence double").toArrow().to_pandas())


def scored_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score each whole text from 0 to 1, higher for likelier toxic.

    Returns ``id_column``, ``score``, and the best passage as ``passage_start``
    (word, from 0) and ``passage_words`` (0 if no word speaks for toxicity).
    Words here are runs of letters and digits. Null, empty and wordless texts
    get the lowest score. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_scored(shared), f"id {kind}, score double, passage_start int, passage_words int").withColumnRenamed("id", id_column)


_POWERS = np.linspace(0.1, 3.0, 30)


def _with_chance(model: ToxicityModel, sums) -> ToxicityModel:
    """Fit the law of chance passages on clean texts: expected exp(decay * score) is 1, and the spread follows from the best passages."""
    clean = sums[(sums["toxic"] == 0) & (sums["words"] > 0)]
    if len(clean):
        weights = clean["words"].to_numpy(float)
        expected = np.average(np.stack(clean["mean_exp"]), 0, weights)
        above = np.flatnonzero(expected >= 1)
        model.decay = float(_POWERS[above[0] if len(above) else -1])
        model.spread = float(np.mean(model.decay * clean["best"] - np.log(weights)) - EULER)
    return model


def _with_line(model: ToxicityModel, rows) -> ToxicityModel:
    """Fit score = logistic(offset + slope * log(1 + evidence)) by Newton steps, slightly drawn to the start."""
    if not len(rows):
        return model
    x = np.stack([np.ones(len(rows)), np.log1p(rows["evidence"].to_numpy(float))], 1)
    y, line, start = rows["toxic"].to_numpy(float), np.array([-2.0, 1.0]), np.array([-2.0, 1.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ line))
        slope = x.T @ (y - p) - 0.1 * (line - start)
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        line = line + np.clip(np.linalg.solve(bend, slope), -2, 2)
    model.offset, model.slope = float(line[0]), float(max(line[1], 0.01))
    return model


def _texts_scores(block: pa.RecordBatch, model: ToxicityModel) -> Iterator[np.ndarray]:
    found = word_places(block["text"], lower=True, between=BETWEEN)
    scores = word_scores(word_buckets(found, len(model.counts)), model)
    for first, end in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        yield scores[first:end]


def _counted(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, seen = np.zeros((2, buckets), np.int64), set()
        for batch in batches:
            for block in text_blocks(batch, "text"):
                found = word_places(block["text"], lower=True, between=BETWEEN)
                keys = word_buckets(found, buckets)
                for row, (name, toxic) in enumerate(zip(block["name"].to_pylist(), block["toxic"].to_pylist())):
                    if name not in seen:
                        seen.add(name)
                        totals[int(toxic > 0), np.unique(keys[found.first[row]:found.first[row + 1]])] += 1
        for toxic, total in enumerate(totals):
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used.astype(np.int32)), pa.array(np.full(len(used), toxic, np.int32)), pa.array(total[used])], ["bucket", "toxic", "n"])

    return run


def _best_sums(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(**shared.value)
        for batch in batches:
            for block in text_blocks(batch, "text"):
                words, best, powers = [], [], []
                for scores in _texts_scores(block, model):
                    words.append(len(scores))
                    best.append(max((p[2] for p in maximal_passages(scores)), default=0.0))
                    powers.append(np.exp(scores[:, None] * _POWERS).mean(0) if len(scores) else _POWERS * 0)
                yield pa.RecordBatch.from_arrays(
                    [block["toxic"], pa.array(words, pa.int64()), pa.array(best, pa.float64()), pa.array(powers, pa.list_(pa.float64()))],
                    ["toxic", "words", "best", "mean_exp"])

    return run


def _labelled_evidence(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(**shared.value)
        for batch in batches:
            for block in text_blocks(batch, "text"):
                found = [passage_evidence(scores, model)[0] for scores in _texts_scores(block, model)]
                yield pa.RecordBatch.from_arrays([block["toxic"], pa.array(found, pa.float64())], ["toxic", "evidence"])

    return run


def _scored(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(**shared.value)
        for batch in batches:
            for block in text_blocks(batch, "text"):
                found = [passage_evidence(scores, model) for scores in _texts_scores(block, model)]
                evidence, first, end = (np.array(x) for x in zip(*found))
                score = 1 / (1 + np.exp(-(model.offset + model.slope * np.log1p(evidence))))
                yield pa.RecordBatch.from_arrays(
                    [block["id"], pa.array(score), pa.array(first.astype(np.int32)), pa.array((end - first).astype(np.int32))],
                    ["id", "score", "passage_start", "passage_words"])

    return run

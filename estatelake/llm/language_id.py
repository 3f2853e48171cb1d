"""Language identification with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from estatelake.llm.memory import freed_after
from estatelake.llm.scratch import unused_name
from estatelake.llm.wordhash import text_blocks

UNKNOWN = "und"
#: A text counts as this many n-grams at most when its score is formed, since neighbouring n-grams aren't independent.
EVIDENCE = 60
_FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


@dataclass
class LanguageModel:
    """``weights[bucket, language]``: log-probability of an n-gram, less its mean over the languages."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray


def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_buckets(texts: list[str | None], buckets: int, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all 1- to 3-grams of each text, how many each has, and its number of letters.

    Texts are lower-cased; what is no letter counts as a space.
    """
    lowered = [(t or "").lower() for t in texts]
    codes = np.frombuffer(" ".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    own = letters[codes]
    codes = np.where(own, codes, np.uint32(32))
    sizes = np.array([len(t) + 1 for t in lowered], np.int64)
    firsts = np.cumsum(sizes) - sizes
    grams = np.empty((len(codes), 3), np.uint32)
    hashed = np.zeros(len(codes), np.uint32)
    # A text starts after the space that ends the one before it, so n-grams end within their text.
    for order, factor in enumerate(_FACTORS):
        before = np.concatenate((np.full(order, 32, np.uint32), codes))[:len(codes)]
        hashed = (hashed ^ before) * factor
        grams[:, order] = (hashed >> np.uint32(15)) ^ hashed
    return grams.reshape(-1) & np.uint32(buckets - 1), sizes * 3, np.add.reduceat(own, firsts) if len(firsts) else firsts


def trained_languages(docs: DataFrame, buckets: int = 1 << 16, most_texts: int = 20_000, smoothing: float = 0.5,
                      text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Fit the model on the rows of ``docs`` that have a language and a text.

    ``most_texts`` bounds the sample it learns from: with more such rows, those
    with the smallest hashes are used, about as many as the bound. All languages
    start with the same probability. Without any row there are no languages.
    """
    known = docs.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).where("text is not null and lang is not null")
    total = known.count()
    share = min(1.0, most_texts / max(1, total))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)) if share < 1 else known
    counts = sample.repartition(8).mapInArrow(freed_after(_counted(buckets)), "lang string, bucket int, n bigint")
    found = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    languages = sorted(found["lang"].unique())
    table = np.full((buckets, len(languages)), smoothing)
    np.add.at(table, (found["bucket"].to_numpy(int), np.searchsorted(languages, found["lang"])), found["n"].to_numpy())
    weights = np.log(table / table.sum(0)) if languages else table
    if languages:
        weights -= weights.mean(1, keepdims=True)
    return LanguageModel(languages, weights.astype(np.float32), np.zeros(len(languages)))


def identified(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add the predicted language of each whole text to ``docs``: ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter, and every text if the model knows no
    language, gets ``und`` with score 0. Between equally likely languages the
    first by name wins. A column of ``docs`` with one of the two names makes the
    new one start with an underscore.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    added = StructType([StructField(unused_name(docs, "lang_pred"), StringType()), StructField(unused_name(docs, "score"), DoubleType())])
    return docs.mapInArrow(freed_after(_scored(shared, text_column, added.names)), StructType([*docs.schema, *added]))


def _counted(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, totals = _letters(), {}
        for batch in batches:
            for block in text_blocks(batch, "text", 250_000):
                for lang in block["lang"].unique().to_pylist():
                    own = block["text"].filter(pc.equal(block["lang"], lang))
                    found, _, _ = ngram_buckets(own.to_pylist(), buckets, letters)
                    totals[lang] = totals.get(lang, 0) + np.bincount(found, minlength=buckets)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(total[used].astype(np.int64))], ["lang", "bucket", "n"])

    return run


def _scored(shared, text: str, added: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, letters = LanguageModel(**shared.value), _letters()
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for block in text_blocks(batch, text, 500_000):
                found, sizes, own = ngram_buckets(block[text].to_pylist(), len(model.weights), letters)
                best, score = np.full(len(sizes), len(model.languages)), np.zeros(len(sizes))
                if model.languages:
                    starts = np.cumsum(sizes) - sizes
                    total = np.stack([np.add.reduceat(model.weights[:, k][found], starts, dtype=np.float64) for k in range(len(model.languages))], 1)
                    likely = total * np.minimum(1, EVIDENCE / sizes)[:, None] + model.prior
                    chance = np.exp(likely - likely.max(1, keepdims=True))
                    chance /= chance.sum(1, keepdims=True)
                    best = np.where(own > 0, chance.argmax(1), best)
                    score = np.where(own > 0, chance.max(1), 0.0)
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array(names[best].tolist(), pa.string()), pa.array(score)],
                                                 [*block.schema.names, *added])

    return run

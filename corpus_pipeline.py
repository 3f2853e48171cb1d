"""Turn the ``documents`` table into tokens for training, stage by stage.

``run`` applies the stages in order. Each result is written as Parquet to the
shared checkpoint folder and read again by the next stage, so a lost executor
costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.exact_copies import without_copies
from estatelake.llm.jobs import table, tokenizer_file
from estatelake.llm.language_id import UNKNOWN, identified, trained_languages
from estatelake.llm.ngram_join import without_near_copies
from estatelake.llm.piece_tokenizer import encoded_pieces, piece_model
from estatelake.llm.scratch import stored
from estatelake.llm.source_mix import repeated_by_mix


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, and name it in ``lang`` where that is null.

    Those dropped are null or have no letter. Tables without any labelled text
    pass unchanged, since nothing can be learned from them.
    """
    model = trained_languages(docs)
    if not model.languages:
        return docs
    found = identified(docs, model)
    told = F.col(found.columns[-2])
    return found.where(told != UNKNOWN).withColumn("lang", F.coalesce("lang", told)).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each text; see ``without_copies`` for nulls and repeated rows."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its runs of five words; see ``without_near_copies``."""
    return without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of words; see ``mixed``."""
    return repeated_by_mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document; an empty one has no ids. Returns ``doc_id``, ``ids``, ``n_ids`` and ``verified``."""
    return encoded_pieces(docs, piece_model(tokenizer_file("piece_bpe_32k.model")))


STAGES = [
    ("languages", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

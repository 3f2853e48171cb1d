"""Jobs over the landed ``documents``, ``pages`` and ``labels`` tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.exact_copies import exact_copies
from estatelake.llm.language_id import identified, trained_languages
from estatelake.llm.ngram_join import linked_documents
from estatelake.llm.piece_tokenizer import decoded_pieces, encoded_pieces, piece_model
from estatelake.llm.repeated_passages import without_repeats
from estatelake.llm.scratch import scratch_dir
from estatelake.llm.secret_scan import found_secrets
from estatelake.llm.source_mix import mixed
from estatelake.llm.token_files import read_token_files, write_token_files
from estatelake.llm.toxicity import scored_toxicity, trained_toxicity
from estatelake.llm.url_rules import judged_urls

#: Host and path prefix of the pages to block or allow; the longest rule that fits decides.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
END_OF_TEXT = 2
TOXIC_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, which models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their runs of four words."""
    return linked_documents(table(spark, folder, "documents"), words=4, percent=85)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one has, as a digest."""
    left = without_repeats(table(spark, folder, "documents"), length=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix with weighted sources."""
    return mixed(table(spark, folder, "documents").select("doc_id", "source", "text")).select("doc_id", "size", "source_size", "target", "taken")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by its URL."""
    return judged_urls(table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "rule string, verdict string"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model that saw no held-out one."""
    docs = table(spark, folder, "documents")
    model = trained_languages(docs.where(~held_out(F.col("doc_id"))))
    return identified(docs.select("doc_id", "text"), model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def identical_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text but for the case of A-Z; the latest stays."""
    return exact_copies(table(spark, folder, "documents"), keep="largest")


def token_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and read back where each lies, with a checksum of its ids."""
    path = tokenizer_file("byte_bpe_50k.json")
    files = write_token_files(table(spark, folder, "documents"), path, scratch_dir(spark, "tokens"), END_OF_TEXT)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as SentencePiece ids, and the text that these ids decode to."""
    model = piece_model(tokenizer_file("piece_bpe_32k.model"))
    return decoded_pieces(encoded_pieces(table(spark, folder, "documents"), model), model)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a model that saw no label of a held-out one."""
    docs = table(spark, folder, "documents")
    model = trained_toxicity(docs, table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    return scored_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: how many of each kind that wording tells, with a digest of them, and all spans."""
    found = found_secrets(table(spark, folder, "documents"))
    by_wording = ("assign", "access", "hex")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in by_wording),
        F.sha2(listed(of(*by_wording)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )

"""Exact deduplication by merging sorted runs of text digests in a tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.llm.scratch import stored, unused_name
from estatelake.llm.textsql import lower_ascii

#: Runs at the start; every round merges them in pairs.
RUNS = 8
_TEXT = ["digest", "check", "n_bytes"]


def exact_copies(docs: DataFrame, keep: str = "smallest", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find texts that are identical after lower-casing A-Z, and the row of each that stays.

    Rows start in runs, each a table of different digests. Every round sorts and
    merges two runs each, part by part, keeping one row per text with the
    smallest (or ``largest``) id and the number of copies, until one run is left.
    Copies thus disappear round by round, however many there are. Texts count as
    equal only if their SHA-256, a second hash and their length agree.

    Null counts as the empty text. A null id stays only if the text has no other.
    Rows that repeat the id of the row that stays are marked as kept as well.
    Returns one row per row of ``docs``: ``id_column``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (lowercase hex).
    """
    digests = stored(_digests(docs, id_column, text_column))
    texts = _merged(digests, keep)
    return digests.join(texts, _TEXT).select(
        F.col("id").alias(id_column), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def without_copies(docs: DataFrame, keep: str = "smallest", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without exact copies; one row of each text stays, as ``exact_copies`` says.

    If a row stands in ``docs`` several times with the same id and text, one of them stays.
    """
    names = [unused_name(docs, f"_{c}") for c in _TEXT]
    first, repeats = unused_name(docs, "_keep_id"), unused_name(docs, "_repeats")
    texts = stored(_merged(_digests(docs, id_column, text_column), keep))
    texts = texts.select(*(F.col(c).alias(n) for c, n in zip(_TEXT, names)), F.col("keep_id").alias(first), F.col("repeats").alias(repeats))
    marked = docs.withColumns(dict(zip(names, _text_keys(text_column))))
    # The id is part of the key, so that the copies of a text spread over all tasks.
    same = [marked[n] == texts[n] for n in names]
    kept = marked.join(texts, [*same, marked[id_column].eqNullSafe(texts[first])]).drop(*(texts[n] for n in names))
    single = kept.where(F.col(repeats) == 1)
    if not texts.where(F.col(repeats) > 1).isEmpty():
        single = single.union(kept.where(F.col(repeats) > 1).dropDuplicates(names))
    return single.select(*docs.columns)


def _digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).alias("id"), *(key.alias(name) for key, name in zip(_text_keys(text_column), _TEXT)))


def _text_keys(text_column: str) -> tuple[Column, Column, Column]:
    text = lower_ascii(F.coalesce(F.col(text_column), F.lit("")))
    return F.unhex(F.sha2(text, 256)), F.xxhash64(text), F.octet_length(text)


def _merged(digests: DataFrame, keep: str) -> DataFrame:
    """One row per text: ``keep_id``, ``group_size`` and ``repeats``, the rows that have the kept id."""
    # A null id loses against all others: it comes last where the smallest is sought, and first for the largest.
    choose, best = {"smallest": (F.min, F.least), "largest": (F.max, F.greatest)}[keep]
    known = F.col("id").isNull() if keep == "smallest" else F.col("id").isNotNull()
    number = F.pmod(F.xxhash64("id"), F.lit(RUNS))
    ids = digests.groupBy(number.alias("run"), *_TEXT, "id").agg(F.count("*").alias("repeats"))
    runs = [ids.where(F.col("run") == run).groupBy(*_TEXT).agg(
        choose(F.struct(known.alias("known"), "id", "repeats")).alias("best"), F.sum("repeats").alias("group_size")) for run in range(RUNS)]

    def merge(one: DataFrame, other: DataFrame) -> DataFrame:
        """Both runs are sorted by text, so equal ones meet as the merge goes along."""
        both = one.hint("merge").join(other.select(*_TEXT, F.col("best").alias("other"), F.col("group_size").alias("more")), _TEXT, "full_outer")
        size = F.coalesce("group_size", F.lit(0)) + F.coalesce("more", F.lit(0))
        return both.select(*_TEXT, best("best", "other").alias("best"), size.alias("group_size"))

    while len(runs) > 1:
        runs = [merge(*pair) for pair in zip(runs[::2], runs[1::2])]
    return runs[0].select(*_TEXT, F.col("best.id").alias("keep_id"), "group_size", F.col("best.repeats").alias("repeats"))

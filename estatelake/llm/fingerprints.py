"""Order MinHash fingerprints of texts, built from Spark expressions alone.

Unlike a plain MinHash they depend on the order of what the texts share, so
they follow edit distance: moved passages lower the likeness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.llm.scratch import unused_name

GRAM_WORDS = 3
SLOT_BITS = 6
PER_SLOT = 2
#: Low bits of a packed number that hold a gram's place in the text; the others hold its hash.
PLACE_BITS = 26
_PLACE = (1 << PLACE_BITS) - 1
_SPACES = " \t\n\x0b\f\r"


def fingerprinted(df: DataFrame, text_column: str, name: str) -> DataFrame:
    """Add the fingerprint of each whole text of ``text_column`` to ``df`` as the string ``name``.

    Runs of up to three words, each numbered by how often it came before in the
    text, are hashed into 64 slots. Each slot takes its two smallest hashes, in
    the order they have in the text, and its signature is the hash of both.
    The string lists slot and signature of all slots that got any. Equal texts
    have equal fingerprints; null, empty and blank texts have the empty string.
    """
    step = unused_name(df, f"_{name}_step")
    here = F.col(step)
    trimmed = F.btrim(F.coalesce(F.col(text_column), F.lit("")), F.lit(_SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    df = df.withColumn(step, F.transform(words, lambda word: F.xxhash64(word)))
    # Every step reads the one before it more than once, which keeps Spark from computing it again for each word.
    df = df.withColumn(step, F.sort_array(F.transform(here, lambda word, i: _packed(
        F.xxhash64(word, *(F.get(here, i + k) for k in range(1, GRAM_WORDS))), i))))
    df = df.withColumn(step, F.sort_array(F.transform(here, lambda gram, i: _packed(
        F.xxhash64(_hash(gram), _number(here, gram, i)), gram.bitwiseAND(F.lit(_PLACE))))))
    df = df.withColumn(step, F.filter(here, lambda gram, i: (i < PER_SLOT) | (_slot(F.get(here, i - PER_SLOT)) != _slot(gram))))
    heads = F.filter(F.transform(here, lambda gram, i: F.when((i == 0) | (_slot(F.get(here, i - 1)) != _slot(gram)), _signature(here, gram, i))), lambda s: s.isNotNull())
    return df.withColumn(name, F.array_join(heads, " ")).drop(step)


def likeness(a: Column, b: Column) -> Column:
    """Share of slots with equal signatures among those that either fingerprint uses; 1 if neither uses any."""
    one, two = (F.filter(F.split(x, " "), lambda s: s != "") for x in (a, b))
    used = F.size(F.array_union(*(F.transform(x, lambda s: F.substring(s, 1, 2)) for x in (one, two))))
    return F.when(a == b, F.lit(1.0)).otherwise(F.size(F.array_intersect(one, two)) / used)


def _packed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.cast("bigint").bitwiseAND(F.lit(_PLACE)))


def _hash(gram: Column) -> Column:
    return F.shiftright(gram, PLACE_BITS)


def _slot(gram: Column) -> Column:
    return F.shiftrightunsigned(gram, 64 - SLOT_BITS)


def _number(grams: Column, gram: Column, i: Column) -> Column:
    """How many equal grams stand before place ``i`` of the sorted ``grams``, by halving steps."""
    def same(back: Column) -> Column:
        return (i >= back) & (_hash(F.get(grams, i - back)) == _hash(gram))

    steps = F.array(*(F.lit(1 << k) for k in reversed(range(PLACE_BITS))))
    return F.when(same(F.lit(1)), F.aggregate(steps, F.lit(0), lambda n, step: n + F.when(same(n + step), step).otherwise(0))).otherwise(0)


def _signature(grams: Column, gram: Column, i: Column) -> Column:
    own = F.filter(F.slice(grams, i + 1, F.lit(PER_SLOT)), lambda g: _slot(g) == _slot(gram))
    placed = F.sort_array(F.transform(own, lambda g: F.struct(g.bitwiseAND(F.lit(_PLACE)).alias("place"), _hash(g).alias("hash"))))
    signed = F.xxhash64(F.transform(placed, lambda g: g["hash"])).bitwiseAND(F.lit(0xFFFFFFFF))
    return F.concat(F.lpad(F.hex(_slot(gram)), 2, "0"), F.lpad(F.hex(signed), 8, "0"))

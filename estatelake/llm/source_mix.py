"""Mix documents of several sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelake.llm.scratch import stored, unused_name
from estatelake.llm.textsql import word_count

#: Parts of the sampling order that are summed before the exact cut is looked for in one of them.
BINS = 4096


def source_targets(sizes: DataFrame, max_repeats: int = 3, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Target size of each source from its size (columns ``source``, ``source_size``).

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the sum of all sizes. No target exceeds ``max_repeats`` times its source's
    size; what is over is shared among the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    number = (F.row_number().over(order) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (number + 1).cast("int")).cast("double"))
    weighed = weighed.withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    # Sources fill up in the order of most / weight; the first that doesn't sets the level for all after it.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    everything = Window.partitionBy()
    level = weighed.select("*", ((F.sum("source_size").over(everything) - before)
                                 / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))).alias("level"))
    final = F.max(F.when(F.col("most") >= F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    return level.select("source", "source_size", F.least("most", final * F.col("weight")).alias("target"))


def mixed(docs: DataFrame, max_repeats: int = 3, weights: tuple[int, ...] = (1, 2, 3), favour: Column | None = None,
          seed: int = 0, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Say how often each document goes into a mix with the sizes of ``source_targets``.

    A document's size is its number of words. Every document of a source is
    taken as often as its target holds the source in whole. The rest is a Pareto
    sample: documents are ranked by random odds divided by the odds of their
    inclusion and taken in that order until the target is met as nearly as whole
    documents allow. Inclusion is the missing share of the source, times the
    positive factor ``favour``. By default, longer texts are favoured: the factor
    is the square root of their length in thousands of characters, from 1/2 to 2.
    The random numbers come from ``seed``
    and the id alone, so reruns agree; rows that share id and source go together.

    Returns ``docs`` with ``size``, ``source_size``, ``target``, ``copies`` and
    ``taken`` (size times copies) after its own columns; a column of ``docs``
    with one of these names makes the new one start with an underscore. Texts
    that are null or have no words have size 0. A null source is a source.
    """
    names = {c: unused_name(docs, c) for c in ("size", "source_size", "target", "copies", "taken")}
    if favour is None:
        favour = F.least(F.greatest(F.sqrt(F.length(text_column) / 1000), F.lit(0.5)), F.lit(2.0))
    factor = F.greatest(favour.cast("double"), F.lit(1e-9))
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 11) + 0.5) / float(2**53)
    rows = stored(docs.select(F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"),
                              drawn.alias("drawn"), factor.alias("factor")))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), max_repeats, weights)
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = stored(targets.select("*", F.floor(times + 1e-9).alias("whole"), F.greatest(times - F.floor(times + 1e-9), F.lit(0.0)).alias("part")))

    ranked = rows.join(sources, rows.source.eqNullSafe(sources.source)).select(
        sources.source, "size", "source_size", (F.col("target") - F.col("whole") * F.col("source_size")).alias("missing"),
        _rank(F.col("drawn"), F.col("part"), F.col("factor")).alias("rank"))
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") * BINS)).where("size > 0")
    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select(F.col("source").alias("of"), F.col("bin").alias("in_bin"), "bin_size", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)).alias("start"))
    edge = ranked.join(bins, ranked.source.eqNullSafe(F.col("of")) & (F.col("bin") == F.col("in_bin")))
    edge = edge.where("start <= missing")
    inside = Window.partitionBy("source", "bin").orderBy("rank", "size").rowsBetween(Window.unboundedPreceding, -1)
    edge = edge.withColumn("before", F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    cuts = edge.where(F.col("before") + F.col("size") / 2 <= F.col("missing")).groupBy("source").agg(F.max("rank").alias("cut"))
    plan = stored(sources.join(cuts.withColumnRenamed("source", "of"), sources.source.eqNullSafe(F.col("of")), "left").drop("of"))

    key, cut, whole, part = (unused_name(docs, f"_{c}") for c in ("mix_source", "cut", "whole", "part"))
    plan = plan.select(F.col("source").alias(key), F.col("source_size").alias(names["source_size"]), F.col("target").alias(names["target"]),
                       F.col("cut").alias(cut), F.col("whole").alias(whole), F.col("part").alias(part))
    out = docs.withColumn(names["size"], word_count(F.col(text_column))).join(plan, F.col(source_column).eqNullSafe(F.col(key)))
    again = F.coalesce(_rank(drawn, F.col(part), factor) <= F.col(cut), F.lit(False)).cast("int")
    out = out.withColumn(names["copies"], (F.col(whole) + again).cast("int"))
    out = out.withColumn(names["taken"], F.col(names["size"]) * F.col(names["copies"]))
    return out.select(*docs.columns, *names.values())


def repeated_by_mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mixed`` says, with the columns of ``docs``."""
    out = mixed(docs, **options)
    copies = out.columns[-2]
    return out.where(F.col(copies) > 0).select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(copies))).alias(copies)).select(*docs.columns)


def _rank(drawn: Column, part: Column, factor: Column) -> Column:
    """Place in the Pareto order, from 0 to 1: random odds over inclusion odds, times the source's own odds.

    That last factor is the same for a whole source, so it keeps the order and
    spreads the ranks evenly whatever the source's share is.
    """
    chance = F.least(part * factor, F.lit(1 - 1e-9))
    relative = (chance / (1 - chance)) / (part / (1 - part))
    odds = F.when(part <= 0, drawn / (1 - drawn)).otherwise(drawn / (1 - drawn) / relative)
    return odds / (1 + odds)

"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.llm.scratch import stored


def components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (columns ``a``, ``b``) with the smallest node of its component.

    Every pass links the larger neighbours of each node, and then its smaller
    ones, to the smallest node next to it, until only stars around the
    smallest node of each component are left; this takes about log(n) passes.
    Neighbours meet in joins and minima, never in one list, so a node with
    very many links is no bottleneck. Returns ``node`` and ``component``, with
    a row for each node that has an edge to another one.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct())
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
        outer = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("low").alias("near")).distinct()
        least = outer.groupBy("node").agg(F.min("near").alias("low"))
        inner = outer.join(least, "node").where("near <> low").select(F.col("near").alias("node"), F.col("low").alias("near"))
        links = stored(inner.union(least).distinct())
    least = links.select("near").distinct()
    return links.select("node", F.col("near").alias("component")).union(least.select("near", "near"))


def _state(links: DataFrame) -> tuple:
    """Number and checksum of the links, which stay the same once they are final."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first())

"""Judge URLs by host and path rules that are found through their rarest literal token."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.llm.textsql import lower_ascii

_PARTS = r"^[\s\S]*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, _PARTS, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def rule_index(rules: DataFrame, places: DataFrame) -> DataFrame:
    """Give each rule its pattern and the literal token that fewest URLs have.

    ``rules`` has ``rule`` (host and path prefix, such as ``example.com/de/``)
    and ``verdict``; ``places`` has ``place``, the host and path of each URL. A
    rule's last token may go on in the URL and isn't used. A rule without any
    token is filed under the empty one, which all URLs have.
    """
    tokens = F.split("rule", "[./]")
    known = rules.distinct().select(
        "rule", "verdict", F.concat(F.lit(r"^(?:[^/]*\.)?\Q"), "rule", F.lit(r"\E")).alias("pattern"),
        F.explode(F.array_union(F.filter(F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))), lambda t: t != ""), F.array(F.lit("")))).alias("token"))
    used = places.select(F.explode(place_tokens(F.col("place"))).alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    counted = known.join(used, "token", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    # The empty token comes last whatever its count, so it serves only rules without another.
    best = F.min(F.struct((F.col("token") == "").alias("blank"), "n", "token"))["token"]
    return counted.groupBy("rule", "verdict", "pattern").agg(best.alias("token"))


def place_tokens(place: Column) -> Column:
    """The distinct literal tokens of a host and path, with the empty one."""
    return F.array_union(F.split(place, "[./]"), F.array(F.lit("")))


def judged_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id",
                url_column: str = "url") -> DataFrame:
    """Judge every URL by the longest rule that fits it, or ``default`` if none does.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's path. Each URL fetches the rules filed under its own tokens, and only
    their patterns run. Null URLs and those without ``://`` have an empty host
    and path, which no rule fits. If one rule has two verdicts, ``block`` wins.

    Returns one row per row of ``pages``: ``id_column``, ``host``, ``path``,
    ``rule`` and ``verdict``. Other columns are ignored.
    """
    rows = pages.select(F.col(id_column).alias("id"), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    places = rows.select(F.concat("host", "path").alias("place")).distinct()
    candidates = places.withColumn("token", F.explode(place_tokens(F.col("place")))).join(rule_index(rules, places), "token")
    fitting = candidates.where(F.expr("place rlike pattern"))
    longest = fitting.groupBy("place").agg(F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias("best"))
    found = longest.select("place", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    return rows.withColumn("place", F.concat("host", "path")).join(found, "place", "left").select(
        F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))

"""Forecasts of commune prices that borrow strength from the department and the whole market.

A single commune's monthly price rests on few sales. Its forecast is the level
of the whole market over the latest year, times the commune's usual distance
from the market. A commune with few prices leans on its department's distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AHEAD = 12
#: Months with a price that the department's distance counts for beside the commune's own.
DEPARTMENT_WEIGHT = 2
MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def monthly_prices(rows: DataFrame) -> DataFrame:
    """Mean price per commune and month, with the months numbered from year 0 in ``month``."""
    price = F.col("moy_prix_m2_apt_maison")
    good = F.when((price > 0) & ~F.isnan(price) & (price < float("inf")), price)
    number = F.substring("annee_mois", 1, 4).cast("int") * 12 + F.substring("annee_mois", 6, 2).cast("int") - 1
    communes = rows.where((F.col("echelle_geo") == "commune") & F.col("annee_mois").rlike(MONTH))
    return communes.groupBy("code_geo", number.alias("month")).agg(
        F.avg(good).alias("price"), F.min("code_parent").alias("parent")).where("price is not null")


def commune_price_forecast(prices: DataFrame) -> DataFrame:
    """Forecast the year after the latest month, and the year before it as it could have been forecast then.

    ``prices`` is a stored table of :func:`monthly_prices`, read several times.
    Every commune with a price up to twelve months before the latest month gets
    24 rows: ``prix_prevu`` beside the real price ``prix_reel`` and the latest
    price known when the forecast was made, ``prix_naif``.
    """
    dated = prices.withColumn("last", prices.agg(F.max("month")).scalar())
    known = dated.withColumn("origin", F.explode(F.array(F.col("last") - AHEAD, F.col("last")))).where("month <= origin")

    log = F.ln("price")
    market = known.groupBy("origin", "month").agg(F.percentile_approx(log, 0.5, 10_000).alias("market"))
    recent = F.avg(F.when(F.col("month") > F.col("origin") - AHEAD, F.col("market")))
    base = market.groupBy("origin").agg(F.coalesce(recent, F.max_by("market", "month")).alias("base"))
    apart = known.join(F.broadcast(market), ["origin", "month"]).withColumn("apart", log - F.col("market"))
    communes = apart.groupBy("origin", "last", "code_geo").agg(
        F.median("apart").alias("own"), F.count("*").alias("n"), F.max_by("price", "month").alias("prix_naif"), F.max_by("parent", "month").alias("parent"))
    departments = communes.groupBy("origin", "parent").agg(F.percentile_approx("own", 0.5, 10_000).alias("shared"))
    fitted = communes.join(departments, (communes.origin == departments.origin) & communes.parent.eqNullSafe(departments.parent)).drop(
        departments.origin, departments.parent).join(F.broadcast(base), "origin")
    distance = (F.col("n") * F.col("own") + DEPARTMENT_WEIGHT * F.col("shared")) / (F.col("n") + DEPARTMENT_WEIGHT)
    old = fitted.where(F.col("origin") < F.col("last")).select("code_geo")
    ahead = fitted.join(old, "code_geo", "left_semi").select(
        "code_geo", "prix_naif", F.exp(F.col("base") + distance).alias("prix_prevu"),
        F.explode(F.sequence(F.col("origin") + 1, F.col("origin") + AHEAD)).alias("month"))
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1)
    return ahead.join(prices.select("code_geo", "month", F.col("price").alias("prix_reel")), ["code_geo", "month"], "left").select(
        "code_geo", name.alias("annee_mois"), "prix_reel", "prix_naif", "prix_prevu")

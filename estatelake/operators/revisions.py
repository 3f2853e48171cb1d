"""Current figures: for each area, level and month, only the rows of its latest delivery.

A later delivery replaces every earlier row of the same key; exact repeats
collapse to one row. The merge is associative and idempotent, so merging all
deliveries at once, one at a time, or replaying a delivery gives the same
table. That is what lets the streaming merge restart safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.operators import curation, staging

KEY = ("echelle_geo", "code_geo", "annee_mois")


def latest_rows(df: DataFrame, key: tuple[str, ...] = KEY, version: str = "date_extraction") -> DataFrame:
    """Distinct rows whose ``version`` is the latest of their key (NULL key values match).

    The latest version per key is a combinable aggregate; the rows are then
    matched to it with a null-safe equi-join. Unlike a window partitioned by
    the key, the join's hot partitions (a key holding a large share of the
    rows) can be split by adaptive skew handling, and the final distinct
    combines map-side.
    """
    latest = df.groupBy(*key).agg(F.max(version).alias("__latest"))
    cond = None
    for k in key:
        c = df[k].eqNullSafe(latest[k])
        cond = c if cond is None else cond & c
    cond = cond & (df[version] == latest["__latest"])
    return df.join(latest, cond, "left_semi").distinct()


def merge_revisions(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of delivered rows into the current table."""
    both = batch if current is None else current.unionByName(batch)
    return latest_rows(both)


def current_trends(landed: DataFrame) -> DataFrame:
    """National monthly trends over the current (latest-delivery) figures only.

    The level is part of the revision key, so keeping department rows before
    finding the latest delivery gives the same rows and shuffles far fewer.
    """
    departments = staging.filter_geo_level(landed, staging.DEPARTEMENT)
    return curation.monthly_trends(staging.stage_monthly_rows(latest_rows(departments)))


def trends_as_delivered(landed: DataFrame) -> DataFrame:
    """Monthly sales and mean price per level as they stood after each delivery.

    A delivery changes a month's totals by what its area-months say now less
    what they said before, so each delivered row is counted once and not again
    for every later delivery. Prices are summed as decimals: a replaced price
    leaves no rounding residue. Those that are not finite are counted instead,
    and make the mean what plain addition gives.
    """
    given = F.col("moy_prix_m2_apt_maison")
    price = given.try_cast("decimal(24,8)")
    endless = {"n_nan": F.isnan(given), "n_up": given == float("inf"), "n_down": given == float("-inf")}
    rows = landed.where(F.col("annee_mois").isNotNull())
    delivered = rows.distinct().groupBy(*KEY, "date_extraction").agg(
        F.coalesce(F.sum("nb_ventes_maison"), F.lit(0)).alias("nb_ventes_maison"),
        F.coalesce(F.sum("nb_ventes_appartement"), F.lit(0)).alias("nb_ventes_appartement"),
        F.coalesce(F.sum(price), F.lit(0).cast("decimal(24,8)")).alias("prices"),
        F.count(price).alias("n_prices"),
        *(F.count_if(found).alias(name) for name, found in endless.items()),
    )
    figures = ("nb_ventes_maison", "nb_ventes_appartement", "prices", "n_prices", *endless)
    earlier = Window.partitionBy(*KEY).orderBy("date_extraction")
    is_new = (F.row_number().over(earlier) == 1) & F.col("code_geo").isNotNull()
    changes = delivered.select(
        "echelle_geo", "annee_mois", "date_extraction", is_new.cast("bigint").alias("n_areas"),
        *((F.col(c) - F.coalesce(F.lag(c).over(earlier), F.lit(0))).alias(c) for c in figures),
    ).groupBy("echelle_geo", "annee_mois", "date_extraction").agg(*(F.sum(c).alias(c) for c in ("n_areas", *figures)))
    so_far = Window.partitionBy("echelle_geo", "annee_mois").orderBy("date_extraction")
    totals = changes.select(
        "echelle_geo", "annee_mois", "date_extraction", F.lead("date_extraction").over(so_far).alias("until"),
        *(F.sum(c).over(so_far).alias(c) for c in ("n_areas", *figures)),
    )
    # Totals hold until the next delivery that changes them; the instants in between repeat them.
    instants = rows.agg(F.sort_array(F.collect_set("date_extraction"))).scalar()
    at = F.array_position("instants", F.col("date_extraction"))
    end = F.coalesce(F.array_position("instants", F.col("until")), F.size("instants") + 1)
    held = totals.withColumn("instants", instants).withColumn("instant", F.explode(F.slice("instants", at.cast("int"), (end - at).cast("int"))))
    return held.select(
        "echelle_geo", "annee_mois", F.col("instant").alias("date_extraction"), "n_areas",
        F.col("nb_ventes_maison").cast("bigint").alias("nb_ventes_maison"),
        F.col("nb_ventes_appartement").cast("bigint").alias("nb_ventes_appartement"),
        F.when((F.col("n_nan") > 0) | ((F.col("n_up") > 0) & (F.col("n_down") > 0)), float("nan"))
        .when(F.col("n_up") > 0, float("inf")).when(F.col("n_down") > 0, float("-inf"))
        .when(F.col("n_prices") > 0, F.col("prices").cast("double") / F.col("n_prices")).alias("moy_prix_m2_apt_maison"),
    )

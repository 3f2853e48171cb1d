"""Cheap approximate profiles: distinct areas per month, price deciles, median prices.

These use Spark's mergeable sketches: HyperLogLog++ for distinct counts and the
Greenwald-Khanna quantile summary behind ``percentile_approx``. Both are built
per partition and merged, so the memory per group is fixed by the accuracy
setting, not by the number of rows, and a hot group costs no more than a
small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Buckets of the distinct-count sketch, as a power of two. 2^14 keeps the
# standard error under 1%, and small groups, where one collision would count
# for much, are counted exactly.
DISTINCT_LOG_BUCKETS = 14
# Quantile summary accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_areas_by_month(df: DataFrame, log_buckets: int = DISTINCT_LOG_BUCKETS) -> DataFrame:
    """Estimated distinct ``code_geo`` per level and month."""
    return (
        df.where(F.col("annee_mois").isNotNull())
        .groupBy("echelle_geo", "annee_mois")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("code_geo", log_buckets)).cast("bigint").alias("n_areas_approx"))
    )


def approx_price_deciles_by_level(df: DataFrame, price: str = "moy_prix_m2_apt_maison",
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate deciles 1..9 of a price per level, with the exact number of values."""
    probs = [d / 10 for d in range(1, 10)]
    return (
        df.where(F.col(price).isNotNull())
        .groupBy("echelle_geo")
        .agg(
            F.count(F.lit(1)).alias("n_values"),
            F.percentile_approx(price, probs, accuracy).alias("q"),
        )
        .select("echelle_geo", "n_values", F.posexplode("q").alias("i", "price"))
        .select("echelle_geo", (F.col("i") + 1).cast("int").alias("decile"), "n_values", "price")
    )


def approx_median_price_by_department(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median commune apartment price per m² per parent department."""
    price = F.col("moy_prix_m2_appartement")
    return (
        df.where((F.col("echelle_geo") == "commune") & price.isNotNull() & (price > 0))
        .groupBy("code_parent")
        .agg(
            F.count(F.lit(1)).alias("n_values"),
            F.percentile_approx(price, 0.5, accuracy).alias("median_prix_m2_appartement"),
        )
    )


OUTLIER_FACTOR = 5.0


def price_outliers(df: DataFrame, price: str = "moy_prix_m2_apt_maison", factor: float = OUTLIER_FACTOR,
                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Rows whose price is ``factor`` times above or below their area's median price.

    Per area (level, code), over rows with a price above 0 (repeats count),
    the median is the value at rank ceil(n / 2) from the quantile sketch: exact
    while an area has fewer than ``accuracy`` values, within n / accuracy
    ranks beyond. The sketch is combined map-side, so a hot area costs no
    more memory than a small one; the rows are then matched to their area's
    median with an equi-join that adaptive execution can split when skewed.
    """
    p = F.col(price)
    rows = df.where(p.isNotNull() & (p > 0))
    medians = rows.groupBy("echelle_geo", "code_geo").agg(
        F.percentile_approx(price, 0.5, accuracy).alias("median_price"))
    ratio = p / F.col("median_price")
    return (
        rows.join(medians, ["echelle_geo", "code_geo"])
        .where((ratio > factor) | (ratio < 1.0 / factor))
        .select("echelle_geo", "code_geo", "annee_mois", "date_extraction",
                p.alias("price"), "median_price", F.round(ratio, 4).alias("ratio"))
    )

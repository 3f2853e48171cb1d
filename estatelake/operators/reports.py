"""Market reports over the staged monthly detail rows.

Every report aggregates first and only then sorts, windows or limits, so the
sorts and windows see one row per month or per department, never raw rows.
Top-k reports compile to Spark's ``TakeOrderedAndProject`` (a per-partition
top-k followed by a merge of k rows per partition), not a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions.measures import percent_change, round_measure, total_sales
from estatelake.operators.staging import CODE

MONTH = "date_mutation"
PRICE = "valeur_fonciere_moyenne"
FLAT_PRICE = "prix_m2_moyen_appartement"
HOUSE_PRICE = "prix_m2_moyen_maison"


def period_covered(detail: DataFrame) -> DataFrame:
    """Earliest and latest month, compared as text; NULLs on an empty table."""
    return detail.agg(F.min(MONTH).alias("date_debut"), F.max(MONTH).alias("date_fin"))


def filter_positive_prices(detail: DataFrame, cols: tuple[str, ...] = (FLAT_PRICE, HOUSE_PRICE)) -> DataFrame:
    """Rows where every one of ``cols`` is above 0."""
    cond = None
    for c in cols:
        cond = (F.col(c) > 0) if cond is None else (cond & (F.col(c) > 0))
    return detail.where(cond)


def mean_price_by_type(detail: DataFrame) -> DataFrame:
    """Mean apartment and house price per m² over rows where both are above 0.

    Rounded to whole euros, halves away from zero; one row of NULLs when no
    row qualifies.
    """
    return filter_positive_prices(detail).agg(
        round_measure(F.avg(FLAT_PRICE), 0).alias("prix_m2_appart"),
        round_measure(F.avg(HOUSE_PRICE), 0).alias("prix_m2_maison"),
    )


def department_price_by_type(detail: DataFrame) -> DataFrame:
    """Per department, the mean apartment and house price over rows where both are above 0."""
    return (
        filter_positive_prices(detail)
        .groupBy(CODE)
        .agg(
            round_measure(F.avg(FLAT_PRICE), 0).alias("prix_m2_appart"),
            round_measure(F.avg(HOUSE_PRICE), 0).alias("prix_m2_maison"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def monthly_mean_price(detail: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per month (and optional keys), the unweighted mean of ``valeur_fonciere_moyenne``."""
    return detail.groupBy(*keys, MONTH).agg(F.avg(PRICE).alias("m"))


def lag_rows(value: str, order: str, n: int = 12, partition: tuple[str, ...] = ()):
    """The value ``n`` rows earlier in ``order`` (rows, not calendar months)."""
    w = Window.orderBy(F.asc_nulls_last(order))
    if partition:
        w = Window.partitionBy(*partition).orderBy(F.asc_nulls_last(order))
    return F.lag(value, n).over(w)


def year_over_year(detail: DataFrame, lag: int = 12, by: tuple[str, ...] = ()) -> DataFrame:
    """Monthly mean price against the mean ``lag`` rows earlier, per ``by`` group.

    The lag is taken once as a column; both the rounded previous value and the
    percent change use the unrounded means. Every month is returned.
    """
    monthly = monthly_mean_price(detail, by)
    with_prev = monthly.withColumn("p", lag_rows("m", MONTH, lag, by))
    return with_prev.select(
        *by,
        MONTH,
        round_measure("m", 0).alias("prix_actuel"),
        round_measure("p", 0).alias("prix_annee_precedente"),
        round_measure(percent_change("m", "p"), 2).alias("evolution_pct"),
    )


def price_year_over_year(detail: DataFrame, lag: int = 12, last: int = 12) -> DataFrame:
    """The national year-over-year report: the ``last`` newest months, newest first.

    The window has no partition key, but it runs after the monthly
    aggregation, so it sees one row per month whatever the data volume. The
    lag is computed before the limit.
    """
    return year_over_year(detail, lag).orderBy(F.desc_nulls_last(MONTH)).limit(last)


def department_year_over_year(detail: DataFrame, lag: int = 12) -> DataFrame:
    """Year-over-year change for every department and month (NULL code is its own group)."""
    return year_over_year(detail, lag, by=(CODE,))


def top_departments_by_volume(detail: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` departments with the most sales, ties by code ascending, NULL last.

    The row total is house + apartment sales; a NULL code is its own group.
    """
    return (
        detail.groupBy(CODE)
        .agg(F.sum(total_sales()).cast("bigint").alias("total_transactions"))
        .orderBy(F.desc_nulls_last("total_transactions"), F.asc_nulls_last(CODE))
        .limit(k)
    )


def top_departments_by_price(detail: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` departments with the highest rounded mean price, ties by code."""
    return (
        detail.groupBy(CODE)
        .agg(round_measure(F.avg(PRICE), 0).alias("prix_moyen_m2"))
        .orderBy(F.desc_nulls_last("prix_moyen_m2"), F.asc_nulls_last(CODE))
        .limit(k)
    )


def top_areas_by_volume(landed: DataFrame, level: str = "commune", k: int = 10) -> DataFrame:
    """The ``k`` areas of one level with the most house and apartment sales."""
    return (
        landed.where(F.col("echelle_geo") == F.lit(level))
        .groupBy("code_geo")
        .agg(F.sum(total_sales()).cast("bigint").alias("total_transactions"))
        .orderBy(F.desc("total_transactions"), F.asc_nulls_last("code_geo"))
        .limit(k)
    )


def _month_index(month):
    """yyyy-MM text to a running month number; NULL for any other text."""
    valid = month.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")
    return F.when(valid, F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1)


def _month_text(index):
    year = F.floor(index / 12).cast("int")
    mon = (index - year * 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, mon)


def missing_months(detail: DataFrame) -> DataFrame:
    """Months of the staged period absent from each department's series.

    The period runs over every calendar month between the smallest and the
    largest ``yyyy-MM`` month of all rows. Instead of pairing every department
    with every month, each department's present months are sorted in a
    window and only the gaps between neighbours (and before the first and
    after the last) are expanded, so the work is proportional to the rows plus
    the missing months.
    """
    idx = _month_index(F.col(MONTH))
    # The period bounds are one scalar subquery (a struct of both), run once.
    bounds = detail.select(idx.alias("i")).agg(F.struct(F.min("i").alias("lo"), F.max("i").alias("hi"))).scalar()
    months = (
        detail.where(F.col(CODE).isNotNull()).select(CODE, idx.alias("i")).distinct()
        .withColumn("period", bounds)
    )
    lo, hi = F.col("period.lo"), F.col("period.hi")
    w = Window.partitionBy(CODE).orderBy(F.asc_nulls_first("i"))
    # For each present month, the range of missing months since the previous
    # present month; the last present month also closes the period's tail.
    # A department with no valid month has only a NULL index, which spans the period.
    gaps = months.select(
        CODE,
        F.col("i"),
        F.col("period"),
        F.lag("i").over(w).alias("prev"),
        F.lead("i").over(w).alias("next"),
    )
    ranges = gaps.select(
        CODE,
        F.when(F.col("i").isNull(), F.lit(None)).otherwise(F.coalesce(F.col("prev") + 1, lo)).alias("a"),
        F.when(F.col("i").isNull(), F.lit(None)).otherwise(F.col("i") - 1).alias("b"),
        F.when(F.col("next").isNull(), F.coalesce(F.col("i") + 1, lo)).alias("c"),
        F.when(F.col("next").isNull(), hi).alias("d"),
    )
    spans = ranges.select(CODE, F.col("a").alias("s"), F.col("b").alias("e")).unionByName(
        ranges.select(CODE, F.col("c").alias("s"), F.col("d").alias("e"))
    )
    spans = spans.where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") <= F.col("e")))
    return spans.select(CODE, F.explode(F.sequence("s", "e")).alias("i")).select(
        CODE, _month_text(F.col("i")).alias(MONTH)
    )

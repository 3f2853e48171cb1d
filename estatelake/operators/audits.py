"""Audits of the landed monthly table: repeats, revisions, deliveries, coverage, labels.

All audits are grouped aggregations keyed by area, month or delivery. Spark
combines rows map-side before the shuffle, so a hot key (one large commune's
sections, a whole delivery) is pre-aggregated rather than sent whole to one
task. Windows appear only over distinct deliveries or distinct months, which
stay small whatever the row volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions.measures import total_sales
from estatelake.operators.joins import broadcast_if_small

KEY = ("echelle_geo", "code_geo", "annee_mois")
AREA = ("echelle_geo", "code_geo")

# Sides bounded by the calendar, the delivery schedule or the level names are
# broadcast up to this many rows.
SMALL_SIDE_ROWS = 100_000


def trim_white(col):
    """Remove surrounding white space (any Unicode white space, not only ' ')."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: total rows and rows where the column is NULL (one pass)."""
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows"))
        for i, c in enumerate(df.columns)
    ])
    return one.select(F.col("__total").alias("total_rows"), F.explode(pairs).alias("p")).select(
        F.col("p.column_name").alias("column_name"),
        F.col("total_rows"),
        F.col("p.null_rows").cast("bigint").alias("null_rows"),
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows identical in every column that occur more than once, with their copies."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("echelle_geo", "code_geo", "annee_mois", "date_extraction", "copies")
    )


def revision_changes(df: DataFrame) -> DataFrame:
    """Area-months delivered at two or more instants: first and latest delivered sales.

    Exact repeats count once: rows are made distinct, summed per delivery,
    then each key keeps its first and last delivery with ``min_by``/``max_by``.
    """
    # Each step is a combinable aggregate (map-side distinct, partial sums,
    # partial min/max), so even an area-month holding a large share of the
    # rows is reduced before it is shuffled.
    per_delivery = (
        df.where(F.col("annee_mois").isNotNull())
        .distinct()
        .groupBy(*KEY, "date_extraction")
        .agg(F.sum(total_sales()).cast("bigint").alias("sales"))
    )
    return (
        per_delivery.groupBy(*KEY)
        .agg(
            F.min("date_extraction").alias("first_extraction"),
            F.max("date_extraction").alias("last_extraction"),
            F.count(F.lit(1)).alias("n_deliveries"),
            F.min_by("sales", "date_extraction").alias("first_sales"),
            F.max_by("sales", "date_extraction").alias("last_sales"),
        )
        .where(F.col("n_deliveries") >= 2)
        .withColumn("change", F.col("last_sales") - F.col("first_sales"))
    )


def delivery_summary(df: DataFrame) -> DataFrame:
    """Per delivery instant: rows, distinct area-months (NULL month is one value) and months covered.

    Rows are counted per area-month, then per month, then per delivery. Distinct
    counts side by side would multiply the rows and sort them all.
    """
    keys = df.groupBy("date_extraction", *KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    months = keys.groupBy("date_extraction", "annee_mois").agg(F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"))
    return months.groupBy("date_extraction").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_keys").alias("n_keys"),
        F.count("annee_mois").alias("n_months"),
        F.min("annee_mois").alias("min_month"),
        F.max("annee_mois").alias("max_month"),
    )


def area_coverage(df: DataFrame) -> DataFrame:
    """Per area: rows, distinct months, first and last month."""
    return df.groupBy(*AREA).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("annee_mois").alias("n_months"),
        F.min("annee_mois").alias("first_month"),
        F.max("annee_mois").alias("last_month"),
    )


def label_changes(df: DataFrame) -> DataFrame:
    """Areas with two or more distinct (trimmed) labels, with their first and last label."""
    rows = df.where(F.col("libelle_geo").isNotNull() & F.col("annee_mois").isNotNull()).select(
        *AREA, "annee_mois", trim_white(F.col("libelle_geo")).alias("label")
    )
    return (
        rows.groupBy(*AREA)
        .agg(
            F.count_distinct("label").alias("n_labels"),
            F.min(F.struct("annee_mois", "label"))["label"].alias("first_label"),
            F.max(F.struct("annee_mois", "label"))["label"].alias("last_label"),
        )
        .where(F.col("n_labels") >= 2)
    )


def level_trends(df: DataFrame) -> DataFrame:
    """Per level (as spelled) and month: distinct areas, summed sales and mean price."""
    return (
        df.where(F.col("annee_mois").isNotNull())
        .groupBy("echelle_geo", "annee_mois")
        .agg(
            F.count_distinct("code_geo").alias("n_areas"),
            F.coalesce(F.sum("nb_ventes_maison"), F.lit(0)).cast("bigint").alias("nb_ventes_maison"),
            F.coalesce(F.sum("nb_ventes_appartement"), F.lit(0)).cast("bigint").alias("nb_ventes_appartement"),
            F.avg("moy_prix_m2_apt_maison").alias("moy_prix_m2_apt_maison"),
        )
    )


def late_rows(df: DataFrame) -> DataFrame:
    """Area-months whose first delivery came after the delivery that should have carried them.

    The expected delivery of a month is the earliest delivery instant at or
    after the first day of the following month. Delivery instants are ranked
    once; lateness is the difference of ranks. The two windows run over the
    distinct delivery instants and distinct months only (a few hundred rows
    whatever the data volume); the per-key work is two equi-joins on those
    small tables.
    """
    keyed = (
        df.where(F.col("annee_mois").isNotNull())
        .groupBy(*KEY)
        .agg(F.min("date_extraction").alias("first_extraction"))
    )
    instants = df.select(F.col("date_extraction").alias("t")).distinct()
    ranked = instants.select("t", F.row_number().over(Window.orderBy("t")).alias("r"))
    months = keyed.select("annee_mois").distinct().select(
        "annee_mois",
        F.add_months(F.try_to_timestamp(F.concat(F.col("annee_mois"), F.lit("-01")), F.lit("yyyy-MM-dd")), 1)
        .cast("timestamp_ntz").alias("t"),
    )
    # Months and instants in one timeline; at equal times the month comes
    # first, so an instant on the first day of the month counts as "at or after".
    timeline = months.select("annee_mois", "t", F.lit(0).alias("kind"), F.lit(None).cast("timestamp_ntz").alias("inst")) \
        .unionByName(instants.select(F.lit(None).cast("string").alias("annee_mois"), "t", F.lit(1).alias("kind"),
                                     F.col("t").alias("inst")))
    following = Window.orderBy(F.asc_nulls_last("t"), "kind").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    expected = (
        timeline.select("annee_mois", "kind", F.first("inst", ignorenulls=True).over(following).alias("expected_extraction"))
        .where((F.col("kind") == 0) & F.col("expected_extraction").isNotNull())
        .drop("kind")
    )
    # Only months that parse as yyyy-MM have an expected delivery, so this
    # side is bounded by the calendar (at most 12 rows a year) and is
    # broadcast as is. Delivery instants are any timestamps: they are
    # broadcast only after a bounded count.
    expected = F.broadcast(expected)
    ranked = broadcast_if_small(ranked, SMALL_SIDE_ROWS)
    r_exp = ranked.select(F.col("t").alias("expected_extraction"), F.col("r").alias("r_exp"))
    r_first = ranked.select(F.col("t").alias("first_extraction"), F.col("r").alias("r_first"))
    return (
        keyed.join(expected, "annee_mois")
        .where(F.col("first_extraction") > F.col("expected_extraction"))
        .join(r_exp, "expected_extraction")
        .join(r_first, "first_extraction")
        .select(
            *KEY,
            "expected_extraction",
            "first_extraction",
            (F.col("r_first") - F.col("r_exp")).cast("int").alias("deliveries_late"),
        )
    )


def _month_number(month):
    valid = month.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")
    return F.when(valid, F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1)


def stale_areas(df: DataFrame, min_months_behind: int = 12) -> DataFrame:
    """Areas whose latest reported month lags the latest month of their level.

    Over rows with a ``yyyy-MM`` month: per area (level, code) the last month
    reported, per level the last month of any area, and the gap in calendar
    months; areas at least ``min_months_behind`` behind are listed. The level
    side has one row per level, so adaptive execution broadcasts it and the
    join does not gather a level's areas into one task.
    """
    rows = df.where(_month_number(F.col("annee_mois")).isNotNull())
    areas = rows.groupBy(*AREA).agg(F.max("annee_mois").alias("last_month"))
    levels = broadcast_if_small(
        rows.groupBy("echelle_geo").agg(F.max("annee_mois").alias("level_last_month")), SMALL_SIDE_ROWS)
    behind = (_month_number(F.col("level_last_month")) - _month_number(F.col("last_month"))).cast("int")
    return (
        areas.join(levels, "echelle_geo")
        .select(*AREA, "last_month", "level_last_month", behind.alias("months_behind"))
        .where(F.col("months_behind") >= min_months_behind)
    )


def delivery_lag_profile(df: DataFrame) -> DataFrame:
    """Per delivery: area-months it carried for the first time, how many were late, and how late.

    Built on :func:`late_rows`: each area-month is counted under the delivery
    that first carried it. Both sides are aggregated per delivery before they
    are joined, so the join sees one row per delivery and side.
    """
    firsts = (
        df.where(F.col("annee_mois").isNotNull())
        .groupBy(*KEY)
        .agg(F.min("date_extraction").alias("date_extraction"))
        .groupBy("date_extraction")
        .agg(F.count(F.lit(1)).alias("n_first_keys"))
    )
    late = late_rows(df).groupBy(F.col("first_extraction").alias("date_extraction")).agg(
        F.count(F.lit(1)).alias("n_late_keys"),
        F.max("deliveries_late").alias("max_deliveries_late"),
    )
    return firsts.join(late, "date_extraction", "left").select(
        "date_extraction",
        "n_first_keys",
        F.coalesce(F.col("n_late_keys"), F.lit(0)).cast("bigint").alias("n_late_keys"),
        F.col("max_deliveries_late"),
    )


def level_spellings(df: DataFrame) -> DataFrame:
    """Rows per spelling of the level, with the level it normalizes to.

    Staging keeps only exact spellings; this shows what it leaves out. The
    normal form trims white space, lower-cases and folds 'é'/'è' to 'e';
    ``exact`` tells whether the spelling already is its normal form.
    """
    normal = F.translate(F.lower(trim_white(F.col("echelle_geo"))), "éè", "ee")
    return (
        df.groupBy("echelle_geo")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("echelle_geo", normal.alias("normalized_level"), "n_rows",
                (F.col("echelle_geo") == normal).alias("exact"))
    )

"""Curated summaries of the staged monthly rows: national trends and department totals.

Both are single grouped aggregations; Spark runs them as a partial
(map-side) aggregate, one shuffle on the group key and a final aggregate, so a
hot month or department is pre-combined before it crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.operators.staging import CODE, derive_total_sales

MONTH = "date_mutation"


def monthly_trends(staged: DataFrame) -> DataFrame:
    """Per month: total, apartment and house sales and the plain mean price.

    ``nb_mutations`` is derived as house + apartment sales when absent. The
    mean of ``valeur_fonciere_moyenne`` is unweighted and includes filled
    zeros. Rows with a NULL month are left out; a group whose counts are all
    NULL sums to 0. Output is ordered by month as text. Count and price
    columns absent from the input are absent from the output.
    """
    df = derive_total_sales(staged)
    aggs = [F.coalesce(F.sum("nb_mutations"), F.lit(0)).cast("bigint").alias("nb_mutations")]
    for c in ("nb_ventes_appartement", "nb_ventes_maison"):
        if c in df.columns:
            aggs.append(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c))
    if "valeur_fonciere_moyenne" in df.columns:
        aggs.append(F.avg("valeur_fonciere_moyenne").alias("valeur_fonciere_moyenne"))
    return df.where(F.col(MONTH).isNotNull()).groupBy(MONTH).agg(*aggs).orderBy(F.asc(MONTH))


def department_trends(staged: DataFrame) -> DataFrame:
    """Per department and month: total, apartment and house sales and the plain mean price.

    The per-department form of :func:`monthly_trends`; a NULL code is its own
    department and rows with a NULL month are left out. Ordered by code, then month.
    """
    df = derive_total_sales(staged)
    return (
        df.where(F.col(MONTH).isNotNull())
        .groupBy(CODE, MONTH)
        .agg(
            F.sum("nb_mutations").cast("bigint").alias("nb_mutations"),
            F.sum("nb_ventes_appartement").cast("bigint").alias("nb_ventes_appartement"),
            F.sum("nb_ventes_maison").cast("bigint").alias("nb_ventes_maison"),
            F.avg("valeur_fonciere_moyenne").alias("valeur_fonciere_moyenne"),
        )
        .orderBy(F.asc_nulls_last(CODE), MONTH)
    )


def annual_trends(staged: DataFrame) -> DataFrame:
    """Per calendar year: total, apartment and house sales and the plain mean price.

    Only months of the form yyyy-MM count (a month filled as '0' has no
    year). Ordered by year.
    """
    df = derive_total_sales(staged)
    month = F.col(MONTH)
    year = F.when(month.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"), F.substring(month, 1, 4))
    return (
        df.select(year.alias("annee"), "nb_mutations", "nb_ventes_appartement", "nb_ventes_maison",
                  "valeur_fonciere_moyenne")
        .where(F.col("annee").isNotNull())
        .groupBy("annee")
        .agg(
            F.sum("nb_mutations").cast("bigint").alias("nb_mutations"),
            F.sum("nb_ventes_appartement").cast("bigint").alias("nb_ventes_appartement"),
            F.sum("nb_ventes_maison").cast("bigint").alias("nb_ventes_maison"),
            F.avg("valeur_fonciere_moyenne").alias("valeur_fonciere_moyenne"),
        )
        .orderBy("annee")
    )


def first_label(label: str = "libelle_geo", order: str | None = MONTH):
    """Aggregate: the non-NULL label of the group's earliest ``order`` value.

    Ties are broken by the smallest label; without an order column it is the
    smallest label. Deterministic on a distributed table, unlike "first row".
    """
    lab = F.col(label)
    key = F.struct(F.col(order), lab) if order else F.struct(lab)
    return F.min(F.when(lab.isNotNull(), key))[label]


def department_totals(staged: DataFrame) -> DataFrame:
    """Per department: total, apartment and house sales and the first label.

    One row per non-NULL code, ranked by total sales descending with ties by
    code ascending. Every department is kept.
    """
    df = derive_total_sales(staged)
    aggs = [F.coalesce(F.sum("nb_mutations"), F.lit(0)).cast("bigint").alias("nb_mutations")]
    for c in ("nb_ventes_appartement", "nb_ventes_maison"):
        if c in df.columns:
            aggs.append(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c))
    if "libelle_geo" in df.columns:
        order = MONTH if MONTH in df.columns else None
        aggs.append(first_label("libelle_geo", order).alias("libelle_geo"))
    return departments_by_volume(df.where(F.col(CODE).isNotNull()).groupBy(CODE).agg(*aggs))


def departments_by_volume(totals: DataFrame) -> DataFrame:
    """Sort department totals by ``nb_mutations`` descending, ties by code."""
    return totals.orderBy(F.desc("nb_mutations"), F.asc_nulls_last(CODE))

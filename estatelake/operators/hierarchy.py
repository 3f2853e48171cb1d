"""Checks across the area hierarchy: roll-ups, parent totals, ancestry, period vs monthly files.

Areas nest nation > region > departement > epci or commune > section. Every
comparison aggregates each side to its key first and joins the aggregates, so
joins see one row per key and side, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.codes import zero_pad_code
from estatelake.functions.measures import total_sales
from estatelake.lake import shared_dir
from estatelake.operators.joins import broadcast_if_small

# The parent level of each level of the hierarchy.
PARENT_LEVEL = {
    "section": "commune",
    "commune": "departement",
    "epci": "departement",
    "departement": "region",
    "region": "nation",
}
LEVELS_TOP_DOWN = ("nation", "region", "departement", "epci", "commune", "section")

# Resolved parent levels are broadcast to their children up to this many rows.
MAX_BROADCAST_PARENTS = 1_000_000


def parent_area_totals(df: DataFrame) -> DataFrame:
    """Per parent code and month: rows, distinct child areas and summed sales."""
    return (
        df.where(F.col("code_parent").isNotNull() & F.col("annee_mois").isNotNull())
        .groupBy("code_parent", "annee_mois")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("echelle_geo", "code_geo").alias("n_children"),
            F.coalesce(F.sum("nb_ventes_maison"), F.lit(0)).cast("bigint").alias("nb_ventes_maison"),
            F.coalesce(F.sum("nb_ventes_appartement"), F.lit(0)).cast("bigint").alias("nb_ventes_appartement"),
        )
    )


def rollup_gap(df: DataFrame, parent_level: str = "departement", child_level: str = "commune",
               key: str = "code_departement", pad_parent: bool = True) -> DataFrame:
    """A parent level's monthly sales against the sum over its children, per parent and month.

    Parent rows are keyed by their code (department codes left-padded to two
    characters), child rows by their ``code_parent``; both sides are summed
    per key and month before a full outer join, so a side without a row
    gives NULL and no gap.
    """
    rows = df.where(F.col("annee_mois").isNotNull())
    parent_code = zero_pad_code("code_geo") if pad_parent else F.col("code_geo")
    parent = (
        rows.where(F.col("echelle_geo") == parent_level)
        .groupBy(parent_code.alias(key), "annee_mois")
        .agg(F.sum(total_sales()).cast("bigint").alias("parent_sales"))
    )
    children = (
        rows.where((F.col("echelle_geo") == child_level) & F.col("code_parent").isNotNull())
        .groupBy(F.col("code_parent").alias(key), "annee_mois")
        .agg(F.sum(total_sales()).cast("bigint").alias("child_sales"))
    )
    return parent.join(children, [key, "annee_mois"], "full_outer").select(
        key, "annee_mois", "parent_sales", "child_sales",
        (F.col("parent_sales") - F.col("child_sales")).alias("gap"),
    )


def department_rollup_gap(df: DataFrame) -> DataFrame:
    """Each department's monthly sales against the sum over its communes."""
    return rollup_gap(df).select(
        "code_departement", "annee_mois", F.col("parent_sales").alias("dept_sales"),
        F.col("child_sales").alias("commune_sales"), "gap")


def region_rollup_gap(df: DataFrame) -> DataFrame:
    """Each region's monthly sales against the sum over its departments."""
    return rollup_gap(df, "region", "departement", key="code_region", pad_parent=False).select(
        "code_region", "annee_mois", F.col("parent_sales").alias("region_sales"),
        F.col("child_sales").alias("departement_sales"), "gap")


def epci_rollup_gap(df: DataFrame, members: DataFrame) -> DataFrame:
    """Each EPCI's monthly sales against the sum over the communes that belonged to it that year.

    Communes point to their department, so ``members`` (``code_commune``,
    ``annee``, ``code_epci``) tells which EPCI they count for. Communes without
    one are left out; a side without a row gives NULL and no gap.
    """
    rows = df.where(F.col("annee_mois").isNotNull())
    epci = (
        rows.where(F.col("echelle_geo") == "epci")
        .groupBy(F.col("code_geo").alias("code_epci"), "annee_mois")
        .agg(F.sum(total_sales()).cast("bigint").alias("epci_sales"))
    )
    communes = (
        rows.where(F.col("echelle_geo") == "commune")
        .groupBy(F.col("code_geo").alias("code_commune"), F.substring("annee_mois", 1, 4).alias("annee"), "annee_mois")
        .agg(F.sum(total_sales()).alias("sales"))
        .join(members.where(F.col("code_epci").isNotNull()), ["code_commune", "annee"])
        .groupBy("code_epci", "annee_mois")
        .agg(F.sum("sales").cast("bigint").alias("commune_sales"))
    )
    return epci.join(communes, ["code_epci", "annee_mois"], "full_outer").select(
        "code_epci", "annee_mois", "epci_sales", "commune_sales",
        (F.col("epci_sales") - F.col("commune_sales")).alias("gap"),
    )


def period_monthly_gap(monthly: DataFrame, period: DataFrame) -> DataFrame:
    """Whole-period sales against the sum of monthly sales, per area (level, code)."""
    p = period.groupBy("echelle_geo", "code_geo").agg(
        F.sum(total_sales("nb_ventes_whole_maison", "nb_ventes_whole_appartement")).cast("bigint").alias("period_sales")
    )
    m = monthly.groupBy("echelle_geo", "code_geo").agg(F.sum(total_sales()).cast("bigint").alias("monthly_sales"))
    return p.join(m, ["echelle_geo", "code_geo"], "full_outer").select(
        "echelle_geo", "code_geo", "period_sales", "monthly_sales",
        (F.col("period_sales") - F.col("monthly_sales")).alias("gap"),
    )


def area_ancestry(df: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Each area's department on its chain of parents, the chain's top and its length.

    Because a parent is always one level up, the chain is resolved top-down
    one level at a time: each level joins only to the already-resolved level
    above it. Every area takes part in exactly one join as the child, so the
    work is linear in the number of areas, and the number of joins is fixed by
    the hierarchy (not by the data). The join on a commune parent is skewed
    when one commune has many sections; adaptive execution splits that
    partition.
    """
    # The distinct areas feed every level's join; they are materialized once in
    # the shared checkpoint folder instead of being recomputed per level.
    areas = (
        df.where(F.col("echelle_geo").isin(*LEVELS_TOP_DOWN))
        .groupBy("echelle_geo", "code_geo")
        .agg(F.min("code_parent").alias("parent_code"))
    )
    if checkpoint:
        shared_dir(df.sparkSession)
        areas = areas.checkpoint()
    resolved: dict[str, DataFrame] = {}
    for level in LEVELS_TOP_DOWN:
        here = areas.where(F.col("echelle_geo") == level)
        own_dep = F.col("code_geo") if level == "departement" else F.lit(None).cast("string")
        parent_level = PARENT_LEVEL.get(level)
        if parent_level is None:
            out = here.select(
                "echelle_geo", "code_geo", own_dep.alias("departement_code"),
                F.col("code_geo").alias("root_code"), F.lit(0).alias("depth"))
        else:
            up = resolved[parent_level].select(
                F.col("code_geo").alias("parent_code"),
                F.col("departement_code").alias("p_dep"),
                F.col("root_code").alias("p_root"),
                F.col("depth").alias("p_depth"),
            )
            # Nations, regions and departments are a fixed few thousand rows;
            # communes grow with the data and are broadcast only under the bound.
            up = broadcast_if_small(up, MAX_BROADCAST_PARENTS)
            j = here.join(up, "parent_code", "left")
            found = F.col("p_depth").isNotNull()
            out = j.select(
                "echelle_geo",
                "code_geo",
                F.coalesce(own_dep, F.col("p_dep")).alias("departement_code"),
                F.when(found, F.col("p_root")).otherwise(F.col("code_geo")).alias("root_code"),
                F.when(found, F.col("p_depth") + 1).otherwise(F.lit(0)).cast("int").alias("depth"),
            )
        resolved[level] = out
    result = None
    for level in LEVELS_TOP_DOWN:
        result = resolved[level] if result is None else result.unionByName(resolved[level])
    return result

"""Staging: keep one geographic level, rename to staged names, pad codes, fill gaps.

Staging is a narrow transformation (filter + one projection): it never
shuffles, and the level filter is a plain equality on ``echelle_geo`` so it
reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.codes import fill_missing_columns, zero_pad_code
from estatelake.functions.names import check_unique_names

CODE = "code_departement"

# Landed monthly column -> staged name.
MONTHLY_RENAMES = {
    "code_geo": "code_departement",
    "moy_prix_m2_maison": "prix_m2_moyen_maison",
    "moy_prix_m2_appartement": "prix_m2_moyen_appartement",
    "moy_prix_m2_apt_maison": "valeur_fonciere_moyenne",
    "annee_mois": "date_mutation",
}

# Landed whole-period column -> staged name.
AGGREGATED_RENAMES = {
    "code_geo": "code_departement",
    "nb_ventes_whole_appartement": "nb_ventes_appartement",
    "nb_ventes_whole_maison": "nb_ventes_maison",
    "moy_prix_m2_whole_appartement": "prix_m2_moyen_appartement",
    "moy_prix_m2_whole_maison": "prix_m2_moyen_maison",
}

DEPARTEMENT = "departement"
COMMUNE = "commune"


def filter_geo_level(df: DataFrame, level: str = DEPARTEMENT) -> DataFrame:
    """Rows whose ``echelle_geo`` equals ``level`` exactly (case and spaces matter).

    All rows are kept when the table has no level column.
    """
    if "echelle_geo" not in df.columns:
        return df
    return df.where(F.col("echelle_geo") == F.lit(level))


def rename_present(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the mapped columns that exist and keep the others.

    Renames are applied at once (no chaining), and a rename that would give two
    columns the same name raises an error naming them.
    """
    new = [mapping.get(c, c) for c in df.columns]
    check_unique_names(new, df.columns)
    return df.toDF(*new)


def pad_and_fill(df: DataFrame, code: str = CODE, width: int = 2) -> DataFrame:
    """Pad the code column, then fill NULL numbers with 0 and NULL text with '0'.

    The code itself is never filled: a missing code stays NULL.
    """
    if code in df.columns:
        df = df.withColumn(code, zero_pad_code(code, width))
    return df.select(*fill_missing_columns(df, exclude=(code,)))


def stage(df: DataFrame, renames: Mapping[str, str], level: str = DEPARTEMENT) -> DataFrame:
    """Filter to ``level``, rename, pad the code and fill missing values."""
    return pad_and_fill(rename_present(filter_geo_level(df, level), renames))


def stage_monthly_rows(landed: DataFrame, level: str = DEPARTEMENT) -> DataFrame:
    """Staged rows of the landed monthly statistics at one level."""
    return stage(landed, MONTHLY_RENAMES, level)


def stage_aggregated_rows(landed: DataFrame, level: str = DEPARTEMENT) -> DataFrame:
    """Staged rows of the landed whole-period statistics at one level."""
    return stage(landed, AGGREGATED_RENAMES, level)


def derive_total_sales(df: DataFrame) -> DataFrame:
    """Add ``nb_mutations`` = house + apartment sales, unless it is already there.

    A NULL count or an absent count column counts as 0.
    """
    if "nb_mutations" in df.columns:
        return df
    parts = [F.coalesce(F.col(c), F.lit(0)) for c in ("nb_ventes_maison", "nb_ventes_appartement") if c in df.columns]
    total = parts[0] if parts else F.lit(0).cast("bigint")
    for p in parts[1:]:
        total = total + p
    return df.withColumn("nb_mutations", total.cast("bigint"))

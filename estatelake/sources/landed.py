"""Reading the landed tables and stored datasets of the lake."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Landed tables and the columns they carry.
AREA_MONTH_STATS = "area_month_stats"
AREA_PERIOD_STATS = "area_period_stats"
EXTRACT_FILES = "extract_files"
EXTRACT_LINES = "extract_lines"
EPCI_COMMUNES = "epci_communes"

MONTHLY_COLUMNS = (
    "code_geo", "libelle_geo", "code_parent", "echelle_geo", "annee_mois",
    "nb_ventes_maison", "nb_ventes_appartement", "nb_ventes_local",
    "moy_prix_m2_maison", "moy_prix_m2_appartement", "moy_prix_m2_apt_maison",
    "moy_prix_m2_local", "date_extraction",
)


def landed_path(landed_dir: str, table: str) -> str:
    return f"{landed_dir.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, landed_dir: str, table: str) -> DataFrame:
    """One landed table of ``landed_dir`` (Parquet)."""
    return spark.read.parquet(landed_path(landed_dir, table))


def try_read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when nothing is stored there."""
    try:
        df = spark.read.parquet(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def try_read_landed(spark: SparkSession, landed_dir: str, table: str) -> DataFrame | None:
    """A landed table, or None when it has not landed."""
    return try_read_parquet(spark, landed_path(landed_dir, table))


def with_row_count(df: DataFrame, name: str):
    """Attach an observation counting the rows that flow through ``df``.

    The count is gathered while the rows are written, with no second pass.
    Returns the observed DataFrame and the ``Observation``.
    """
    from pyspark.sql import Observation

    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs

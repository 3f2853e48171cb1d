"""Sales totals, rounding and percent change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def total_sales(house: Column | str = "nb_ventes_maison", flat: Column | str = "nb_ventes_appartement") -> Column:
    """House plus apartment sales, a NULL count taken as 0."""
    return F.coalesce(_c(house), F.lit(0)) + F.coalesce(_c(flat), F.lit(0))


def round_measure(col: Column | str, places: int) -> Column:
    """Round half away from zero to ``places`` decimals; the result stays a double."""
    return F.round(_c(col), places).cast("double")


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """(current - previous) / previous * 100; NULL when previous is NULL or 0."""
    cur, prev = _c(current), _c(previous)
    return F.try_divide(cur - prev, F.nullif(prev, F.lit(0.0))) * F.lit(100.0)

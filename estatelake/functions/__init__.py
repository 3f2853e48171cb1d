"""Column expressions used across the lake (all JVM-side built-ins)."""

from estatelake.functions.codes import fill_missing_columns, zero_pad_code
from estatelake.functions.measures import percent_change, round_measure, total_sales

__all__ = [
    "fill_missing_columns",
    "percent_change",
    "round_measure",
    "total_sales",
    "zero_pad_code",
]

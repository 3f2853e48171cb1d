"""Area codes and missing-value filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def zero_pad_code(col: Column | str, width: int = 2) -> Column:
    """Left-pad a code with '0' to at least ``width`` characters, never cutting it.

    ``lpad`` alone truncates longer values ('971' would become '97'), so the
    target length is the larger of ``width`` and the value's own length.
    A NULL code stays NULL.
    """
    s = (F.col(col) if isinstance(col, str) else col).cast("string")
    return F.lpad(s, F.greatest(F.lit(width), F.length(s)), "0")


def fill_missing_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[Column]:
    """Select list that replaces NULL numbers with 0 and NULL strings with '0'.

    Columns named in ``exclude`` and columns of other types (timestamps,
    booleans, dates) are passed through unchanged.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name in exclude:
            out.append(c)
        elif isinstance(field.dataType, _NUMERIC):
            out.append(F.coalesce(c, F.lit(0).cast(field.dataType)).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            out.append(F.coalesce(c, F.lit("0")).alias(field.name))
        else:
            out.append(c)
    return out

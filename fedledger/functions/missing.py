"""One notion of a missing value: null, or NaN in a floating-point column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)


def is_missing(df: DataFrame, name: str) -> Column:
    """True where column ``name`` of ``df`` is null or, for a double, NaN."""
    col = F.col(name)
    if isinstance(df.schema[name].dataType, _FLOATING):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def complete_row(df: DataFrame, columns=None) -> Column:
    """True where none of ``columns`` (default: all of them) is missing."""
    names = list(columns) if columns is not None else df.columns
    present = [~is_missing(df, c) for c in names]
    return reduce(lambda a, b: a & b, present, F.lit(True))


def valid_label(name: str = "isFraud") -> Column:
    """True where the label is one of the two classes 0 and 1."""
    return F.col(name).isin(0, 1)

"""Row cleaning for training: drop incomplete rows, check labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedledger.functions.missing import complete_row, is_missing, valid_label
from fedledger.schema import LABEL, MODEL_COLUMNS


def require_label(df: DataFrame, label: str = LABEL) -> None:
    """Fail early, before anything is written, when the label column is absent."""
    if label not in df.columns:
        raise ValueError(f"input has no {label!r} column; nothing can be trained")


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows in which no column is null or NaN; copies stay."""
    return df.where(complete_row(df))


def kept_rows(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Complete rows whose label is 0 or 1: the rows training may use."""
    require_label(df, label)
    return df.where(complete_row(df) & valid_label(label))


def model_columns(df: DataFrame, key: str | None = "txn_id") -> DataFrame:
    """The row key and the model columns present in ``df``, in model order."""
    keep = ([key] if key and key in df.columns else []) + [c for c in MODEL_COLUMNS if c in df.columns]
    return df.select(*keep)


def invalid_labels(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Complete rows whose label is neither 0 nor 1."""
    return df.where(complete_row(df) & ~valid_label(label))


def cleaning_report(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Missing values per column with totals of rows read and dropped.

    One pass: every count is a conditional sum in a single aggregate, then the
    13 per-column counts are unpivoted.
    """
    complete = complete_row(df)
    sums = [F.sum(is_missing(df, c).cast("long")).alias(f"m{i}") for i, c in enumerate(df.columns)]
    totals = df.agg(
        *sums,
        F.count(F.lit(1)).alias("rows_in"),
        F.sum((~complete).cast("long")).alias("rows_dropped"),
        F.sum((complete & ~valid_label(label)).cast("long")).alias("bad_labels"),
    )
    stack = ", ".join(f"'{c}', m{i}" for i, c in enumerate(df.columns))
    return totals.selectExpr(
        f"stack({len(df.columns)}, {stack}) as (column_name, missing_rows)",
        "rows_in",
        "rows_dropped",
        "bad_labels",
    ).select(
        "column_name",
        F.coalesce(F.col("missing_rows"), F.lit(0)).cast("long").alias("missing_rows"),
        F.col("rows_in").cast("long"),
        F.coalesce(F.col("rows_dropped"), F.lit(0)).cast("long").alias("rows_dropped"),
        F.coalesce(F.col("bad_labels"), F.lit(0)).cast("long").alias("bad_labels"),
    )

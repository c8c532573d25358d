"""Integer codes for the transaction type, fitted once on all kept rows.

A code is the 0-based rank of the exact type text among the distinct texts,
ascending by code point (Spark orders strings by their UTF-8 bytes, which is
code point order).  One code table for all agencies keeps the feature
comparable, so averaged weights mean the same thing everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fedledger.schema import LABEL


def type_code_table(kept: DataFrame, column: str = "transactionType", label: str = LABEL) -> DataFrame:
    """transaction_type, code, rows, frauds over the kept rows.

    The distinct-value table is as small as the type vocabulary, so ranking it
    in one window partition is cheap; the row counts come from a partial
    aggregate that never moves the rows themselves.
    """
    counts = kept.groupBy(F.col(column).alias("transaction_type")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col(label) == 1).cast("long")).alias("frauds"),
    )
    order = Window.orderBy("transaction_type")
    return counts.select(
        "transaction_type",
        (F.row_number().over(order) - 1).cast("int").alias("code"),
        F.col("rows").cast("long"),
        F.coalesce(F.col("frauds"), F.lit(0)).cast("long").alias("frauds"),
    )


def encode_types(df: DataFrame, codes: DataFrame, column: str = "transactionType") -> DataFrame:
    """Replace the type text in ``column`` by its code; column order is kept."""
    lookup = codes.select(F.col("transaction_type").alias("_type_text"), F.col("code").alias("_type_code"))
    joined = df.join(lookup, df[column] == lookup["_type_text"], "inner")
    return joined.select(
        *[F.col("_type_code").alias(column) if c == column else F.col(c) for c in df.columns]
    )

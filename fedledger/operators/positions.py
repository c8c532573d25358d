"""Exact row positions in a global order without a single-task window.

``row_number()`` over a whole table (or over one hot group) sends every row to
one task.  Instead rows are cut into order-preserving buckets of bounded size,
ranked inside each bucket in parallel, and shifted by the running total of the
bucket sizes before them.  The bucket table has one row per bucket, so its
running total is cheap, and the final join is either broadcast or lines up
with the window's own hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fedledger.session import broadcast_if_small

DEFAULT_BUCKET_ROWS = 1 << 21


def bucketize(df: DataFrame, order_col: str, groups, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``_b``, an order-preserving bucket of ``order_col`` inside each group,
    and the group's row count ``_n``.

    Buckets are equal-width ranges of the numeric order key, about
    ``_n / bucket_rows`` of them per group; the index never decreases as the
    key grows, which is all that callers rely on.  Skewed keys only unbalance
    the buckets, never a result.
    """
    key = F.col(order_col)
    stats = df.groupBy(*groups).agg(
        F.min(key).cast("double").alias("_lo"),
        F.max(key).cast("double").alias("_hi"),
        F.count(F.lit(1)).alias("_n"),
    )
    stats = stats.withColumn("_nb", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(float(bucket_rows)))))
    width = (F.col("_hi") - F.col("_lo")) + F.lit(1.0)
    raw = F.floor((key.cast("double") - F.col("_lo")) / width * F.col("_nb").cast("double"))
    return (
        df.join(broadcast_if_small(stats), list(groups))
        .withColumn("_b", F.least(F.greatest(raw, F.lit(0)), F.col("_nb") - 1).cast("long"))
        .drop("_lo", "_hi", "_nb")
    )


def ordered_positions(
    df: DataFrame,
    order_col: str,
    group_cols=(),
    tiebreak=(),
    position_col: str = "position",
    size_col: str | None = None,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Add ``position_col``: the 0-based rank of each row inside its group,
    ordered by the numeric ``order_col`` and then ``tiebreak``.

    ``size_col``, when given, receives the number of rows of the group.
    """
    groups = list(group_cols)
    data = df
    if not groups:
        data = data.withColumn("_grp", F.lit(0))
        groups = ["_grp"]
    bucketed = bucketize(data, order_col, groups, bucket_rows)
    order = [F.col(order_col)] + [F.col(c) for c in tiebreak]
    local = Window.partitionBy(*groups, "_b").orderBy(*order)
    ranked = bucketed.withColumn("_local", F.row_number().over(local) - 1)

    counts = bucketed.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(*groups, "_b", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_base"))

    out = ranked.join(bases, groups + ["_b"]).withColumn(
        position_col, (F.col("_base") + F.col("_local")).cast("long")
    )
    if size_col:
        out = out.withColumn(size_col, F.col("_n").cast("long"))
    drop = ["_n", "_b", "_local", "_base"]
    if not group_cols:
        drop.append("_grp")
    return out.drop(*drop)


def prior_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    group_cols,
    out_col: str = "prior_max",
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows of the same group
    with a strictly lower ``order_col`` (null for the first row).

    A running maximum inside each bucket, combined with the maximum of all
    earlier buckets from the small per-bucket table.
    """
    groups = list(group_cols)
    bucketed = bucketize(df, order_col, groups, bucket_rows)
    inside = (
        Window.partitionBy(*groups, "_b")
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    local = bucketed.withColumn("_in", F.max(value_col).over(inside))
    per_bucket = bucketed.groupBy(*groups, "_b").agg(F.max(value_col).alias("_bm"))
    before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*groups, "_b", F.max("_bm").over(before).alias("_carry"))
    out = local.join(carried, groups + ["_b"])
    best = F.when(F.col("_carry").isNull(), F.col("_in")).when(F.col("_in").isNull(), F.col("_carry")).otherwise(
        F.greatest("_carry", "_in")
    )
    return out.withColumn(out_col, best).drop("_n", "_b", "_in", "_carry")

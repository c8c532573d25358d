"""Seeded shuffle and equal agency shards.

The shuffle order is a 64-bit hash of the seed and the row content, ties
broken by the content itself, so the permutation never depends on file order
or partitioning.  Rows are ranked inside buckets of the hash prefix, in
parallel, and shifted by the sizes of the buckets before them; the hash is
uniform, so buckets are balanced whatever the data (a hot account or merchant
only means many rows with different hashes).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fedledger.functions.hashing import seeded_row_hash
from fedledger.operators.positions import DEFAULT_BUCKET_ROWS
from fedledger.schema import DEFAULT_SEED, DEFAULT_SHARDS


def bucket_bits_for(rows: int, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> int:
    """Bits of hash prefix that cut ``rows`` rows into buckets of about
    ``bucket_rows`` rows each."""
    return max(0, math.ceil(math.log2(max(rows, 1) / bucket_rows)))


def hash_bucket(h: Column, bits: int) -> Column:
    """Order-preserving bucket of a signed 64-bit hash: its top ``bits`` bits."""
    if bits <= 0:
        return F.lit(0).cast("long")
    return F.shiftright(h, 64 - bits) + F.lit(1 << (bits - 1))


def bucket_offsets(counts: DataFrame, count_col: str = "_c") -> DataFrame:
    """_b, _base (rows in all earlier buckets) and _total from per-bucket counts.

    The table has one row per bucket, so one window partition over it is cheap.
    """
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    return counts.select(
        "_b",
        F.coalesce(F.sum(count_col).over(before), F.lit(0)).cast("long").alias("_base"),
        F.sum(count_col).over(everything).cast("long").alias("_total"),
    )


def with_shuffle_key(df: DataFrame, content_cols, seed: int, bucket_bits: int) -> DataFrame:
    """Add ``_h`` (seeded content hash) and ``_b`` (its bucket)."""
    h = seeded_row_hash(seed, *[F.col(c) for c in content_cols])
    return df.withColumn("_h", h).withColumn("_b", hash_bucket(F.col("_h"), bucket_bits))


def rank_in_buckets(keyed: DataFrame, content_cols) -> DataFrame:
    """Add ``_local``: the 0-based rank inside the row's bucket, by hash and
    then content, so ties between different rows are broken by their values."""
    order = Window.partitionBy("_b").orderBy("_h", *content_cols)
    return keyed.withColumn("_local", F.row_number().over(order) - 1)


def shuffle_positions(
    df: DataFrame,
    content_cols,
    seed: int = DEFAULT_SEED,
    position_col: str = "position",
    size_col: str | None = None,
    bucket_bits: int = 0,
) -> DataFrame:
    """Add the 0-based position of every row in the seeded permutation.

    Two passes over the rows: one counts the rows of every hash bucket, one
    ranks rows inside their bucket in parallel; the bucket offsets join back
    from the small count table.
    """
    content = list(content_cols)
    keyed = with_shuffle_key(df, content, seed, bucket_bits)
    offsets = bucket_offsets(keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_c")))
    out = rank_in_buckets(keyed, content).join(offsets, "_b").withColumn(
        position_col, F.col("_base") + F.col("_local")
    )
    if size_col:
        out = out.withColumn(size_col, F.col("_total"))
    helpers = [c for c in ("_h", "_b", "_local", "_base", "_total") if c not in (position_col, size_col)]
    return out.drop(*helpers)


def shard_of_position(position: Column, total: Column, k: int) -> Column:
    """1-based shard of a 0-based position when ``total`` rows are cut into
    ``k`` contiguous shards and the first ``total mod k`` get one row more."""
    q = F.floor(total / F.lit(k)).cast("long")
    r = F.pmod(total, F.lit(k)).cast("long")
    long_part = r * (q + 1)
    zero_based = F.when(position < long_part, F.floor(position / (q + 1))).otherwise(
        r + F.floor((position - long_part) / F.greatest(q, F.lit(1)))
    )
    return (zero_based + 1).cast("int")


def node_label(shard: Column) -> Column:
    """'Agency_<n>' for a 1-based shard number."""
    return F.concat(F.lit("Agency_"), shard.cast("string"))


def equal_shards(
    df: DataFrame,
    content_cols,
    seed: int = DEFAULT_SEED,
    k: int = DEFAULT_SHARDS,
    bucket_bits: int = 0,
) -> DataFrame:
    """Add ``node_id``: the agency shard of every row, sizes exact to one row."""
    ranked = shuffle_positions(
        df, content_cols, seed=seed, position_col="_pos", size_col="_total", bucket_bits=bucket_bits
    )
    shard = shard_of_position(F.col("_pos"), F.col("_total"), k)
    return ranked.withColumn("node_id", node_label(shard)).drop("_pos", "_total")


def approx_shards(df: DataFrame, content_cols, seed: int = DEFAULT_SEED, k: int = DEFAULT_SHARDS) -> DataFrame:
    """Add ``node_id`` from the content hash alone: no ordering, no shuffle.

    Each shard size is binomial around n / k, within a few square roots of n.
    """
    h = seeded_row_hash(seed, *[F.col(c) for c in content_cols])
    return df.withColumn("node_id", node_label(F.pmod(h, F.lit(k)) + 1))


def shard_sizes(total: DataFrame, k: int = DEFAULT_SHARDS, total_col: str = "n") -> DataFrame:
    """node_id and rows of each of the ``k`` shards, given a one-row count."""
    shards = total.select(F.explode(F.sequence(F.lit(1), F.lit(k))).alias("s"), F.col(total_col).alias("n"))
    q = F.floor(F.col("n") / F.lit(k))
    r = F.pmod(F.col("n"), F.lit(k))
    rows = F.when(F.col("s") <= r, q + 1).otherwise(q)
    return shards.select(node_label(F.col("s")).alias("node_id"), rows.cast("long").alias("rows"))

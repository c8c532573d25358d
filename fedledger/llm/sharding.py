"""Uniform shuffle of rows into shards of exact sizes.

How many rows each input partition sends to each shard is drawn first, from
the multivariate hypergeometric law that a uniform shuffle of all rows obeys.
Rows are then permuted inside their partition and dealt out by those counts,
exchanged, and permuted again inside their shard.  No step sorts or counts all
rows in one place, and shard sizes come out exact.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fedledger.session import read_table, work_dir

_PARTITION_BIT = 33
#: Rows that one task permutes in a shard, about.
BUCKET_ROWS = 10_000


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard.

    Row sums are ``rows``; column sums are as equal as they can be.
    """
    total = sum(rows)
    left = np.array([total // shards + (s < total % shards) for s in range(shards)], dtype=np.int64)
    rng = np.random.default_rng(seed)
    sent = np.zeros((len(rows), shards), dtype=np.int64)
    for i, n in enumerate(rows):
        for s in range(shards - 1):  # one shard after the other, as numpy limits the sums of the joint draw
            rest = int(left[s + 1 :].sum())
            need = n - int(sent[i].sum())
            sent[i, s] = _hypergeometric(rng, int(left[s]), rest, need)
        sent[i, -1] = n - sent[i].sum()
        left -= sent[i]
    return sent


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good items among ``draws`` taken without replacement."""
    if good + bad < 1_000_000_000:
        return int(rng.hypergeometric(good, bad, draws)) if draws else 0
    # Beyond numpy's range, the normal law of the same mean and spread stands in.
    total = good + bad
    mean = draws * good / total
    spread = (mean * (bad / total) * ((total - draws) / (total - 1))) ** 0.5
    return int(min(max(round(rng.normal(mean, spread)), draws - bad, 0), good, draws))


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal all rows into ``shards`` shards whose sizes differ by one at most.

    Adds ``shard`` and ``slot``, the row's place in its shard from 0 without
    gaps.  Columns of those names are replaced.  Values, nulls and repeated
    rows play no part: every row is dealt alone.  An empty table stays empty.

    The permuted partitions are written to the shared work folder first, so
    that a task that runs again finds the same rows in the same places.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/shards/{uuid.uuid4().hex}"
    (
        df.select(F.struct(*[df[c] for c in df.columns if c not in ("shard", "slot")]).alias("row"))
        .sortWithinPartitions(F.rand(seed))
        .withColumn("at", F.monotonically_increasing_id())
        .write.option("compression", "zstd").parquet(path)
    )
    staged = spark.read.parquet(path)
    part, place = F.shiftright("at", _PARTITION_BIT), F.col("at").bitwiseAND((1 << _PARTITION_BIT) - 1)
    counts = staged.groupBy(part.alias("part")).count().orderBy("part").collect()  # a row for each partition
    sent = communication_matrix([r["count"] for r in counts], shards, seed)
    cuts = spark.createDataFrame(
        [(r["part"], c) for r, c in zip(counts, np.cumsum(sent, axis=1)[:, :-1].tolist())],
        "part long, cuts array<long>",
    )
    total = sum(r["count"] for r in counts)
    buckets = max(16, -(-total // (shards * BUCKET_ROWS)))
    dealt = (
        staged.withColumns({"part": part, "place": place, "draw": F.xxhash64(F.lit(seed), "at")})
        .join(cuts, "part")
        .withColumn("shard", F.size(F.filter("cuts", lambda c: c <= F.col("place"))))
        .withColumn("bucket", F.pmod("draw", F.lit(buckets)))
        .drop("part", "place", "cuts")
    )
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        dealt.groupBy("shard", "bucket")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    )
    inside = Window.partitionBy("shard", "bucket").orderBy("draw", "at")
    return (
        dealt.withColumn("rank", F.row_number().over(inside) - 1)
        .join(bases, ["shard", "bucket"])
        .select("row.*", "shard", (F.col("base") + F.col("rank")).alias("slot"))
    )


def run_shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight document shards with row counts at most one apart."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(read_table(spark, data_dir, "documents"), shards=8, seed=42).select(
        "doc_id",
        (F.length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

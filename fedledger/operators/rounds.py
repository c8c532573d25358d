"""Rounds of a federation: count windows over update messages and FedAvg.

Per topic, valid messages in rising offset order fill rounds of ``size``
slots; a round closes with its last slot and a trailing partial round waits.
The rank of a message inside its topic comes from the bucketed ranking, so a
topic that carries most of the traffic is still ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedledger.operators.positions import DEFAULT_BUCKET_ROWS, ordered_positions
from fedledger.schema import ROUND_SIZE

N_WEIGHTS = 6


def assign_rounds(
    updates: DataFrame,
    size: int = ROUND_SIZE,
    group_col: str = "topic",
    order_col: str = "msg_offset",
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    first_round: int = 1,
) -> DataFrame:
    """Add ``rank`` (0-based), ``slot`` (1..size), ``round`` (null while pending)
    and ``valid_in_group`` to every valid update."""
    ranked = ordered_positions(
        updates,
        order_col,
        group_cols=[group_col],
        position_col="rank",
        size_col="valid_in_group",
        bucket_rows=bucket_rows,
    )
    closed = F.col("rank") < F.floor(F.col("valid_in_group") / F.lit(size)) * F.lit(size)
    return ranked.withColumn("slot", (F.pmod(F.col("rank"), F.lit(size)) + 1).cast("int")).withColumn(
        "round",
        F.when(closed, (F.floor(F.col("rank") / F.lit(size)) + F.lit(first_round)).cast("long")),
    )


def merge_rounds(assigned: DataFrame, group_col: str = "topic", n_weights: int = N_WEIGHTS) -> DataFrame:
    """Sample-weighted average of every closed round.

    Columns: topic, round, accuracy, participating_nodes, timestamp,
    total_samples (null beyond 64 bits), the same as the wide decimal
    exact_samples, weights, intercept, plus open/close offsets and the first
    message time.  The weighted sums are unrolled per weight position so the
    aggregate stays in generated code.
    """
    n = F.col("num_samples").cast("double")
    sums = [F.sum(n * F.col("weights")[j]).alias(f"_w{j}") for j in range(n_weights)]
    by_offset = F.sort_array(F.collect_list(F.struct("msg_offset", "node_id")))
    agg = (
        assigned.where(F.col("round").isNotNull())
        .groupBy(group_col, "round")
        .agg(
            F.sum(F.col("num_samples").cast("decimal(20,0)")).alias("total_samples"),
            *sums,
            F.sum(n * F.col("intercept")).alias("_b"),
            F.sum(n * F.col("accuracy")).alias("_a"),
            by_offset.alias("_slots"),
            F.max_by("msg_ts_ms", "msg_offset").alias("timestamp"),
            F.min_by("msg_ts_ms", "msg_offset").alias("first_ts"),
            F.min("msg_offset").alias("open_offset"),
            F.max("msg_offset").alias("close_offset"),
        )
    )
    total = F.col("total_samples").cast("double")
    return agg.select(
        group_col,
        F.col("round").cast("long"),
        (F.col("_a") / total).alias("accuracy"),
        F.col("_slots.node_id").alias("participating_nodes"),
        F.col("timestamp").cast("long"),
        F.col("total_samples").try_cast("long").alias("total_samples"),  # null beyond 64 bits
        F.col("total_samples").alias("exact_samples"),
        F.array(*[F.col(f"_w{j}") / total for j in range(n_weights)]).alias("weights"),
        (F.col("_b") / total).alias("intercept"),
        F.col("open_offset").cast("long"),
        F.col("close_offset").cast("long"),
        F.col("first_ts").cast("long"),
    )


ROUND_COLUMNS = (
    "topic",
    "round",
    "accuracy",
    "participating_nodes",
    "timestamp",
    "total_samples",
    "weights",
    "intercept",
)
HISTORY_COLUMNS = ("topic", "round", "accuracy", "participating_nodes", "timestamp")

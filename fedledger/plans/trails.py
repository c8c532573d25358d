"""Money trails: which later transfers may carry money that was stolen."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedledger.session import materialize, read_table

#: Hours after a transfer within which its recipient may pass the money on.
WINDOW_HOURS = 24


def money_trails(transfers: DataFrame, window_hours: int = WINDOW_HOURS) -> DataFrame:
    """Every transfer on a trail, with its ``hops`` from the nearest fraud.

    A fraud starts a trail.  A transfer joins it when its initiator received money
    of the trail 1 to ``window_hours`` hour steps earlier.  Copies (equal
    ``txn_id``) are one transfer, and a null recipient ends a trail.

    All transfers that an account sends in one hour are reached together, so each
    round spreads over distinct accounts and hours; their number of rows does not
    grow with the transfers of a busy account.
    """
    moves = materialize(
        transfers.select("txn_id", "step", "initiator", "recipient", "amount", F.coalesce(F.col("isFraud") == 1, F.lit(False)).alias("_fraud"))
        .dropDuplicates(["txn_id"])
    )
    flows = materialize(moves.where("not _fraud").select("initiator", "step", "recipient").distinct())
    received = moves.where("_fraud").select(F.col("recipient").alias("initiator"), "step").distinct()
    reached, hops = [], 0
    while True:
        hops += 1
        hours = F.sequence(F.col("step") + 1, F.col("step") + window_hours)
        open_hours = received.where("initiator is not null").select("initiator", F.explode(hours).alias("step")).distinct()
        for earlier in reached:
            open_hours = open_hours.join(earlier, ["initiator", "step"], "left_anti")
        passed = materialize(flows.join(open_hours, ["initiator", "step"]))
        if passed.isEmpty():
            break
        reached.append(materialize(passed.select("initiator", "step").distinct().withColumn("hops", F.lit(hops))))
        if len(reached) > 8:  # keeps the plans of long trails short
            reached = [materialize(reduce(DataFrame.union, reached))]
        received = passed.select(F.col("recipient").alias("initiator"), "step").distinct()
    columns = ["txn_id", "step", "initiator", "recipient", "amount", "hops"]
    trails = moves.where("_fraud").withColumn("hops", F.lit(0)).select(columns)
    if reached:
        trails = trails.union(moves.where("not _fraud").join(reduce(DataFrame.union, reached), ["initiator", "step"]).select(columns))
    return trails


def run_fraud_money_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """All transfers that may carry stolen money."""
    return money_trails(read_table(spark, data_dir, "transfers"))

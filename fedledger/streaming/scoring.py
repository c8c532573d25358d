"""Live fraud scores: transfers meet the global model in force at their hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fedledger.functions.missing import is_missing
from fedledger.operators.cleaning import kept_rows
from fedledger.operators.encoding import type_code_table
from fedledger.operators.logistic import margin_expr
from fedledger.plans.federation import rounds_of
from fedledger.schema import DEFAULT_TOPIC, FEATURES
from fedledger.session import materialize, output_dir, path_exists, read_table
from fedledger.streaming.jobs import DRAIN, drain, table_stream

HOUR_MS = 3_600_000
#: 2026-03-01 00:00 UTC, when hour step 1 begins.
FIRST_HOUR_MS = 1_772_323_200_000
SCORES = ("txn_id", "step", "round", "margin", "alert")


def models_by_step(rounds: DataFrame, first_hour_ms: int = FIRST_HOUR_MS) -> DataFrame:
    """The model in force from each hour step at which it changes.

    That is the highest round closed by the start of the hour, so a round that
    closes after a higher one never takes force.  There is at most one row per
    hour: ``from_step``, ``until_step`` (exclusive, null for the last), ``round``,
    ``weights`` and ``intercept``.
    """
    from_step = F.ceil((F.col("timestamp") - first_hour_ms) / HOUR_MS) + 1
    best = rounds.groupBy(from_step.alias("from_step")).agg(F.max_by(F.struct("round", "weights", "intercept"), "round").alias("m"))
    in_order = Window.orderBy("from_step")
    earlier = F.max("m.round").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    changes = best.withColumn("earlier", earlier).where("earlier is null or m.round > earlier")
    return changes.select("from_step", F.lead("from_step").over(in_order).alias("until_step"), "m.*")


def score_transfers(transfers: DataFrame, models: DataFrame, codes: DataFrame) -> DataFrame:
    """Every transfer with its ``round``, ``margin`` and ``alert``, or the ``reason`` why it has none.

    Copies give one row.  ``models`` come from ``models_by_step`` and ``codes`` from
    ``type_code_table``; both are as small as the hours and types there are.
    """
    steps = F.sequence("from_step", F.coalesce(F.col("until_step") - 1, "from_step"))
    hourly = materialize(models.withColumn("_step", F.explode(steps)).drop("from_step", "until_step"))
    last = hourly.agg(F.max("_step")).first()[0]
    missing = F.lit(False)
    for feature in FEATURES:
        missing = missing | is_missing(transfers, feature)
    known = codes.select(F.col("transaction_type").alias("transactionType"), F.col("code").alias("_code"))
    joined = (
        transfers.dropDuplicates(["txn_id"]).withColumn("_missing", missing)
        .withColumn("_step", F.least("step", F.lit(last).cast("long")))  # the last model stays in force
        .join(F.broadcast(hourly), "_step", "left").join(F.broadcast(known), "transactionType", "left")
    )
    reason = (
        F.when(F.col("_missing"), "missing_feature").when(F.col("_code").isNull(), "unknown_type").when(F.col("round").isNull(), "no_model")
    )
    coded = joined.withColumn("reason", reason).withColumn("transactionType", F.col("_code"))
    margin = F.when(F.col("reason").isNull(), margin_expr("weights", "intercept", FEATURES))
    return coded.withColumn("margin", margin).withColumn("alert", F.col("margin") > 0).select(*SCORES, "reason")


class FraudScorer:
    """``foreachBatch`` function that writes scores, alerts and what can't be scored.

    Copies may arrive in later micro-batches.  They share the hour of the first,
    so they are looked up only in what was written for the same days.
    """

    def __init__(self, out_dir: str, models: DataFrame, codes: DataFrame):
        self.out_dir, self.models, self.codes = out_dir.rstrip("/"), models, codes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, day = batch.sparkSession, F.floor((F.col("step") - 1) / 24).cast("int")
        scored = materialize(score_transfers(batch, self.models, self.codes).withColumn("day", day))
        if path_exists(spark, f"{self.out_dir}/transfers"):
            days = [r["day"] for r in scored.select("day").distinct().collect()]  # calendar days of one micro-batch
            done = spark.read.parquet(f"{self.out_dir}/transfers").where(F.col("day").isin(days) & (F.col("batch_id") < batch_id))
            scored = materialize(scored.join(done.select("txn_id"), "txn_id", "left_anti"))
        alerts = scored.where("alert").select("txn_id", "step", "round", "margin")
        alerts.write.mode("overwrite").parquet(f"{self.out_dir}/alerts/batch_id={batch_id}")
        # Last, since it marks these transfers as done.
        scored.write.mode("overwrite").partitionBy("day").parquet(f"{self.out_dir}/transfers/batch_id={batch_id}")


def start_fraud_scoring(
    transfers: DataFrame, models: DataFrame, codes: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Score arriving transfers into ``out_dir``; a restart repeats no alert."""
    writer = transfers.writeStream.foreachBatch(FraudScorer(out_dir, models, codes)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """All scored transfers."""
    return spark.read.parquet(f"{out_dir}/transfers").where("reason is null").select(*SCORES)


def read_unscored(spark: SparkSession, out_dir: str) -> DataFrame:
    """All transfers that can't be scored, with the reason."""
    return spark.read.parquet(f"{out_dir}/transfers").where("reason is not null").select("txn_id", "step", "reason")


def run_live_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all transfers after streaming them past the rounds of the main topic."""
    log = read_table(spark, data_dir, "update_log").where(F.col("topic") == DEFAULT_TOPIC)
    models = materialize(models_by_step(rounds_of(log)))
    codes = materialize(type_code_table(kept_rows(read_table(spark, data_dir, "transfers"))))
    out = output_dir(spark, data_dir, "stream_scores")
    drain(start_fraud_scoring(table_stream(spark, data_dir, "transfers"), models, codes, out, f"{out}/_checkpoint", DRAIN))
    return read_scores(spark, out)

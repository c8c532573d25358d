"""What federating costs: local, averaged and centralised models side by side."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fedledger.operators.logistic import fit_groups, margin_expr
from fedledger.plans.prepare import prepared_shards
from fedledger.plans.training import holdout_split
from fedledger.schema import FEATURES, LABEL
from fedledger.session import materialize


def _average(fits: list) -> tuple | None:
    """Rows, weights and intercept of the row-weighted mean of some models."""
    rows = sum(f.n for f in fits)
    if not rows:
        return None
    return rows, sum(f.n * f.weights() for f in fits) / rows, sum(f.n * f.intercept() for f in fits) / rows


def compared_models(train: DataFrame) -> dict:
    """(rows, weights, intercept) of every model that can be formed: 'local_<n>',
    'federated', 'without_<n>' (the average when agency n is disconnected) and
    'centralised' (one model of all rows)."""
    spark = train.sparkSession
    data = train.select("node_id", *FEATURES, LABEL)
    local = {node.rsplit("_", 1)[1]: fit for node, fit in fit_groups(spark, data, "node_id", FEATURES, LABEL).items()}
    together = fit_groups(spark, data.withColumn("node_id", F.lit("all")), "node_id", FEATURES, LABEL)
    nodes = [r[0].rsplit("_", 1)[1] for r in data.select("node_id").distinct().collect()]  # one row per agency
    models = {f"local_{n}": _average([fit]) for n, fit in local.items()}
    models["federated"] = _average(list(local.values()))
    models |= {f"without_{n}": _average([fit for m, fit in local.items() if m != n]) for n in nodes}
    models["centralised"] = _average(list(together.values()))
    return {name: model for name, model in models.items() if model}


def score_models(test: DataFrame, models: dict) -> DataFrame:
    """One row per model: its counts, accuracy and exact AUC on the test rows.

    Rows are first counted by model and margin.  Those counts are sorted by
    range over many tasks, and each adds the non-frauds of earlier ranges.
    """
    margins = F.array(*[
        F.struct(
            F.lit(name).alias("model"),
            F.lit(int(rows)).cast("long").alias("train_rows"),
            margin_expr([F.lit(float(w)) for w in np.asarray(weights)], F.lit(float(intercept)), FEATURES).alias("margin"),
        )
        for name, (rows, weights, intercept) in models.items()
    ]) if models else F.array().cast("array<struct<model:string,train_rows:bigint,margin:double>>")
    fraud = (F.col(LABEL) == 1).cast("long")
    counted = (
        test.select(fraud.alias("_fraud"), F.explode(margins).alias("_m"))
        .groupBy("_m.model", "_m.train_rows", "_m.margin")
        .agg(F.sum("_fraud").alias("pos"), F.sum(1 - F.col("_fraud")).alias("neg"))
    )
    # Written once: both branches below must see the same ranges.
    ranged = materialize(counted.repartitionByRange("model", "margin").withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy("model").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = ranged.groupBy("model", "_range").agg(F.sum("neg").alias("_neg")).select(
        "model", "_range", F.coalesce(F.sum("_neg").over(earlier), F.lit(0)).alias("_base")
    )
    lower = Window.partitionBy("model", "_range").orderBy("margin").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_base") + F.coalesce(F.col("_lower"), F.lit(0)) + F.col("neg") / 2
    flagged = F.col("margin") > 0
    sums = (
        ranged.withColumn("_lower", F.sum("neg").over(lower))
        .join(bases, ["model", "_range"])
        .groupBy("model", "train_rows")
        .agg(
            F.sum(F.col("pos") + F.col("neg")).alias("test_rows"),
            F.sum(F.when(flagged, F.col("pos")).otherwise(0)).alias("true_positives"),
            F.sum(F.when(flagged, F.col("neg")).otherwise(0)).alias("false_positives"),
            F.sum(F.when(flagged, F.col("pos")).otherwise(F.col("neg"))).alias("_right"),
            F.sum(F.col("pos") * below).alias("_won"),
            (F.sum("pos").cast("double") * F.sum("neg")).alias("_pairs"),
        )
    )
    return sums.select(
        "model", "train_rows", "test_rows", "true_positives", "false_positives",
        (F.col("_right") / F.col("test_rows")).alias("accuracy"),
        F.when(F.col("_pairs") > 0, F.col("_won") / F.col("_pairs")).alias("auc"),
    )


def run_training_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model trained on 80% of its rows and scored on the same other 20%."""
    shards = holdout_split(prepared_shards(spark, data_dir))
    return score_models(shards.where("holdout"), compared_models(shards.where("not holdout")))

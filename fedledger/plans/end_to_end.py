"""The whole federation on raw transfers, and what the averaged model does.

``end_to_end_federation`` runs prepare, local training and aggregation: the
agencies' updates are offered in node order, so the first two sending nodes
fill round 1 and the third waits.  ``global_model_accuracy`` scores that
round's averaged model on every agency (the merge itself only averages the
agencies' own training accuracies), and ``iterative_federated_training``
sends the global model back for further rounds of local training.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedledger.functions.format import format_percent
from fedledger.operators.logistic import fit_groups, group_stats, margin_expr
from fedledger.operators.rounds import assign_rounds, merge_rounds
from fedledger.plans.federation import append_new_rounds
from fedledger.plans.prepare import prepared_shards
from fedledger.plans.training import accuracy_by_node, node_updates, publish_updates, read_topic
from fedledger.schema import FEATURES, LABEL
from fedledger.session import materialize, output_dir
from fedledger.sources.update_log import decode_updates

E2E_COLUMNS = (
    "round",
    "participating_nodes",
    "total_samples",
    "weights",
    "intercept",
    "accuracy",
    "round_label",
    "accuracy_pct",
    "pending_nodes",
)


def federate(updates: DataFrame, topic: str = "fraud-model-updates") -> DataFrame:
    """Rounds of the updates offered in node-number order.

    Batch training has no arrival order, so the offset of an update is its
    node's rank by number (Agency_2 before Agency_10).
    """
    number = F.regexp_extract("node_id", r"(\d+)$", 1).cast("long")
    offered = updates.select(
        F.lit(topic).alias("topic"),
        number.alias("msg_offset"),
        F.lit(0).cast("long").alias("msg_ts_ms"),
        "node_id",
        "weights",
        "intercept",
        "num_samples",
        "accuracy",
    )
    return rounds_and_pending(offered)


def rounds_and_pending(messages: DataFrame) -> DataFrame:
    """Rounds of some valid messages, each with the nodes left waiting in its topic."""
    assigned = assign_rounds(messages)
    rounds = merge_rounds(assigned)
    pending = assigned.where(F.col("round").isNull()).groupBy("topic").agg(
        F.sort_array(F.collect_list(F.struct("msg_offset", "node_id"))).alias("_p")
    ).select("topic", F.col("_p.node_id").alias("pending_nodes"))
    return rounds.join(pending, "topic", "left").select(
        *[c for c in rounds.columns],
        F.coalesce("pending_nodes", F.array().cast("array<string>")).alias("pending_nodes"),
    )


def run_end_to_end_federation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards, local models, published updates, rounds and report figures.

    Every run starts a federation of its own, with its topic and history."""
    shards = prepared_shards(spark, data_dir)
    updates = node_updates(shards)
    folder = output_dir(spark, data_dir, f"end_to_end/{uuid.uuid4().hex}")
    publish_updates(updates, f"{folder}/topic")
    rounds = materialize(rounds_and_pending(decode_updates(read_topic(spark, f"{folder}/topic"))))
    append_new_rounds(rounds, f"{folder}/history")
    return rounds.select(
        "round",
        "participating_nodes",
        "total_samples",
        "weights",
        "intercept",
        "accuracy",
        F.concat(F.lit("#"), F.col("round").cast("string")).alias("round_label"),
        format_percent(F.col("accuracy")).alias("accuracy_pct"),
        "pending_nodes",
    )


def score_model(shards: DataFrame, weights: Column, intercept: Column, label: str = LABEL) -> DataFrame:
    """Accuracy of one model on every node's rows."""
    margin = margin_expr(weights, intercept, FEATURES)
    scored = shards.withColumn("prediction", (margin > 0).cast("int"))
    return accuracy_by_node(scored, label)


def run_global_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round 1's averaged model scored on every agency's rows."""
    shards = prepared_shards(spark, data_dir)
    first = federate(node_updates(shards)).where(F.col("round") == 1).select("weights", "intercept").first()
    if first is None:
        return spark.createDataFrame([], "node_id string, rows bigint, correct bigint, accuracy double")
    # The global model is seven numbers; they enter the plan as literals.
    weights = [F.lit(float(v)) for v in first.weights]
    return score_model(shards, weights, F.lit(float(first.intercept)))


def run_iterative_federated_training(
    spark: SparkSession, data_dir: str, rounds: int = 5, local_steps: int = 1
) -> DataFrame:
    """Federated training with the global model sent back every round.

    Each round, every agency starts from the current global model and takes
    ``local_steps`` Newton steps on its own shard; the new global model
    is the sample-weighted average of the local models.  The global model is
    then scored on all rows.  Columns: round, weights, intercept,
    total_samples, accuracy (global model on all agencies' rows), mean_loss.
    """
    shards = prepared_shards(spark, data_dir)
    data = shards.select("node_id", *FEATURES, LABEL)
    stats = group_stats(data, "node_id", FEATURES, LABEL).collect()  # one row per agency, reused every round
    p = len(FEATURES)
    w, b = np.zeros(p), 0.0
    out = []
    for r in range(1, rounds + 1):
        fits = fit_groups(
            spark, data, "node_id", FEATURES, LABEL, max_iter=local_steps, warm_start=(w, b), stats=stats
        )
        total = sum(s.n for s in fits.values())
        if total == 0:
            break
        w = sum(s.n * s.weights() for s in fits.values()) / total
        b = sum(s.n * s.intercept() for s in fits.values()) / total
        margin = F.lit(float(b))
        for j, f in enumerate(FEATURES):
            margin = margin + F.lit(float(w[j])) * F.col(f).cast("double")
        y = F.col(LABEL).cast("double")
        sm = F.when(y == 1.0, margin).otherwise(-margin)
        loss = F.greatest(-sm, F.lit(0.0)) + F.log1p(F.exp(-F.abs(sm)))
        score = data.agg(
            F.avg(((margin > 0).cast("int") == F.col(LABEL)).cast("double")).alias("acc"),
            F.avg(loss).alias("loss"),
        ).first()
        out.append((r, [float(v) for v in w], float(b), int(total), float(score.acc), float(score.loss)))
    return spark.createDataFrame(
        out,
        "round bigint, weights array<double>, intercept double, total_samples bigint, "
        "accuracy double, mean_loss double",
    )

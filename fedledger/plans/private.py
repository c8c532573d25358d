"""Local models that reveal hardly anything about a single transfer.

An agency releases only noisy sums over its shard, and fits its model to these.
Whatever one transfer holds, any outcome stays about as likely with another in
its place: at most by the factor exp(epsilon), but for a chance of delta.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedledger.functions.updates import encode_update
from fedledger.operators.logistic import margin_expr
from fedledger.plans.prepare import prepared_shards
from fedledger.schema import FEATURES, LABEL
from fedledger.session import broadcast_if_small, materialize

#: Values up to which a feature counts in full.  They are public and must not be taken from the data.
BOUNDS = (5.0, 1e6, 1e6, 1e6, 1e6, 1e6)
EPSILON = 1.0
DELTA = 1e-7
#: Noisy Newton steps; more of them leave less of the budget for each.
STEPS = 5


def noise_of_release(epsilon: float, delta: float, releases: int) -> float:
    """Standard deviation of Gaussian noise for sums that one row changes by 1 at most.

    The budget is turned into concentrated privacy, which adds up over releases.
    """
    tail = np.log(1 / delta)
    total = (np.sqrt(tail + epsilon) - np.sqrt(tail)) ** 2
    return float(np.sqrt(releases / (2 * total)))


def _noisy_step(coef: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, sigma: float, rng: np.random.Generator) -> np.ndarray:
    """One Newton step on noisy sums.

    Rows have length 1 at most.  Another row in place of one thus moves the
    gradient by 2 and four times the curvature by 2, together by sqrt(8).
    """
    p = len(coef)
    sigma = sigma * np.sqrt(8)
    noise = np.triu(rng.normal(0, sigma / 4, (p, p)))
    values, vectors = np.linalg.eigh(curvature + noise + np.triu(noise, 1).T)
    # Directions that drown in the noise are followed carefully.
    values = np.maximum(values, sigma * np.sqrt(p))
    return coef - vectors @ (vectors.T @ (gradient + rng.normal(0, sigma, p)) / values)


def private_models(
    shards: DataFrame, epsilon: float = EPSILON, delta: float = DELTA, bounds: Sequence[float] = BOUNDS, seed: int | None = None
) -> DataFrame:
    """One model-update message per agency, with the privacy that was asked for.

    The number of samples is taken as public; weights, intercept and accuracy are
    protected.  An agency whose shard holds one label sends an update like any
    other, as its silence would tell.  Only tests should give a ``seed``: who
    knows it can take the noise away.
    """
    spark, rng = shards.sparkSession, np.random.default_rng(seed)
    p = len(FEATURES) + 1
    scale = np.append(1 / np.array(bounds), 1.0) / np.sqrt(p)
    limited = [F.greatest(F.lit(-b), F.least(F.lit(b), F.col(f).cast("double"))).alias(f) for f, b in zip(FEATURES, bounds)]
    data = materialize(shards.select("node_id", *limited, (F.col(LABEL) == 1).cast("int").alias("_y")))
    sizes = {r["node_id"]: r["count"] for r in data.groupBy("node_id").count().orderBy("node_id").collect()}
    models = {node: np.zeros(p) for node in sizes}
    sigma = noise_of_release(epsilon, delta, STEPS + 1)

    def with_margin() -> DataFrame:
        known = spark.createDataFrame([(n, (m * scale).tolist()) for n, m in models.items()], "node_id string, _w array<double>")
        return data.join(broadcast_if_small(known), "node_id").withColumn("_m", margin_expr("_w", F.col("_w")[p - 1], FEATURES))

    if not models:
        return spark.createDataFrame([], "node_id string, weights array<double>, intercept double, num_samples long, accuracy double, epsilon double, delta double, value binary")
    x = [F.col(f) * float(s) for f, s in zip(FEATURES, scale)] + [F.lit(float(scale[-1]))]
    chance = F.col("_chance")
    pairs = [(a, b) for a in range(p) for b in range(a, p)]
    for _ in range(STEPS):
        sums = with_margin().withColumn("_chance", 1 / (1 + F.exp(-F.col("_m")))).groupBy("node_id").agg(
            F.array(*[F.sum((chance - F.col("_y")) * v) for v in x]).alias("gradient"),
            F.array(*[F.sum(chance * (1 - chance) * x[a] * x[b]) for a, b in pairs]).alias("curvature"),
        )
        for row in sums.orderBy("node_id").collect():  # one row per agency
            curvature = np.zeros((p, p))
            for (a, b), v in zip(pairs, row.curvature):
                curvature[a, b] = curvature[b, a] = v
            models[row.node_id] = _noisy_step(models[row.node_id], np.array(row.gradient), curvature, sigma, rng)
    right = with_margin().groupBy("node_id").agg(F.count_if((F.col("_m") > 0) == (F.col("_y") == 1)).alias("n"))
    rows = []
    for node, n in right.orderBy("node_id").collect():
        weights = (models[node] * scale).tolist()
        accuracy = float(np.clip((n + rng.normal(0, sigma)) / sizes[node], 0, 1))
        rows.append((node, weights[:-1], weights[-1], sizes[node], accuracy, float(epsilon), float(delta)))
    sent = spark.createDataFrame(rows, "node_id string, weights array<double>, intercept double, num_samples long, accuracy double, epsilon double, delta double")
    return sent.withColumn("value", encode_update())


def run_private_local_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every agency's update message, trained under the default privacy budget."""
    return private_models(prepared_shards(spark, data_dir))

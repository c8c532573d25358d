"""Fraud probabilities: calibrate a model's margins by isotonic regression."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedledger.operators.logistic import margin_expr
from fedledger.plans.comparison import compared_models
from fedledger.plans.prepare import prepared_shards
from fedledger.plans.training import holdout_split
from fedledger.schema import FEATURES, LABEL
from fedledger.session import materialize, output_dir, ship_library

CURVE = "from_margin double, until_margin double, frauds long, rows long"


def pool_violators(blocks: Iterable[tuple[float, float, int, int]]) -> list[tuple[float, float, int, int]]:
    """Merge neighbouring blocks (in order of margin) until the share of frauds rises from each to the next."""
    pooled: list[tuple[float, float, int, int]] = []
    for start, end, frauds, rows in blocks:
        while pooled and pooled[-1][2] * rows >= frauds * pooled[-1][3]:
            start, _, more, others = pooled.pop()
            frauds, rows = frauds + more, rows + others
        pooled.append((start, end, frauds, rows))
    return pooled


def probability_curve(scored: DataFrame) -> DataFrame:
    """The rising steps from ``margin`` to the share of frauds that fit ``isFraud`` best.

    Violators are pooled within ranges of margins first and then across them,
    which gives the same steps.  Only pooled steps reach the driver.  Their
    shares all differ, so n rows leave some n^(2/3) of them at most.
    """

    ship_library(scored.sparkSession)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(batch[c].to_pylist() for c in ("margin", "margin", "frauds", "rows"))))
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, block)) for block in pool_violators(rows)], schema)

    schema = pa.schema([("from_margin", pa.float64()), ("until_margin", pa.float64()), ("frauds", pa.int64()), ("rows", pa.int64())])
    counted = scored.groupBy("margin").agg(F.sum((F.col(LABEL) == 1).cast("long")).alias("frauds"), F.count(F.lit(1)).alias("rows"))
    ranges = counted.repartitionByRange("margin").sortWithinPartitions("margin").mapInArrow(pool, CURVE)
    steps = pool_violators(tuple(r) for r in ranges.orderBy("from_margin").collect())
    return scored.sparkSession.createDataFrame(steps, CURVE)


def probability(curve: DataFrame, margin: Column | str) -> Column:
    """The share of frauds of the last step that starts at or below a margin, or of the first."""
    steps = curve.orderBy("from_margin").toArrow()
    shared = curve.sparkSession.sparkContext.broadcast((steps["from_margin"].to_numpy(), steps["frauds"].to_numpy() / steps["rows"].to_numpy()))

    @F.arrow_udf("double")
    def of(margins: pa.Array) -> pa.Array:
        starts, shares = shared.value
        return pa.array(shares[np.maximum(np.searchsorted(starts, margins.to_numpy(zero_copy_only=False), "right") - 1, 0)])

    return of(margin)


def run_fraud_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin and probability of every held-out transfer under the federated model.

    The curve is also written, for new transfers.
    """
    shards = holdout_split(prepared_shards(spark, data_dir))
    model = compared_models(shards.where("not holdout")).get("federated")
    if model is None:
        return spark.createDataFrame([], "txn_id long, margin double, probability double")
    _, weights, intercept = model
    margin = margin_expr([F.lit(float(w)) for w in weights], F.lit(float(intercept)), FEATURES)
    scored = materialize(shards.where("holdout").select("txn_id", margin.alias("margin"), LABEL))
    path = output_dir(spark, data_dir, "probability_curve")
    probability_curve(scored).write.mode("overwrite").parquet(path)
    once = scored.dropDuplicates(["txn_id"])
    return once.select("txn_id", "margin", probability(spark.read.parquet(path), "margin").alias("probability"))

"""Weekly retraining: every week's updates join one topic and one history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedledger.operators.rounds import assign_rounds
from fedledger.plans.federation import append_new_rounds, rounds_of
from fedledger.plans.prepare import prepared_shards
from fedledger.plans.training import node_updates, publish_updates, read_topic
from fedledger.session import materialize, output_dir, path_exists, read_table
from fedledger.sources.update_log import decode_updates

WEEK_HOURS = 168
_WEEK_MS = WEEK_HOURS * 3_600_000

WEEKLY_SCHEMA = (
    "round bigint, weeks array<int>, participating_nodes array<string>, total_samples bigint, "
    "weights array<double>, intercept double, accuracy double"
)


def merge_week(spark: SparkSession, topic: str, history: str) -> None:
    """Append the rounds that the topic folder closes and the history lacks.

    All state is in the two folders, so the server may stop between weeks: an
    update without a partner waits in the topic."""
    messages = read_topic(spark, topic)
    if not messages.isEmpty():
        append_new_rounds(rounds_of(messages), history)


def weekly_federation(shards: DataFrame, topic: str, history: str) -> DataFrame:
    """Train, publish and merge week by week on shard rows with their ``step``.

    Week k trains on all rows up to hour 168 k.  Its messages carry the end of
    the week as their time, counted from hour 0.
    """
    spark = shards.sparkSession
    last = shards.agg(F.max("step")).first()[0] or 0
    for week in range(1, -(-last // WEEK_HOURS) + 1):
        updates = node_updates(shards.where(F.col("step") <= WEEK_HOURS * week))
        if not updates.isEmpty():
            publish_updates(updates, topic, sent_ms=week * _WEEK_MS)
        merge_week(spark, topic, history)
    if not path_exists(spark, history):
        return spark.createDataFrame([], WEEKLY_SCHEMA)
    sent = assign_rounds(decode_updates(read_topic(spark, topic))).where("round is not null")
    weeks = sent.groupBy("topic", "round").agg(
        F.sort_array(F.collect_list(F.struct("msg_offset", (F.col("msg_ts_ms") / _WEEK_MS).cast("int").alias("week"))))
        .getField("week").alias("weeks")
    )
    return spark.read.parquet(history).join(weeks, ["topic", "round"]).select(
        "round", "weeks", "participating_nodes", "total_samples", "weights", "intercept", "accuracy"
    )


def run_weekly_federation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole weekly history, replayed from the first week in folders of its own."""
    # Rows with one txn_id are copies of each other, so its hour is unique.
    hours = read_table(spark, data_dir, "transfers").groupBy("txn_id").agg(F.min("step").alias("step"))
    shards = materialize(prepared_shards(spark, data_dir).join(hours, "txn_id"))
    folder = output_dir(spark, data_dir, f"weekly/{uuid.uuid4().hex}")
    return weekly_federation(shards, f"{folder}/topic", f"{folder}/history")

"""The update topic on Kafka, in the envelope the rest of the library reads.

Needs the Spark Kafka connector on the classpath.  A federation keeps its
messages on one partition so offsets give the arrival order rounds follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def update_stream(spark: SparkSession, servers: str, topic: str = "fraud-model-updates") -> DataFrame:
    """Stream the topic from its earliest offset as topic, msg_offset,
    msg_ts_ms, value."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        "topic",
        F.col("offset").alias("msg_offset"),
        F.unix_millis("timestamp").alias("msg_ts_ms"),
        "value",
    )


def publish(updates: DataFrame, servers: str, topic: str = "fraud-model-updates") -> None:
    """Send update messages (a ``value`` column of JSON bytes), unkeyed."""
    (
        updates.select("value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )

"""Update-message logs as read from a topic: decode, validate, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedledger.functions.updates import with_update_fields

DECODED = ("topic", "msg_offset", "msg_ts_ms", "node_id", "weights", "intercept", "num_samples", "accuracy")


def checked_updates(log: DataFrame) -> DataFrame:
    """Every message with its typed fields and ``reason`` (null when valid)."""
    checked = with_update_fields(log.select("topic", "msg_offset", "msg_ts_ms", "value"))
    return checked.select(
        "topic",
        "msg_offset",
        "msg_ts_ms",
        "reason",
        "node_id",
        "weights",
        "intercept",
        "num_samples",
        "accuracy",
    )


def decode_updates(log: DataFrame) -> DataFrame:
    """Valid messages as typed updates, re-sent copies included."""
    return checked_updates(log).where(F.col("reason").isNull()).select(*DECODED)


def rejected_updates(log: DataFrame) -> DataFrame:
    """topic, msg_offset, msg_ts_ms and the first reason of every invalid message."""
    return checked_updates(log).where(F.col("reason").isNotNull()).select(
        "topic", "msg_offset", "msg_ts_ms", "reason"
    )

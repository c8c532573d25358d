"""Column functions: percent labels, update validation, encoding round trip."""

import json
import math
import random

from pyspark.sql import functions as F
from fedledger.functions.updates import encode_update, parse_message
from fedledger.sources.update_log import checked_updates, decode_updates


def _reason_by_python(value):
    """Brute-force restatement of the message rules with Python's json."""
    if value is None:
        return "null_value"
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "bad_json"
    if not isinstance(obj, dict):
        return "bad_json"
    fields = ("node_id", "weights", "intercept", "num_samples", "accuracy")
    if any(obj.get(k) is None for k in fields):
        return "missing_field"

    def number(x):
        return isinstance(x, (int, float)) and not isinstance(x, bool)

    n = obj["num_samples"]
    if (
        not isinstance(obj["node_id"], str)
        or not isinstance(obj["weights"], list)
        or not all(number(x) for x in obj["weights"])
        or not number(obj["intercept"])
        or not number(obj["accuracy"])
        or not isinstance(n, int)
        or isinstance(n, bool)
        or not -(2**63) <= n < 2**63
    ):
        return "bad_type"
    if len(obj["weights"]) != 6:
        return "bad_length"
    if not all(math.isfinite(x) for x in obj["weights"] + [obj["intercept"], obj["accuracy"]]):
        return "not_finite"
    if n <= 0:
        return "bad_samples"
    return None


# Messages made up for the test: each breaks (or keeps) one rule.
ODD_MESSAGES = [
    b'{"node_id": 5, "weights": [1,2,3,4,5,6], "intercept": 1, "num_samples": 3, "accuracy": 0.5}',
    b'{"node_id": "a", "weights": [1,2,3,4,5,"6"], "intercept": 1, "num_samples": 3, "accuracy": 0.5}',
    b'{"node_id": "a", "weights": [1,2,3,4,5,null], "intercept": 1, "num_samples": 3, "accuracy": 0.5}',
    b'{"node_id": "a", "weights": [1,2,3,4,5,Infinity], "intercept": 1, "num_samples": 3, "accuracy": 0.5}',
    b'{"node_id": "a", "weights": [1,2,3,4,5,-Infinity,NaN], "intercept": 1, "num_samples": 3, "accuracy": 0.5}',
    b'{"node_id": "a", "weights": [1,2,3,4,5,6], "intercept": NaN, "num_samples": 3, "accuracy": 0.5}',
    b'{"node_id": "a", "weights": [1,2,3,4,5,6], "intercept": 1, "num_samples": 3e2, "accuracy": 0.5}',
    b'{"node_id": "a", "weights": [1,2,3,4,5,6], "intercept": 1, "num_samples": 300.0, "accuracy": 0.5}',
    b'{"node_id": "a", "weights": [1,2,3,4,5,6], "intercept": 1, "num_samples": 99999999999999999999, "accuracy": 0.5}',
    b'{"node_id": "a", "weights": [1,2,3,4,5,6], "intercept": 1, "num_samples": -3, "accuracy": 1e400}',
    b'{"node_id": "a", "weights": [1,2,3,4,5,6], "intercept": 1, "num_samples": 0, "accuracy": 0.5}',
    b'{"node_id": "a", "weights": [1,2,3,4,5,6], "intercept": true, "num_samples": 3, "accuracy": 0.5}',
    b'{"node_id": "a", "weights": [], "intercept": 1, "num_samples": 3, "accuracy": 0.5}',
    b'{"node_id": "a", "weights": 7, "intercept": 1, "num_samples": 3, "accuracy": 0.5}',
    b'{"node_id": null, "weights": [1,2,3,4,5,6], "intercept": 1, "num_samples": 3, "accuracy": 0.5}',
    b'{"weights": [1,2,3,4,5,6], "intercept": 1, "num_samples": 3, "accuracy": 0.5}',
    b"\xff\xfe{}",
    b"[1,2]",
    b'"text"',
    b'{"node_id": "a", "weights": [1,2',
    b"",
    None,
    b' {"node_id": " agency_1", "weights": [1,2,3,4,5,6], "intercept": -1.5, "num_samples": 3, '
    b'"accuracy": 0.5, "model_version": 2} ',
]


def _log(spark, values):
    rows = [("t", i, 1000 + i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, msg_offset bigint, msg_ts_ms bigint, value binary")


def test_validation_matches_python_json(spark):
    got = {r.msg_offset: r.reason for r in checked_updates(_log(spark, ODD_MESSAGES)).collect()}
    for i, v in enumerate(ODD_MESSAGES):
        assert got[i] == _reason_by_python(v), (v, got[i])


def test_validation_on_table(spark, odd_dir):
    log = spark.read.parquet(f"{odd_dir}/update_log.parquet")
    want = {(r.topic, r.msg_offset): _reason_by_python(r.value) for r in log.collect()}
    got = {(r.topic, r.msg_offset): r.reason for r in checked_updates(log).collect()}
    assert got == want


def test_encode_then_decode_is_exact(spark, sf_small):
    valid = decode_updates(spark.read.parquet(f"{sf_small}/update_log.parquet"))
    encoded = valid.select("topic", "msg_offset", "msg_ts_ms", encode_update().alias("value"))
    again = decode_updates(encoded)
    cols = ["topic", "msg_offset", "node_id", "weights", "intercept", "num_samples", "accuracy"]
    assert sorted(map(tuple, again.select(*cols).collect())) == sorted(map(tuple, valid.select(*cols).collect()))
    for r in encoded.limit(20).collect():
        assert set(json.loads(bytes(r.value))) == {"node_id", "weights", "intercept", "num_samples", "accuracy"}


def test_text_inside_strings_is_kept_beside_non_finite_tokens(spark):
    # Messages made up for the test: a name that reads like a token, escapes included.
    name = 'a, NaN, \\"b\\\\'
    text = '{"node_id": "%s", "weights": [NaN, -1, -Infinity], "intercept": Infinity}' % name
    df = spark.createDataFrame([(text.encode(),)], "value binary").select(parse_message(F.col("value")).alias("v"))
    row = df.select(
        F.variant_get("v", "$.node_id", "string").alias("node_id"),
        F.variant_get("v", "$.weights", "array<double>").alias("weights"),
        F.variant_get("v", "$.intercept", "double").alias("intercept"),
    ).first()
    assert row.node_id == 'a, NaN, "b\\'
    assert row.weights == [float("inf"), -1.0, float("inf")] and row.intercept == float("inf")

"""Round rules on small hand-made logs."""

import json
import math

import pytest
from pyspark.sql import functions as F

from fedledger.operators.rounds import assign_rounds, merge_rounds
from fedledger.plans import federation


def _msg(node, n=100, acc=0.5, w=1.0, b=0.0):
    return json.dumps(
        {"node_id": node, "weights": [w] * 6, "intercept": b, "num_samples": n, "accuracy": acc}
    ).encode()


def _log(spark, rows):
    return spark.createDataFrame(rows, "topic string, msg_offset bigint, msg_ts_ms bigint, value binary")


def test_fedavg_small_case(spark):
    rows = [("t", 0, 1, "a", [1.0, 2.0], 0.5, 100, 0.5), ("t", 1, 2, "b", [3.0, 6.0], -0.5, 300, 0.75)]
    updates = spark.createDataFrame(
        rows,
        "topic string, msg_offset bigint, msg_ts_ms bigint, node_id string, weights array<double>, "
        "intercept double, num_samples bigint, accuracy double",
    )
    r = merge_rounds(assign_rounds(updates), n_weights=2).collect()[0]
    assert r.weights == [2.5, 5.0] and r.intercept == -0.25 and r.total_samples == 400 and r.accuracy == 0.6875


def test_rounds_pairs_self_pairing_and_closing_time(spark):
    # Log made up for the test: a bad message, a node twice, an older closing stamp.
    rows = [
        ("t", 10, 5000, _msg("Agency_1")),
        ("t", 11, 6000, b"{broken"),
        ("t", 20, 4000, _msg("Agency_1", n=300, acc=0.75)),
        ("t", 30, 7000, _msg("Agency_2")),
        ("t", 40, 8000, _msg("Agency_3")),
        ("t", 50, 9000, _msg("Agency_4")),
        ("u", 5, 1, _msg("Agency_9")),
    ]
    rounds = {(r.topic, r.round): r for r in federation.rounds_of(_log(spark, rows)).collect()}
    assert set(rounds) == {("t", 1), ("t", 2)}
    first = rounds[("t", 1)]
    assert first.participating_nodes == ["Agency_1", "Agency_1"]
    assert first.timestamp == 4000 and first.first_ts == 5000
    assert first.accuracy == pytest.approx((100 * 0.5 + 300 * 0.75) / 400)
    assert rounds[("t", 2)].participating_nodes == ["Agency_2", "Agency_3"]
    assigned = assign_rounds(federation.decode_updates(_log(spark, rows)))
    waiting = {(r.topic, r.msg_offset) for r in assigned.where(F.col("round").isNull()).collect()}
    assert waiting == {("t", 50), ("u", 5)}


def test_rounds_are_independent(spark):
    base = [("t", i, i, _msg(f"Agency_{i}", w=float(i))) for i in range(4)]
    changed = [("t", 0, 0, _msg("Agency_0", w=100.0))] + base[1:]
    a = {r.round: r.weights for r in federation.rounds_of(_log(spark, base)).collect()}
    b = {r.round: r.weights for r in federation.rounds_of(_log(spark, changed)).collect()}
    assert a[2] == b[2] and a[1] != b[1]


def test_replay_is_repeatable(spark, sf_small):
    first = sorted(map(tuple, federation.run_replay_history(spark, sf_small).collect()))
    second = sorted(map(tuple, federation.run_replay_history(spark, sf_small).collect()))
    assert first == second


def test_append_history_adds_only_new_rounds(spark, tmp_path):
    path = str(tmp_path / "history")
    rows = [("t", i, i, _msg(f"Agency_{i % 3}")) for i in range(6)]
    short = federation.rounds_of(_log(spark, rows[:4]))
    federation.append_new_rounds(short, path)
    before = {(r.topic, r.round): r.weights for r in spark.read.parquet(path).collect()}
    federation.append_new_rounds(short, path)
    full = federation.rounds_of(_log(spark, rows))
    table = federation.append_new_rounds(full, path).collect()
    assert sorted((r.topic, r.round) for r in table) == [("t", 1), ("t", 2), ("t", 3)]
    assert all(before[(r.topic, r.round)] == r.weights for r in table if (r.topic, r.round) in before)


def test_history_json_export_round_trips(spark, sf_small):
    docs = federation.run_history_json_export(spark, sf_small).collect()
    history = federation.run_replay_history(spark, sf_small)
    for d in docs:
        parsed = json.loads(d.content)
        assert [x["round"] for x in parsed] == list(range(1, d.rounds + 1))
        want = {r.round: r for r in history.where(F.col("topic") == d.topic).collect()}
        for x in parsed:
            r = want[x["round"]]
            assert set(x) == {"round", "accuracy", "participating_nodes", "timestamp"}
            assert x["accuracy"] == r.accuracy and x["timestamp"] == r.timestamp
            assert x["participating_nodes"] == r.participating_nodes


def test_quantiles_within_rank_bound(spark, sf_small):
    rounds = federation.rounds_of(spark.read.parquet(f"{sf_small}/update_log.parquet"))
    est = {r.topic: r for r in federation.run_approx_accuracy_quantiles(spark, sf_small).collect()}
    for topic, r in est.items():
        acc = sorted(x.accuracy for x in rounds.where(F.col("topic") == topic).collect())
        n = len(acc)
        assert r.rounds == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(acc) if a == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)

"""Compared models against brute force, and weekly rounds from one topic."""

import numpy as np
import pytest

from fedledger.plans.comparison import compared_models, score_models
from fedledger.plans.weekly import merge_week, weekly_federation
from fedledger.schema import FEATURES

SCHEMA = "node_id string, step int, " + ", ".join(f"{f} double" for f in FEATURES) + ", isFraud int"


@pytest.fixture(scope="module")
def rows():
    # Transfers made up for the test: few distinct values, so that margins tie.
    # Agency_3 has no fraud in the first week.
    rng = np.random.default_rng(5)
    out = []
    for i in range(600):
        x = rng.integers(0, 3, 6).astype(float)
        node, step = i % 3 + 1, int(rng.integers(1, 400))
        fraud = int(x[0] + rng.normal() > 2) if node < 3 or step > 168 else 0
        out.append((f"Agency_{node}", step, *map(float, x), fraud))
    return out


def test_scores_match_all_pairs(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    models = compared_models(df)
    assert set(models) == {
        "local_1", "local_2", "local_3", "federated", "without_1", "without_2", "without_3", "centralised"
    }
    n1, w1, _ = models["local_1"]
    n2, w2, _ = models["local_2"]
    np.testing.assert_allclose(models["without_3"][1], (n1 * w1 + n2 * w2) / (n1 + n2))
    models["constant"] = (1, np.zeros(6), 1.0)
    x, y = np.array([r[2:8] for r in rows]), np.array([r[8] for r in rows])
    scored = {r.model: r for r in score_models(df, models).collect()}
    assert set(scored) == set(models)
    for name, (n, w, b) in models.items():
        # Summed in the order of the features, so that equal rows have equal margins.
        m = b + sum(w[j] * x[:, j] for j in range(6))
        m = np.round(m, 12)
        diff = m[y == 1][:, None] - m[y == 0][None, :]
        got = scored[name]
        assert got.auc == pytest.approx(np.mean((diff > 0) + 0.5 * (diff == 0)), abs=1e-3)
        assert (got.train_rows, got.test_rows) == (n, len(rows))
        assert got.true_positives == ((m > 0) & (y == 1)).sum()
        assert got.false_positives == ((m > 0) & (y == 0)).sum()
        assert got.accuracy == pytest.approx(np.mean((m > 0) == (y == 1)))
    assert scored["constant"].auc == 0.5


def test_without_two_labels_nothing_is_compared(spark, rows):
    df = spark.createDataFrame([r[:8] + (0,) for r in rows[:20]], SCHEMA)
    assert compared_models(df) == {} and score_models(df, {}).count() == 0


def test_weeks_share_one_topic_and_history(spark, rows, tmp_path):
    topic, history = str(tmp_path / "topic"), str(tmp_path / "history")
    got = sorted(weekly_federation(spark.createDataFrame(rows, SCHEMA), topic, history).collect())
    # Week 1: agencies 1 and 2; weeks 2 and 3: all three.
    assert [(r.round, r.weeks, r.participating_nodes) for r in got] == [
        (1, [1, 1], ["Agency_1", "Agency_2"]),
        (2, [2, 2], ["Agency_1", "Agency_2"]),
        (3, [2, 3], ["Agency_3", "Agency_1"]),
        (4, [3, 3], ["Agency_2", "Agency_3"]),
    ]
    assert got[0].total_samples == sum(r[1] <= 168 and r[0] != "Agency_3" for r in rows)
    merge_week(spark, topic, history)  # a restarted server finds nothing new
    assert spark.read.parquet(history).count() == 4

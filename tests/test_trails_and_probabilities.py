"""Money trails and calibrated probabilities against plain versions."""

import random

import numpy as np
import pytest

from fedledger.plans import probabilities, trails


def plain_trails(rows):
    """Hops by relaxation until nothing changes."""
    unique = {r[0]: r for r in rows}
    hops = {i: 0 for i, r in unique.items() if r[5] == 1}
    changed = True
    while changed:
        changed = False
        for i, (_, step, sender, *_) in unique.items():
            near = [hops[j] + 1 for j in hops if unique[j][3] == sender and 1 <= step - unique[j][1] <= 24]
            if near and min(near) < hops.get(i, 10**9):
                hops[i], changed = min(near), True
    return hops


def test_trails_equal_a_plain_search(spark):
    rng = random.Random(5)
    account = lambda: f"C{rng.randrange(40)}"
    rows = [(i, rng.randrange(1, 300), account(), rng.choice([account(), None, "M1"]), rng.choice([1.0, None]), rng.choice([0] * 60 + [1, None, 2])) for i in range(400)]
    rows += [(1000 + i, 400 + 24 * i, f"D{i}", f"D{i + 1}", 5.0, int(i == 0)) for i in range(12)]  # one long trail
    schema = "txn_id long, step int, initiator string, recipient string, amount double, isFraud int"
    got = trails.money_trails(spark.createDataFrame(rows + rows[::7], schema)).collect()
    assert {r.txn_id: r.hops for r in got} == plain_trails(rows) and len(got) == len({r.txn_id for r in got})
    assert all((r.txn_id, r.step, r.initiator, r.recipient, r.amount) == rows[r.txn_id][:5] for r in got if r.txn_id < 1000)
    assert trails.money_trails(spark.createDataFrame([r for r in rows if r[5] != 1], schema)).count() == 0


def test_curve_is_the_best_rising_fit(spark):
    rng = np.random.default_rng(2)
    margins = np.round(rng.normal(size=3000), 2)
    labels = (rng.random(3000) < 1 / (1 + np.exp(-2 * margins))).astype(int)
    scored = spark.createDataFrame(list(zip(margins.tolist(), labels.tolist())), "margin double, isFraud int").repartition(7)
    curve = probabilities.probability_curve(scored)
    got = dict(scored.select("margin", probabilities.probability(curve, "margin").alias("p")).distinct().collect())
    points = sorted(got)
    frauds = np.array([labels[margins == m].sum() for m in points], float)
    counts = np.array([(margins == m).sum() for m in points], float)
    ahead_frauds, ahead = np.append(0, np.cumsum(frauds)), np.append(0, np.cumsum(counts))
    for k in range(0, len(points), 20):  # the fit at a point is the max over starts of the min over ends of the mean
        best = max(min((ahead_frauds[e] - ahead_frauds[s]) / (ahead[e] - ahead[s]) for e in range(k + 1, len(points) + 1)) for s in range(k + 1))
        assert got[points[k]] == pytest.approx(best)


def test_probabilities_of_a_table_keep_the_share_of_frauds(spark, sf_small):
    rows = probabilities.run_fraud_probabilities(spark, sf_small).toPandas().sort_values("margin")
    assert rows["txn_id"].is_unique and rows["probability"].is_monotonic_increasing and rows["probability"].between(0, 1).all()

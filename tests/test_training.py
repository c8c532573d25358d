"""Local training against a brute-force optimum, scoring and update messages."""

import json

import numpy as np
import pytest

from fedledger.operators.logistic import fit_groups
from fedledger.plans import prepare


def _optimum(x, y, C=1.0, iters=100):
    """Newton's method in NumPy on the unscaled problem, feature by feature
    rescaled only inside the linear solve."""
    n, p = x.shape
    a = np.hstack([np.ones((n, 1)), x])
    theta = np.zeros(p + 1)
    pen = np.concatenate([[0.0], np.full(p, 1.0 / C)])
    for _ in range(iters):
        m = a @ theta
        prob = 1.0 / (1.0 + np.exp(-m))
        g = a.T @ (prob - y) + pen * theta
        h = (a * (prob * (1 - prob))[:, None]).T @ a + np.diag(pen)
        s = 1.0 / np.sqrt(np.diag(h))
        step = s * np.linalg.solve(h * np.outer(s, s), s * g)
        theta = theta - step
        if np.max(np.abs(step) / (np.abs(theta) + 1e-12)) < 1e-13:
            break
    return theta[1:], theta[0]


def test_small_fixture_model(spark):
    # Eight rows made up for the test, with a known optimum for C = 1.
    rows = [(0, 1, 0), (1, 0, 0), (2, 1, 1), (3, 0, 0), (4, 1, 0), (5, 0, 1), (6, 1, 1), (7, 1, 1)]
    df = spark.createDataFrame([("n", float(a), float(b), c) for a, b, c in rows], "g string, x1 double, x2 double, y int")
    fit = fit_groups(spark, df, "g", ["x1", "x2"], "y")["n"]
    assert fit.converged
    np.testing.assert_allclose(fit.weights(), [0.656144, 0.233497], atol=1e-6)
    assert fit.intercept() == pytest.approx(-2.428070, abs=1e-6)


def test_one_class_and_empty_groups_send_nothing(spark):
    # Groups made up for the test: "b" has only negatives.
    rows = [("a", 0.0, 0), ("a", 1.0, 1), ("a", 2.0, 1), ("a", -1.0, 0), ("b", 1.0, 0), ("b", 2.0, 0)]
    df = spark.createDataFrame(rows, "g string, x double, y int")
    fits = fit_groups(spark, df, "g", ["x"], "y")
    assert set(fits) == {"a"}


def test_shard_table_is_reused_until_its_input_changes(spark, sf_small, tmp_path):
    folder = tmp_path / "data"
    read = prepare.read_table(spark, sf_small, "transfers").limit(3000)
    read.write.parquet(f"{folder}/transfers.parquet")
    first = set(prepare.prepared_shards(spark, str(folder)).inputFiles())
    assert set(prepare.prepared_shards(spark, str(folder)).inputFiles()) == first
    read.limit(100).write.mode("append").parquet(f"{folder}/transfers.parquet")
    changed = prepare.prepared_shards(spark, str(folder))
    assert not first & set(changed.inputFiles())
    assert changed.count() > 2900

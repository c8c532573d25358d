"""Private local models: noise, privacy of one row, and use at a large budget."""

import json

import numpy as np

from fedledger.plans import private
from fedledger.plans.prepare import prepared_shards
from fedledger.schema import FEATURES


def test_noise_meets_the_budget():
    for epsilon, delta, releases in ((0.5, 1e-6, 1), (1.0, 1e-7, 6), (8.0, 1e-5, 20)):
        sigma = private.noise_of_release(epsilon, delta, releases)
        spent = releases / (2 * sigma**2)
        assert np.isclose(spent + 2 * np.sqrt(spent * np.log(1 / delta)), epsilon)


def test_one_row_moves_the_sums_by_the_assumed_length():
    rng = np.random.default_rng(2)
    p = len(FEATURES) + 1
    for _ in range(500):
        parts = []
        for _ in range(2):
            x, chance, label = rng.choice([-1, 1], p) / np.sqrt(p), rng.uniform(), rng.integers(0, 2)
            parts.append(np.append((chance - label) * x, 4 * np.triu(chance * (1 - chance) * np.outer(x, x)).ravel()))
        assert np.linalg.norm(parts[0] - parts[1]) <= np.sqrt(8)


def test_updates_are_messages_and_learn_with_a_large_budget(spark, sf_small):
    shards = prepared_shards(spark, sf_small)
    loose = private.private_models(shards, epsilon=1e6, seed=1).collect()
    assert len(loose) == 3 and all(r.accuracy > 0.9 for r in loose)
    tight = [private.private_models(shards, epsilon=0.5, seed=s).collect() for s in (1, 1, 2)]
    assert tight[0] == tight[1] != tight[2]
    for r in tight[0]:
        message = json.loads(bytes(r.value))
        assert message["node_id"] == r.node_id and len(np.ravel(message["weights"])) == len(FEATURES) and 0 <= r.accuracy <= 1


def test_single_label_and_empty_shards(spark, sf_small):
    shards = prepared_shards(spark, sf_small)
    assert private.private_models(shards.where("isFraud = 0")).count() == 3
    assert private.private_models(shards.limit(0)).count() == 0

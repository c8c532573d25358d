"""Whitened components against a dense eigenvalue decomposition."""

import numpy as np

from fedledger.llm import whitening


def reference(points):
    x = np.floor(1024 * np.array(points, float)).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    sums = [int(s) for s in x.sum(axis=0)]
    deviation = [sum((len(x) * v - s) ** 2 for v, s in zip(row, sums)) for row in x.tolist()]
    return values[::-1], centred @ vectors[:, ::-1], deviation


def check(spark, points, extra=(), components=8):
    rows = [(i, [float(c) for c in p], i) for i, p in enumerate(points)] + list(extra)
    vectors = whitening.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int").repartition(3))
    fit = whitening.fit_whitening(vectors, components)
    got = whitening.whitened(vectors, fit).collect()
    values, scores, deviation = reference(points)
    k = len(fit.eigenvalues)
    assert len(got) == k * len(points)
    table = np.zeros((len(points), k))
    for r in got:
        table[r.vec_id, r.component - 1] = r.whitened
        assert r.n == len(points) and r.deviation == (deviation[r.vec_id] if deviation[r.vec_id] < 1 << 63 else None)
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-10 and r.identity_error < 1e-9
    expected = scores[:, :k] / np.sqrt(values[:k])
    signs = np.sign((table * expected).sum(axis=0))
    assert np.allclose(table * signs, expected, atol=1e-7)
    return k


def test_components_match_a_dense_decomposition(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(700, 48)) * np.linspace(2, 0.5, 48) @ np.linalg.qr(rng.normal(size=(48, 48)))[0]
    odd = [(900, None, 0), (901, [float("nan")] * 48, 0), (902, [None] * 48, 0), (903, [float("inf")] * 48, 0), (904, [1.0], 0), (905, [], 0)]
    assert check(spark, points, odd) == 8


def test_few_dimensions_ties_and_flat_directions(spark):
    rng = np.random.default_rng(1)
    assert check(spark, rng.normal(size=(40, 3))) == 3
    flat = np.zeros((50, 40))
    flat[:, :2] = rng.normal(size=(50, 2))
    assert check(spark, flat) == 2
    assert check(spark, rng.normal(size=(30, 2)) * 1e6) == 2  # deviations beyond 64 bits are null


def test_tables_without_components(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        vectors = whitening.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
        assert whitening.whitened(vectors, whitening.fit_whitening(vectors)).count() == 0


def test_every_embedding_of_a_table(spark, sf_small):
    rows = whitening.run_whiten_embeddings(spark, sf_small).toPandas()
    table = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.cov(table.T, bias=True) - np.eye(8)).max() < 1e-9
    assert rows["identity_error"].max() < 1e-9

"""Whitened principal components of embeddings.

The leading eigenvectors of the covariance come from subspace iteration.  Every
multiplication by the covariance is one pass over the centred vectors that
returns a small matrix.  Between two checks, a Chebyshev polynomial of the
covariance damps the part of the spectrum below the subspace; orthogonalisation
and a Rayleigh-Ritz step then give the components, until their residuals certify
them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedledger.session import read_table, ship_library

#: Vectors are turned to integers in these steps, shifted by ``OFFSET``.
STEPS = 1024
OFFSET = 100_000
#: Larger entries count as this many steps, so that sums stay exact.
LARGEST = 1 << 40
#: Vectors in the subspace for each wanted component.
WIDTH = 4
DEGREE = 8
#: Largest residual of a certified component, beside the largest eigenvalue.
TOLERANCE = 1e-12
MAX_CHECKS = 60


@dataclass
class Whitening:
    """What turns a vector to whitened components, and how well it fits."""

    n: int
    sums: list[int]  # of the integer vectors
    directions: np.ndarray  # a unit column for each component
    eigenvalues: np.ndarray
    explained: np.ndarray  # share of the variance
    identity_error: float  # largest deviation of the whitened covariance from the identity


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that take part: without null or
    non-finite entries, and as long as most of these are (the shorter on a tie)."""
    finite = ~F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & finite)
    usual = usable.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    return usable.where(F.size("embedding") == (usual["d"] if usual else 0))


def integer_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, one a row, in integer steps."""
    values = batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    steps = np.clip(np.floor(STEPS * np.clip(values, -LARGEST, LARGEST)), -LARGEST, LARGEST).astype(np.int64)
    return steps.reshape(len(batch), -1) + OFFSET


def exact_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors, and their sum in each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: list[int] = []
        for batch in batches:
            if len(batch):
                own = [len(batch), *integer_vectors(batch).sum(axis=0).tolist()]
                sums = [a + b for a, b in zip(sums, own)] if sums else own
        places, values = pa.array(range(len(sums)), pa.int32()), pa.array([Decimal(s) for s in sums], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([places, values], ["place", "value"])

    added = vectors.mapInArrow(add, "place int, value decimal(38,0)").groupBy("place").agg(F.sum("value").alias("value"))
    n, *sums = [int(r["value"]) for r in sorted(added.collect(), key=lambda r: r["place"])] or [0]
    return n, sums


def times_covariance(vectors: DataFrame, mean: np.ndarray, n: int, block: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance times the columns of ``block``, and the covariance's trace, in one pass."""
    shared = vectors.sparkSession.sparkContext.broadcast((mean, block))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, block = shared.value
        product, trace = np.zeros(block.shape), 0.0
        for batch in batches:
            if len(batch):
                centred = integer_vectors(batch) - mean
                product += centred.T @ (centred @ block)
                trace += float((centred * centred).sum())
        values = np.append(product.ravel(), trace)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], ["place", "value"])

    rows = vectors.mapInArrow(multiply, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    shared.destroy()
    values = np.zeros(block.size + 1)
    values[rows["place"].to_numpy()] = rows["value"].to_numpy()
    return values[:-1].reshape(block.shape) / n, values[-1] / n


def damp(times, block: np.ndarray, product: np.ndarray, upto: float) -> np.ndarray:
    """A Chebyshev polynomial of a matrix times ``block``, small on eigenvalues from 0 to ``upto``.

    ``product`` is the matrix times ``block``.  Columns are scaled as they grow.
    """
    half = upto / 2
    before, now = block, (product - half * block) / half
    for _ in range(DEGREE - 1):
        scale = np.linalg.norm(now, axis=0)
        before, now = before / scale, now / scale
        before, now = now, 2 * (times(now) - half * now) / half - before
    return now


def fit_whitening(vectors: DataFrame, components: int = 8, seed: int = 0) -> Whitening:
    """Fit the leading components of the ``usable_vectors``.

    Directions without variance (below 1e-12 of the whole) have no component, so
    that there may be fewer than asked for; without vectors there is none.
    """
    ship_library(vectors.sparkSession)
    n, sums = exact_sums(vectors)
    d = len(sums)
    if not d:
        return Whitening(n, sums, np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    mean = np.array([s / n for s in sums])
    times = lambda block: times_covariance(vectors, mean, n, block)[0]
    width = min(d, WIDTH * components)
    block = np.eye(d) if width == d else np.linalg.qr(np.random.default_rng(seed).normal(size=(d, width)))[0]
    for _ in range(MAX_CHECKS):
        product, trace = times_covariance(vectors, mean, n, block)
        inner = block.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residuals = np.linalg.norm(product - block * values, axis=0)[:components]
        if (residuals <= TOLERANCE * max(values[0], 0)).all():
            break
        lowest = max(values[-1], TOLERANCE * values[0])
        block = np.linalg.qr(damp(times, block, product, lowest))[0]
    else:
        raise RuntimeError(f"components are not certified after {MAX_CHECKS} checks; residuals {residuals}")
    kept = int((values[:components] > TOLERANCE * trace).sum())
    values, block = values[:kept], block[:, :kept]
    whitener = block / np.sqrt(values)
    error = np.abs(whitener.T @ times(whitener) - np.eye(kept)).max() if kept else 0.0
    return Whitening(n, sums, block, values, values / trace if trace else values, float(error))


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact sums over (n * x - S)²; null beyond 64 bits."""
    reach = max(n * int(np.abs(x).max(initial=0)), *map(abs, sums), 1)
    if 4 * reach * reach * len(sums) < 1 << 63:
        return ((n * x - np.array(sums)) ** 2).sum(axis=1).tolist()
    if 2 * reach < 1 << 63:
        apart = n * x - np.array(sums)
        if int(np.abs(apart).max(initial=0)) ** 2 * len(sums) < 1 << 63:
            return (apart**2).sum(axis=1).tolist()
    exact = [sum((n * v - s) ** 2 for v, s in zip(row, sums)) for row in x.tolist()]
    return [v if v < 1 << 63 else None for v in exact]


def whitened(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """Every vector's components, one a row, with its ``deviation`` and the quality of the fit."""
    ship_library(vectors.sparkSession)
    shared = vectors.sparkSession.sparkContext.broadcast(fit)  # two numbers a dimension and component
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shared.value
        k = len(fit.eigenvalues)
        mean = np.array([s / fit.n for s in fit.sums])
        for batch in batches:
            if len(batch) and k:
                x = integer_vectors(batch)
                scores = (x - mean) @ fit.directions / np.sqrt(fit.eigenvalues)
                rows = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays([
                    batch["vec_id"].take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(rows), fit.n)), pa.array(deviations(x, fit.n, fit.sums), pa.int64()).take(pa.array(rows)),
                    pa.array(scores.ravel()), pa.array(np.tile(fit.explained, len(x))), pa.array(np.full(len(rows), fit.identity_error)),
                ], names)

    key = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(project, f"vec_id {key}, component int, n long, deviation long, whitened double, explained double, identity_error double")


def run_whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight leading whitened components of every embedding."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    return whitened(vectors, fit_whitening(vectors))

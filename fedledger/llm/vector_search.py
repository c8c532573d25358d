"""Nearest neighbours through learned partitions of the vector space.

A bounded sample is joined into a neighbour graph, and the graph is cut into
equally large parts with few edges between them.  A small classifier learns to
name a vector's part, and with it every vector is put into a part and every
query is sent to its few most probable ones, where distances are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fedledger.session import materialize, read_table, ship_library

#: Vectors that the parts are learned from, at most.
SAMPLE_ROWS = 8_000
PARTS = 16
#: Parts that a query is sent to, at least.
PROBES = 12
#: Vectors and queries that meet in one task, about.
BLOCK_ROWS = 20_000
GRAPH_NEIGHBOURS = 10


def neighbour_graph(points: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other points of each point."""
    squares = (points**2).sum(axis=1)
    out = []
    for first in range(0, len(points), 1024):
        distance = squares - 2 * points[first : first + 1024] @ points.T
        distance[np.arange(len(distance)), np.arange(first, first + len(distance))] = np.inf
        out.append(np.argpartition(distance, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(points: np.ndarray, graph: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Cut the graph into equally large parts with few edges between them.

    Starts from halves along the widest direction of each piece; then points
    move to the part that most of their neighbours are in while there is room.
    """
    part = np.zeros(len(points), dtype=np.int64)
    count = 1
    while count < parts:
        for p in range(count):
            own = np.flatnonzero(part == p)
            centred = points[own] - points[own].mean(axis=0)
            _, axes = np.linalg.eigh(centred.T @ centred)
            part[own[np.argsort(centred @ axes[:, -1], kind="stable")[len(own) // 2 :]]] = p + count
        count *= 2
    room = int(np.ceil(len(points) / count * 1.1)) + 1
    sizes = np.bincount(part, minlength=count)
    for _ in range(10):
        moved = 0
        for i in rng.permutation(len(points)):
            around = np.bincount(part[graph[i]], minlength=count)
            best = int(np.argmax(np.where(sizes < room, around, -1)))
            if around[best] > around[part[i]]:
                sizes[part[i]] -= 1
                sizes[best] += 1
                part[i] = best
                moved += 1
        if not moved:
            break
    return part


class PartClassifier:
    """A network with one hidden layer that names the part of a vector."""

    def __init__(self, points: np.ndarray, targets: np.ndarray, rng: np.random.Generator, hidden: int = 128, epochs: int = 30):
        self.mean, self.scale = points.mean(axis=0), points.std() or 1.0
        x = (points - self.mean) / self.scale
        sizes = (x.shape[1], hidden, targets.shape[1])
        self.weights = [rng.normal(0, (2 / a) ** 0.5, (a, b)) for a, b in zip(sizes, sizes[1:])]
        self.biases = [np.zeros(b) for b in sizes[1:]]
        params = self.weights + self.biases
        first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), 128):
                rows = order[at : at + 128]
                inner = np.maximum(x[rows] @ self.weights[0] + self.biases[0], 0)
                error = (_softmax(inner @ self.weights[1] + self.biases[1]) - targets[rows]) / len(rows)
                back = (error @ self.weights[1].T) * (inner > 0)
                step += 1
                for p, g, m, v in zip(params, (x[rows].T @ back, inner.T @ error, back.sum(axis=0), error.sum(axis=0)), first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        x = (points - self.mean) / self.scale
        return _softmax(np.maximum(x @ self.weights[0] + self.biases[0], 0) @ self.weights[1] + self.biases[1])


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def learn_parts(sample: np.ndarray, parts: int = PARTS, seed: int = 0) -> PartClassifier:
    """Learn parts from a sample of vectors.

    A point's target is the mix of parts that it and its neighbours are in, so
    the classifier is unsure near the borders, and queries there go further.
    """
    rng = np.random.default_rng(seed)
    graph = neighbour_graph(sample, min(GRAPH_NEIGHBOURS, len(sample) - 1)) if len(sample) > 1 else np.zeros((len(sample), 0), dtype=np.int64)
    part = balanced_parts(sample, graph, parts, rng) if len(sample) >= 4 * parts else np.zeros(len(sample), dtype=np.int64)
    around = np.concatenate([part[:, None], part[graph]], axis=1)
    targets = np.stack([(around == p).mean(axis=1) for p in range(part.max(initial=0) + 1)], axis=1)
    return PartClassifier(sample, targets, rng)


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1).astype(np.float64)


def nearest_in_block(queries: np.ndarray, points: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and distances of its ``k`` nearest points, ties to smaller ids."""
    squares = (points**2).sum(axis=1)
    for query, me in zip(queries, own):
        rough = squares - 2 * (points @ query) + query @ query
        rough[ids == me] = np.inf
        near = np.flatnonzero(np.isfinite(rough))
        if len(near) > k:
            limit = np.partition(rough, k - 1)[k - 1]
            near = np.flatnonzero(rough <= limit + 1e-9 * (squares.max() + query @ query))
        distance = np.sqrt(((points[near] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], distance))[:k]
        yield ids[near[best]], distance[best]


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, parts: int = PARTS, probes: int = PROBES, seed: int = 0) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``.

    Both hold ``vec_id`` and ``embedding``.  A query's own ``vec_id`` is no
    candidate.  Vectors that are null, zero, of another length than most of the
    sample, or hold a null or non-finite component take no part.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean
    distance; equal distances go to the smaller id.  Repeated rows of an id
    count once.  Other columns are left out.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    usable = lambda df: df.where("vec_id is not null and embedding is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    )
    points = usable(vectors)
    drawn = points.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()  # bounded
    if not drawn:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = [len(r["embedding"]) for r in drawn]
    length = max(sorted(set(lengths)), key=lengths.count)
    model = learn_parts(np.array([r["embedding"] for r in drawn if len(r["embedding"]) == length]), parts, seed)
    shared = spark.sparkContext.broadcast(model)  # its size depends on the parameters alone

    @F.arrow_udf("array<int>")
    def ranked_parts(embeddings: pa.Array) -> pa.Array:
        order = np.argsort(-shared.value.probabilities(_matrix(embeddings)), axis=1, kind="stable").astype(np.int32)
        return pa.ListArray.from_arrays(np.arange(0, order.size + 1, order.shape[1], dtype=np.int32), pa.array(order.ravel()))

    fits = F.size("embedding") == length
    placed = materialize(points.where(fits).dropDuplicates(["vec_id"]).withColumn("part", F.get(ranked_parts("embedding"), F.lit(0))))
    sizes = {r["part"]: r["count"] for r in placed.groupBy("part").count().collect()}  # one row for each part
    blocks = F.create_map(*[F.lit(x) for p, n in sizes.items() for x in (p, -(-n // BLOCK_ROWS))])
    enough = F.create_map(*[F.lit(x) for p, n in sizes.items() for x in (p, n)])
    # Enough parts to hold k candidates beside the query, and ``probes`` at least.
    held = lambda parts: F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n + F.coalesce(enough[p], F.lit(0)))
    asked = usable(queries).where(fits).dropDuplicates(["vec_id"]).withColumn("order", ranked_parts("embedding"))
    asked = asked.withColumn("order", F.filter("order", lambda p, i: (i < probes) | (held(F.slice("order", 1, i)) <= k)))
    routed = (
        asked.select("vec_id", "embedding", F.explode("order").alias("part")).where(blocks[F.col("part")].isNotNull())
        .select("vec_id", "embedding", "part", F.explode(F.sequence(F.lit(0), blocks[F.col("part")] - 1)).alias("block"))
    )
    stored = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks[F.col("part")]).cast("int"))

    def meet(asked: pa.Table, stored: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if asked.num_rows and stored.num_rows:
            own = asked["vec_id"].to_numpy()
            found = nearest_in_block(_matrix(asked["embedding"].combine_chunks()), _matrix(stored["embedding"].combine_chunks()), stored["vec_id"].to_numpy(), own, k)
            out += [(np.full(len(ids), me), ids, distance) for me, (ids, distance) in zip(own, found)]
        return pa.table([np.concatenate(c) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    found = routed.groupBy("part", "block").cogroup(stored.groupBy("part", "block")).applyInArrow(meet, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(vectors, vectors.where("vec_id % 100 = 0"))

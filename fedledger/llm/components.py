"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedledger.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges(a, b)`` to the least node of its component.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the least node around it, then its smaller ones.  Each step
    is one grouped aggregation, and the number of steps grows with the
    logarithm of the longest path.  Returns ``node`` and ``root``.  Rows with a
    null end and links of a node to itself are ignored.
    """
    links = materialize(edges.select("a", "b").where("a <> b").distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        links = _link_to_least(both, "b > a")
        links = materialize(_link_to_least(_downward(links), "true"))
        new = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select("b", "b")).distinct()


def _downward(links: DataFrame) -> DataFrame:
    """Each link from its larger to its smaller node."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _link_to_least(links: DataFrame, which: str) -> DataFrame:
    """Link the chosen neighbours of each node, and the node, to the least of them all."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = links.where(which).join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    own = least.select("a", F.col("root").alias("b"))
    return moved.union(own).where("a <> b").distinct()

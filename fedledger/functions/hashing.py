"""Seeded content hashes for reproducible shuffles and splits."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_row_hash(seed: int, *cols) -> Column:
    """64-bit hash of the seed and the row content.

    It depends only on the values, never on input order or partitioning, so a
    permutation ordered by it is the same for every run with the same seed.
    """
    return F.xxhash64(F.lit(int(seed)).cast("long"), *cols)

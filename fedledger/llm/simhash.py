"""Near-duplicate documents by SimHash fingerprints.

Fingerprints a few bits apart are found through a coarser embedding: the number
of set bits in each two-bit segment.  The Manhattan distance of two such
vectors never exceeds the bit distance of the fingerprints, so close
fingerprints are close there too.  A grid over groups of coordinates finds the
close vectors by equality, and the bit distance is then checked exactly.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedledger.llm.components import connected_components
from fedledger.llm.word_cache import text_chunks
from fedledger.session import materialize, read_table, ship_library

#: Coordinates form this many groups more than the largest bit distance.
EQUAL_GROUPS = 3
_HASHES_AT_ONCE = 1 << 17


def simhash(text: str, shingle_words: int, seed: int) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words than a shingle is one shingle; without words the result is 0.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: n - 1].tolist()]
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, n, _HASHES_AT_ONCE):
        spans = zip(starts[first : first + _HASHES_AT_ONCE], stops[first : first + _HASHES_AT_ONCE])
        hashes = np.array([digest(line[a:b], seed) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(spark: SparkSession, text: Column | str, shingle_words: int = 3, seed: int = 42) -> Column:
    """SimHash of a text column; a null text counts as empty."""
    ship_library(spark)

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle_words, seed) for part in text_chunks(texts) for t in part], pa.int64())

    return of(text)


def close_pairs(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a < b`` of the distinct ``fingerprint`` values at most ``max_bits`` apart.

    The 32 coordinates form ``max_bits + 3`` groups.  Vectors within that
    distance agree on three groups at least, so each choice of three groups
    gives a cell of the grid, and only vectors in the same cell are compared.
    """
    groups = max_bits + EQUAL_GROUPS
    x = F.col("fingerprint")
    low = 0x5555555555555555
    upper = F.shiftrightunsigned(x, 1)
    one, two = x.bitwiseXOR(upper).bitwiseAND(low), x.bitwiseAND(upper).bitwiseAND(low)
    counts = F.shiftleft(two, 1).bitwiseOR(one)  # two bits hold each coordinate
    cells = []
    for number, chosen in enumerate(combinations(range(groups), EQUAL_GROUPS)):
        mask = sum(3 << 2 * i for i in range(32) if i % groups in chosen)
        mask -= (mask >> 63) << 64
        cells.append(F.xxhash64(F.lit(number), F.col("counts").bitwiseAND(mask)))
    gridded = (
        fingerprints.select("fingerprint").distinct()
        .withColumn("counts", counts)
        .select("fingerprint", F.explode(F.array(*cells)).alias("cell"))
    )
    a = gridded.select("cell", F.col("fingerprint").alias("a"))
    b = gridded.select("cell", F.col("fingerprint").alias("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return a.join(b, "cell").where(near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, max_bits: int = 2, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """Group the rows of ``docs(doc_id, text)`` by linked fingerprints.

    Returns ``doc_id``, ``fingerprint`` (a signed integer) and
    ``component_id``, the least ``doc_id`` that a chain of fingerprints at most
    ``max_bits`` apart reaches.  Null and empty texts have fingerprint 0 and
    link like any other.  Repeated rows stay; rows without a ``doc_id`` take
    part, and a group of only such rows has a null ``component_id``.  Other
    columns are left out.
    """
    spark = docs.sparkSession
    marked = materialize(docs.select("doc_id", fingerprint(spark, "text", shingle_words, seed).alias("fingerprint")))
    least = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    roots = connected_components(close_pairs(least, max_bits))
    linked = least.join(roots, least["fingerprint"] == roots["node"], "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    named = linked.join(components, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def run_simhash_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

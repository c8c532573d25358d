"""Draw documents that resemble a target, by importance resampling.

Documents and target texts are bags of hashed words and word pairs.  A document
weighs more the likelier its features are in the target than in the corpus, and
noise of a fixed seed turns the weights into a draw without replacement.

The distinct words of a run of texts form an Aho-Corasick dictionary, each word
between two delimiters and with its CRC and length as payload.  One scan gives
the payloads of all words in order.  The CRC of a word pair follows from those of
its words, so that no pair is ever put together as text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import floor, log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fedledger.llm.word_cache import text_chunks
from fedledger.session import materialize, read_table, ship_library

BUCKETS = 10_000
#: Longer words stand in the dictionary under a short number.
LONG_WORD = 64

# Bytes that end a word become spaces, and A-Z become a-z.
_PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def _zero_byte_tables() -> list[np.ndarray]:
    """For 2^k zero bytes, what they make of each byte of a CRC that stands before them."""
    start = np.array([[zlib.crc32(b"\0", v << 8 * at) ^ zlib.crc32(b"\0", 0) for v in range(256)] for at in range(4)], np.uint32)
    tables = [start]
    for _ in range(31):
        tables.append(_moved(tables[-1], tables[-1]))
    return tables


def _moved(crcs: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


_ZERO_BYTES = _zero_byte_tables()


def joined_crcs(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of joined strings, from those of both parts and the ``lengths`` of the second."""
    moved, left, bit = first.copy(), lengths.astype(np.int64), 0
    while left.any():
        odd = np.flatnonzero(left & 1)
        moved[odd] = _moved(moved[odd], _ZERO_BYTES[bit])
        left, bit = left >> 1, bit + 1
    return moved ^ second


def word_features(texts: list[str], buckets: int) -> Iterator[np.ndarray]:
    """For each text, the buckets of its words, then of its pairs of neighbouring words."""
    lines = [t.encode("utf-8").translate(_PLAIN).split() for t in texts]
    words = list(set().union(*lines))
    names = [w if len(w) <= LONG_WORD else b"\x01%d" % i for i, w in enumerate(words)]
    short = {w: name for w, name in zip(words, names) if w is not name}
    dictionary = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, name in enumerate(names):
        dictionary.add_word(f" {name.decode('latin-1')} ", i)
    if words:
        dictionary.make_automaton()
    crcs = np.array([zlib.crc32(w) for w in words], np.uint32)
    spaced = np.array([zlib.crc32(b" ", zlib.crc32(w)) for w in words], np.uint32)
    lengths = np.array([len(w) for w in words], np.int64)
    for line in lines:
        if not line:
            yield np.zeros(0, np.uint32)
            continue
        if short:
            line = [short.get(w, w) for w in line]
        scan = dictionary.iter(f" {b' '.join(line).decode('latin-1')} ")
        found = np.fromiter((word for _, word in scan), np.int64, len(line))
        pairs = joined_crcs(spaced[found[:-1]], crcs[found[1:]], lengths[found[1:]])
        yield np.concatenate([crcs[found], pairs]) % np.uint32(buckets)


def hashed_features(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words`` and the packed ``buckets`` of all features of each row.

    A null text has no features.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("n_words long, buckets binary")
    def features(texts: pa.Array) -> pa.Array:
        found = [f for part in text_chunks(texts) for f in word_features(part, buckets)]
        n_words = pa.array([(len(f) + 1) // 2 for f in found], pa.int64())
        return pa.StructArray.from_arrays([n_words, pa.array([_pack(f, buckets) for f in found], pa.binary())], ["n_words", "buckets"])

    return docs.select("doc_id", features("text").alias("f")).select("doc_id", "f.n_words", "f.buckets")


def _pack(found: np.ndarray, buckets: int) -> bytes:
    return found.astype("<u2" if buckets <= 1 << 16 else "<u4").tobytes()


def _unpack(packed: pa.Scalar, buckets: int) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), "<u2" if buckets <= 1 << 16 else "<u4")


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows each bucket holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch["buckets"]:
                np.add.at(held, _unpack(packed, buckets), 1)
        full = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(held[full])], ["bucket", "n"])

    counts = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(buckets, np.int64)
    held[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return held


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, floored."""
    every, wanted = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([floor(1000 * log((t + 1) * every / ((s + 1) * wanted))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, seed: int = 7, percent: int = 25, min_words: int = 20) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those like ``target`` first.

    Both tables have a ``text``.  Returns for every row of ``docs`` its ``doc_id``,
    ``n_features``, ``weight`` (mean gain of its features), ``score`` and ``rank``
    among the drawn, null for the others.  Texts that are null or without words
    have weight 0.  Repeated rows are drawn one by one; a null ``doc_id`` counts as
    empty text in the noise and comes first on ties.  An empty ``target`` favours
    rare features.  Other columns are left out.
    """
    own = materialize(hashed_features(docs))
    gains = bucket_gains(bucket_counts(own), bucket_counts(hashed_features(target.select(F.lit(0).alias("doc_id"), "text"))))
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number for each bucket

    @F.arrow_udf("long")
    def weight(packed: pa.Array) -> pa.Array:
        found = (_unpack(p, len(shared.value)) for p in packed)
        return pa.array([int(shared.value[f].sum()) // len(f) if len(f) else 0 for f in found], pa.int64())

    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))
    n_features = F.when(F.col("n_words") > 0, 2 * F.col("n_words") - 1).otherwise(0).cast("long")
    scored = materialize(
        own.select("doc_id", n_features.alias("n_features"), weight("buckets").alias("weight"), (F.col("n_words") >= min_words).alias("long_enough"))
        .withColumn("score", F.col("weight") + noise)
    )
    # Scores are thousandths of logarithms, so there are some ten thousand values at any input size.
    sizes = scored.where("long_enough").groupBy("score").count().orderBy(F.desc("score")).collect()
    wanted, before, starts = percent * sum(r["count"] for r in sizes) // 100, 0, []
    for r in sizes:
        if before < wanted:
            starts.append((r["score"], True, before))
        before += r["count"]
    starts = docs.sparkSession.createDataFrame(starts, "score long, long_enough boolean, before long")
    place = F.col("before") + F.row_number().over(Window.partitionBy("score", "long_enough").orderBy("doc_id"))
    ranked = scored.join(F.broadcast(starts), ["score", "long_enough"], "left").withColumn("place", place.cast("long"))
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= wanted, F.col("place")).alias("rank"))


def run_resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents by their likeness to the benchmark."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

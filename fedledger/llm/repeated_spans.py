"""Remove byte strings that stand more than once in a corpus.

A string of ``width`` bytes is repeated if the suffix that starts with it and
another suffix share their first ``width`` bytes.  Suffixes are not sorted: each
pass groups them by the hash of some of these bytes, and groups of one leave
after it, so that only little text is ever compared in full:

1. A seed of ``SEED_BYTES`` bytes inside the string, chosen by its content
   (the one with the least hash), stands for all neighbouring suffixes that
   share it.
2. Where it repeats in different surroundings, blocks of eight neighbouring
   suffixes are told apart by the bytes that all eight share.
3. Where these repeat between different edges, the suffixes are compared alone.

Groups that are equal over all their bytes end at once in either pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fedledger.session import materialize, read_table, ship_library

SEED_BYTES = 64
BLOCK_STARTS = 8
#: Text positions hashed at once.
_POSITIONS = 1 << 20
_AT_BITS = 24
_FACTOR = 0x9E3779B97F4A7C15
#: Random odd values for each byte, the same in all tasks.
_BYTE_VALUES = np.random.default_rng(20260301).integers(0, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _powers(factor: int, count: int) -> np.ndarray:
    out = np.full(count, factor, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class RangeHashes:
    """64-bit hashes of any ranges of some bytes, equal for equal bytes."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers(_FACTOR, len(data)), out=self._sums[1:])
        self._shift = _powers(pow(_FACTOR, -1, 1 << 64), len(data) + 1)

    def of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self._sums[end] - self._sums[first]) * self._shift[first] + (end - first).astype(np.uint64)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(29))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered * 2 <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def owned_runs(data: np.ndarray, ends: np.ndarray, width: int) -> Iterator[dict[str, np.ndarray]]:
    """Runs of neighbouring strings that share their seed.

    ``data`` holds texts one after the other and ``ends`` where each ends; no
    string crosses such an end.  Gives hashes of the ``seed`` and of all bytes
    of a run, its text, the place of the seed, and the first and last start.
    """
    low = np.uint64((1 << _AT_BITS) - 1)
    seed_bytes = min(SEED_BYTES, width)
    for begin in range(0, len(data) - width + 1, _POSITIONS):
        block = data[begin : begin + _POSITIONS + width - 1]
        hashes = RangeHashes(block)
        places = np.arange(len(block) - seed_bytes + 1)
        seeds = hashes.of(places, places + seed_bytes)
        owner = (_sliding_least((seeds & ~low) | places.astype(np.uint64), width - seed_bytes + 1) & low).astype(np.int64)
        text = np.searchsorted(ends, np.arange(begin, begin + len(owner)), side="right")
        start = np.flatnonzero(np.arange(begin, begin + len(owner)) + width <= ends[np.minimum(text, len(ends) - 1)])
        if not len(start):
            continue
        own, of = owner[start], text[start]
        new = np.flatnonzero((np.diff(own) != 0) | (np.diff(of) != 0) | (np.diff(start) != 1)) + 1
        first, last = start[np.concatenate([[0], new])], start[np.concatenate([new, [len(start)]]) - 1]
        yield {
            "seed": seeds[owner[first]].astype(np.int64), "span": hashes.of(first, last + width).astype(np.int64),
            "text": text[first], "place": owner[first] + begin, "first": first + begin, "last": last + begin,
        }


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each begins and ends."""
    raw = texts.cast(pa.binary())
    offsets = np.frombuffer(raw.buffers()[1], dtype=np.int32)[raw.offset : raw.offset + len(raw) + 1].astype(np.int64)
    data = np.frombuffer(raw.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _table(columns: dict[str, np.ndarray], like: str) -> pa.RecordBatch:
    types = dict(field.split() for field in like.split(", "))
    return pa.RecordBatch.from_arrays([pa.array(columns[n], {"long": pa.int64(), "int": pa.int32()}[t]) for n, t in types.items()], list(types))


_RUNS = "ref long, seed long, span long, place int, first int, last int"
_BLOCKS = "ref long, core long, before long, after long, base int, first int, last int"


def _runs(docs: DataFrame, width: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _flat(batch.column("text"))
            ref = batch.column("ref").to_numpy()
            for run in owned_runs(data, offsets[1:], width):
                begin = offsets[run["text"]]
                yield _table(run | {"ref": ref[run["text"]]} | {k: run[k] - begin for k in ("place", "first", "last")}, _RUNS)

    return docs.mapInArrow(find, _RUNS)


def text_blocks(text: bytes, runs: list[dict], width: int) -> dict[str, np.ndarray]:
    """Cut runs into blocks of eight starts, counted back from the seed's place.

    ``core`` is a hash of the bytes that all eight strings share; ``before`` and
    ``after`` hold the seven bytes on either side.
    """
    edge = BLOCK_STARTS - 1
    base, first, last = [], [], []
    for run in runs:
        for number in range((run["place"] - run["last"]) // BLOCK_STARTS, (run["place"] - run["first"]) // BLOCK_STARTS + 1):
            at = run["place"] - number * BLOCK_STARTS - edge
            base.append(at)
            first.append(max(at, run["first"]))
            last.append(min(at + edge, run["last"]))
    base = np.array(base, dtype=np.int64)
    padded = np.frombuffer(bytes(edge) + text + bytes(edge), dtype=np.uint8)

    def packed(at: np.ndarray) -> np.ndarray:
        return sum(padded[at + edge + i].astype(np.int64) << 8 * i for i in range(edge))

    core = RangeHashes(padded).of(base + 2 * edge, base + width + edge).astype(np.int64)
    return {"core": core, "before": packed(base), "after": packed(base + width), "base": base, "first": np.array(first), "last": np.array(last)}


def _blocks(docs: DataFrame, width: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ref, text, runs in zip(*(batch.column(c) for c in ("ref", "text", "runs"))):
                blocks = text_blocks(text.as_py().encode("utf-8"), runs.as_py(), width)
                yield _table(blocks | {"ref": np.full(len(blocks["base"]), ref.as_py())}, _BLOCKS)

    return docs.mapInArrow(cut, _BLOCKS)


def _shared(rows: DataFrame, digit: str, rest: list[str]) -> DataFrame:
    """Rows whose ``digit`` repeats.  ``covered`` tells that an equal row has the
    same ``rest`` too; ``open`` rows must meet the others in the next pass, one
    of each group of equal rows."""
    group, equal = Window.partitionBy(digit), Window.partitionBy(digit, "rest")
    marked = rows.withColumn("rest", F.xxhash64(*rest)).select(
        "*", F.min("rest").over(group).alias("lo"), F.max("rest").over(group).alias("hi"), F.count(F.lit(1)).over(equal).alias("n"),
        F.row_number().over(equal.orderBy("ref", "first")).alias("number"),
    )
    marked = marked.where("n > 1 or lo <> hi")
    return marked.withColumns({"covered": F.col("n") > 1, "open": (F.col("lo") != F.col("hi")) & (F.col("number") == 1)}).drop("rest", "lo", "hi", "n", "number")


def repeated_ranges(docs: DataFrame, width: int) -> DataFrame:
    """First and last start of repeated strings in ``docs(ref, text)``, as
    ``ref`` and ``ranges``.  Rows that repeat a ``ref`` must repeat the text."""
    runs = materialize(_shared(_runs(docs, width), "seed", ["span"]))
    open_runs = runs.where("open").groupBy("ref").agg(F.collect_set(F.struct("place", "first", "last")).alias("runs"))
    texts = docs.join(open_runs, "ref").dropDuplicates(["ref"]).select("ref", "text", "runs")
    blocks = materialize(_shared(_blocks(texts, width), "core", ["before", "after", F.col("first") - F.col("base"), F.col("last") - F.col("base")]))

    def string(at: Column) -> Column:
        kept = lambda bits, part: F.call_function(part, bits, ((at - F.col("base")) * 8).cast("int"))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), ((at - F.col("base")) * 8).cast("int")) - 1
        return F.xxhash64("core", at - F.col("base"), kept(F.col("before"), "shiftright"), F.col("after").bitwiseAND(mask))

    single = blocks.where("open").select("ref", "core", "before", "after", "base", F.explode(F.sequence("first", "last")).alias("first"))
    single = materialize(single.withColumn("string", string(F.col("first"))).select("ref", "first", "string"))
    twice = single.groupBy("string").count().where("count > 1")
    alone = single.join(twice, "string").select("ref", "first", F.col("first").alias("last"))
    found = runs.where("covered").select("ref", "first", "last").union(blocks.where("covered").select("ref", "first", "last")).union(alone)
    return found.groupBy("ref").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))


def remove_ranges(text: str, ranges: list[dict], width: int) -> tuple[bytes, int]:
    """The bytes outside the strings that start in any range, and the number of gaps."""
    data = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
    change = np.zeros(len(data) + 1, dtype=np.int64)
    for r in ranges:
        change[r["first"]] += 1
        change[r["last"] + width] -= 1
    gone = np.cumsum(change[:-1]) > 0
    return data[~gone].tobytes(), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())


def remove_repeated(docs: DataFrame, width: int = 200) -> DataFrame:
    """Cut all bytes out of texts that lie in a repeated string of ``width`` bytes.

    Returns ``doc_id``, ``text``, ``kept`` (the other bytes) and ``n_spans``
    (gaps cut) for each row of ``docs(doc_id, text)``.  A row that stands
    twice repeats itself.  A null text is empty.  Other columns are left out.
    """
    ship_library(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("ref"))
    ranges = repeated_ranges(docs.select("ref", "text"), width)

    @F.arrow_udf("kept binary, n_spans int")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        found = [remove_ranges(t.as_py(), r.as_py() or [], width) for t, r in zip(texts, ranges)]
        return pa.StructArray.from_arrays([pa.array([k for k, _ in found], pa.binary()), pa.array([n for _, n in found], pa.int32())], ["kept", "n_spans"])

    return docs.join(ranges, "ref", "left").select("doc_id", "text", cut("text", "ranges").alias("cut")).select("doc_id", "text", "cut.*")


def run_remove_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated strings of 200 bytes."""
    size = F.octet_length("text").cast("long")
    return remove_repeated(read_table(spark, data_dir, "documents")).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"), F.col("n_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

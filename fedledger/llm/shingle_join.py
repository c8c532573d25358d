"""Documents whose sets of word shingles overlap, joined by their Jaccard similarity.

Two sets that are similar enough share at least T shingles.  A document's
shingles stand in inverted lists, and the lists are divided: the short ones are
merged by counting, the long ones only looked up for documents that occurred
often enough in the short ones to reach T at all.

Documents are brought together by their rarest shingles.  Most of these stand in
few documents, and a grouped count tells which pairs can be similar at all.
Rare shingles that many documents share mark near copies.  Both form families,
which are then searched through their inverted lists in blocks of bounded size.
Documents that are already connected are not compared again there, so that no
family is written out as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fedledger.llm.components import connected_components
from fedledger.llm.word_cache import text_chunks
from fedledger.session import broadcast_if_small, materialize, read_table, ship_library

#: A list of a common shingle with more documents makes these a family.
LONG_LIST = 128
#: Shingles in one block of a family, about 32 MB.
BLOCK_SHINGLES = 4_000_000
#: Members of families whose ids are sent to every task; more are joined by shuffling.
BROADCAST_MEMBERS = 1_000_000
#: Counters that tell common shingles from rare ones.
COUNTERS = 1 << 18
#: Keys from here on are of common shingles, whose lists are spread over so many tasks.
COMMON = 1 << 56
SALTS = 64
#: Cost of merging one entry beside one lookup, which decides how many lists are long.
MERGE_COST = 0.01

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str, words_each: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``words_each`` words.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words is one shingle; one without words has none.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(words_each, len(words))
    found = np.full(len(words) - width + 1, width, np.uint64)
    for at in range(width):
        found = found * _MIX + hashes[at : at + len(found)]
    found ^= found >> np.uint64(29)
    return np.unique(found * _MIX)


def _id_of(packed: bytes) -> int:
    """A signed 64-bit hash of a set's bytes."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(packed)).view(np.int64))


def least_overlap(percent: int, a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray | int:
    """Shingles that sets of these sizes share at least, to be ``percent`` similar."""
    return -(-percent * (a + b) // (100 + percent))


def prefix_length(size: int, percent: int) -> int:
    """First shingles, in any common order, of which similar sets share one."""
    return size + percent * size // -100 + 1


def signatures(docs: DataFrame, words_each: int) -> DataFrame:
    """``doc_id``, ``size`` and ``set_id``, equal for equal sets, of each row."""

    @F.arrow_udf("size long, set_id long")
    def signature(texts: pa.Array) -> pa.Array:
        sizes, ids = [], []
        for part in text_chunks(texts):
            for text in part:
                found = shingle_set(text, words_each)
                sizes.append(len(found))
                ids.append(_id_of(found.tobytes()))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())], ["size", "set_id"])

    return docs.select("doc_id", signature("text").alias("s")).select("doc_id", "s.size", "s.set_id")


def common_counters(docs: DataFrame, words_each: int) -> np.ndarray:
    """A level for each counter, above 0 where shingles are common.

    All shingles of all documents are counted.  Many share a counter, so a level
    tells how far it exceeds what chance would put there.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in text_chunks(batch.column("text")):
                slots = [shingle_set(text, words_each) % COUNTERS for text in part]
                held += np.bincount(np.concatenate(slots).astype(np.int64), minlength=COUNTERS)
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], ["slot", "n"])

    counts = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(COUNTERS)
    held[counts.column("slot").to_numpy()] = counts.column("n").to_numpy()
    usual = np.median(held)
    excess = held - usual - 4 * np.sqrt(usual + 1)
    return np.where(excess > 0, np.clip(np.ceil(4 * np.log2(np.maximum(excess, 1) + 1)), 1, 127), 0).astype(np.uint64)


def rare_first(shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Sorted keys of a set's shingles, common ones last."""
    return np.sort((levels[(shingles % COUNTERS).astype(np.int64)] << np.uint64(56)) | (shingles >> np.uint64(8)))


def list_entries(docs: DataFrame, levels: np.ndarray, words_each: int, percent: int) -> DataFrame:
    """Entries ``key, set_id, size, last`` of the lists that every document must share one of
    with each similar one; ``last`` is its largest key there.  Few sets come repeatedly."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)  # one number for each counter, at any input size

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in text_chunks(batch["text"]):
                keys, rows = [np.zeros(0, np.uint64)], []
                for text in part:
                    found = shingle_set(text, words_each)
                    set_id = _id_of(found.tobytes())
                    if len(found) and set_id not in seen:
                        seen.add(set_id)
                        first = rare_first(found, shared.value)[: prefix_length(len(found), percent)]
                        keys.append(first)
                        rows.append((set_id, len(found), int(first[-1]), len(first)))
                columns = np.array(rows, np.int64).reshape(-1, 4)
                ids, sizes, lasts = (np.repeat(columns[:, i], columns[:, 3]) for i in range(3))
                arrays = [np.concatenate(keys).view(np.int64), ids, sizes, lasts]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["key", "set_id", "size", "last"])

    return docs.select("text").mapInArrow(entries, "key long, set_id long, size long, last long")


def shared_lists(entries: DataFrame) -> DataFrame:
    """The distinct entries of lists with several sets, with their number ``n`` and the ``least`` set.

    Lists of rare shingles are found in one exchange by key.  Common shingles
    have lists of any length, which are spread over several tasks and counted
    by a grouped aggregation.
    """
    common = F.col("key") >= COMMON
    salted = entries.withColumn("salt", F.when(common, F.pmod("set_id", F.lit(SALTS))).otherwise(0)).repartition("key", "salt")
    counted = salted.dropDuplicates(["key", "salt", "set_id"]).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key", "salt")))
    met = materialize(counted.where((F.col("n") > 1) | common).drop("salt", "n"))
    lists = met.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("set_id").alias("least")).where("n > 1")
    return materialize(met.join(lists, "key"))


def likely_pairs(short: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` that occur together in enough short lists to be similar.

    Of two sets, the one with the smaller ``last`` key meets the other in all its
    lists that both belong to.  Its unlisted shingles may all be common as well.
    Pairs that also meet in a long list may be missing.
    """
    a, b = (short.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("set_id", "size", "last")]) for side in "ab")
    met = a.join(b, "key").where(f"set_id_a < set_id_b and 100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
    counted = met.groupBy("set_id_a", "set_id_b", "size_a", "size_b", "last_a", "last_b").agg(F.count(F.lit(1)).alias("n"))
    needed = F.ceil(percent * (F.col("size_a") + F.col("size_b")) / (100 + percent))
    unlisted = F.ceil(percent * F.expr("if(last_a <= last_b, size_a, size_b)") / 100) - 1
    return counted.where(F.col("n") + unlisted >= needed).select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b"))


class InvertedLists:
    """Inverted lists over the shingles of some sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        every = np.concatenate([np.zeros(0, np.uint64), *sets])
        order = np.argsort(every, kind="stable")
        self.entries = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.shingles, starts = np.unique(every[order], return_index=True)
        self.starts = np.append(starts, len(every))

    def search(self, query: np.ndarray, percent: int, wanted: np.ndarray) -> np.ndarray:
        """Places of the ``wanted`` sets (a mask) that are ``percent`` similar to the query."""
        at = np.searchsorted(self.shingles, query[query <= self.shingles[-1]])
        at = at[self.shingles[at] == query[: len(at)]]
        fewest = -(-percent * len(query) // 100)
        if len(at) < fewest:
            return np.zeros(0, np.int64)
        lengths = self.starts[at + 1] - self.starts[at]
        at = at[np.argsort(lengths, kind="stable")]
        long = min(fewest - 1, int(fewest / (MERGE_COST * log(lengths.max() + 1) + 1)))
        short = at[: len(at) - long]
        merged = np.concatenate([self.entries[self.starts[i] : self.starts[i + 1]] for i in short])
        found, counts = np.unique(merged[wanted[merged]], return_counts=True)
        needed = least_overlap(percent, len(query), self.sizes[found])
        for left, i in zip(range(long, 0, -1), at[len(at) - long :]):
            open_ = counts + left >= needed
            found, counts, needed = found[open_], counts[open_], needed[open_]
            if not len(found):
                return found
            own = self.entries[self.starts[i] : self.starts[i + 1]]
            counts = counts + (own[np.minimum(np.searchsorted(own, found), len(own) - 1)] == found)
        return found[counts >= needed]


def connect(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of two blocks, or of one when ``right`` is None.

    Places in ``right`` follow those in ``left``.  Of links within a group that
    others connect already, none is sought.
    """
    lists = InvertedLists(left if right is None else right)
    base = 0 if right is None else len(left)
    group = np.arange(len(left) + len(right or []))
    links = []
    for a, query in enumerate(left):
        own = group[base:]
        wanted = own != group[a]
        if right is None:
            wanted[a:] = False
        if not wanted.any():
            continue
        for b in lists.search(query, percent, wanted) + base:
            if group[a] != group[b]:
                links.append((a, int(b)))
                group[group == group[b]] = group[a]
    return links


def family_links(docs: DataFrame, members: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect the similar sets of each family.

    ``members(doc_id, set_id, size, family)`` names a document for each set.  A
    family is cut into blocks of bounded size, and every two of its blocks meet
    in one group.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            kept, sets, ids = [], [], batch["set_id"].to_pylist()
            for part in text_chunks(batch["text"]):
                for text in part:
                    found, at = shingle_set(text, words_each).tobytes(), len(sets)
                    # Another row with that doc_id may hold another text, or the same again.
                    wanted = _id_of(found) == ids[at] and ids[at] not in seen
                    seen.update(ids[at : at + wanted])
                    kept.append(wanted)
                    sets.append(found if wanted else None)
            yield pa.RecordBatch.from_arrays([batch["set_id"], batch["family"], batch["own"], batch["blocks"], pa.array(sets, pa.binary())], ["set_id", "family", "own", "blocks", "shingles"]).filter(pa.array(kept, pa.bool_()))

    def search(table: pa.Table) -> pa.Table:
        first, last = table["i"][0].as_py(), table["j"][0].as_py()
        sets = {(r["own"], r["set_id"]): r["shingles"] for r in table.select(["own", "set_id", "shingles"]).to_pylist()}
        names = sorted(sets, key=lambda name: (name[0] != first, name))
        held = [np.frombuffer(sets[name], np.uint64) for name in names]
        split = sum(own == first for own, _ in names)
        found = connect(held, None, percent) if first == last else connect(held[:split], held[split:], percent)
        places, ids = np.array(found, np.int64).reshape(-1, 2), np.array([set_id for _, set_id in names], np.int64)
        return pa.table({"a": ids[places[:, 0]], "b": ids[places[:, 1]]})

    blocks = members.groupBy("family").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    placed = members.join(blocks, "family").select(
        F.col("doc_id").alias("named"), "set_id", "family", "blocks", F.pmod(F.xxhash64("set_id"), F.col("blocks")).alias("own")
    )
    texts = docs.join(broadcast_if_small(placed, BROADCAST_MEMBERS), docs["doc_id"].eqNullSafe(F.col("named"))).select("set_id", "family", "own", "blocks", "text")
    packed = texts.mapInArrow(pack, "set_id long, family long, own long, blocks long, shingles binary")
    met = packed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "set_id", "family", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "shingles"
    )
    return met.groupBy("family", "i", "j").applyInArrow(search, "a long, b long")


def similar_documents(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs(doc_id, text)`` by chains of similar shingle sets.

    Two documents link when their sets share at least ``percent`` of all
    shingles that either has.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the least ``doc_id`` that links reach.  Texts that are null
    or without words have no shingles and link with nothing.  Repeated rows stay;
    rows without a ``doc_id`` take part, and a group of only such rows has a null
    ``component_id``.  Other columns are left out.  Sets are told apart by 64-bit
    hashes, so among n different texts a false link has a chance of n² / 2^65.
    """
    spark = docs.sparkSession
    ship_library(spark)
    docs = docs.select("doc_id", "text")
    marked = materialize(signatures(docs, words_each))
    distinct = materialize(marked.where("size > 0").groupBy("set_id", "size").agg(F.min("doc_id").alias("doc_id")))

    levels = common_counters(docs, words_each)
    shared = shared_lists(list_entries(docs, levels, words_each, percent))
    long = (F.col("key") >= COMMON) & (F.col("n") > LONG_LIST)
    chained = shared.where(long).select(F.col("set_id").alias("a"), F.col("least").alias("b"))
    families = connected_components(chained.union(likely_pairs(shared.where(~long), percent)))
    members = materialize(distinct.join(families.toDF("set_id", "family"), "set_id"))
    links = family_links(docs, members, words_each, percent)

    roots = connected_components(links)
    linked = distinct.join(roots, distinct["set_id"] == roots["node"], "left").withColumn("root", F.coalesce("root", "set_id"))
    least = linked.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = linked.join(least, "root").select("set_id", "component_id")
    alone = marked.where("size = 0").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return marked.where("size > 0").join(named, "set_id").select("doc_id", F.col("size").alias("n_shingles"), "component_id").union(alone)


def run_join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and group of similar documents for every document."""
    return similar_documents(read_table(spark, data_dir, "documents"))

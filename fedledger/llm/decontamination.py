"""Find benchmark passages in documents by winnowed fingerprints.

A window is a run of ``window_words`` words of a benchmark item.  Each window
is represented by the least hash among its short word k-grams.  Equal windows
have equal representatives, so a document that holds a window shares its
fingerprint, and most words never leave their row.  The few windows whose
fingerprint is known are then extended to full length and compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedledger.session import materialize, read_table

#: Words in a hashed k-gram; shorter windows use one k-gram of their own length.
GRAM_WORDS = 5
#: Largest fingerprint table of a benchmark that is sent to every task.
BROADCAST_ROWS = 500_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case: runs of digits, letters and other characters beyond ASCII."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _GAPS), "")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once for the row instead of once
    for each array element that refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _word_hashes(text: Column) -> Column:
    return F.transform(words_of(text), _hash)


def _hash(word: Column) -> Column:
    return F.xxhash64(word)


def _starts(items: Column, length: int) -> Column:
    """Positions at which ``length`` entries of an array begin."""
    last = F.size(items) - length
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def fingerprints(hashes: Column, length: int) -> Column:
    """The fingerprint of each window of ``length`` word hashes, in order."""
    gram = min(GRAM_WORDS, length)
    grams = F.transform(_starts(hashes, gram), lambda i: F.xxhash64(F.lit(length), *[F.get(hashes, i + k) for k in range(gram)]))
    if length == gram:
        return grams
    return _with(grams, lambda g: F.transform(_starts(hashes, length), lambda i: F.least(*[F.get(g, i + k) for k in range(length - gram + 1)])))


def item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """The distinct windows of ``benchmark(item_id, text)`` with their items.

    An item of fewer words than a window is one window; one without words has
    none.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    length = F.least(F.size("words"), F.lit(window_words))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    windows = items.select("item_id", length.alias("length"), F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("window"))
    return windows.select("item_id", "length", F.array_join("window", " ").alias("window")).distinct()


def find_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Mark document words that lie inside a benchmark window.

    Returns for each row of ``docs(doc_id, text)``: ``doc_id``, ``text_key`` (a
    digest of the text), ``n_words``, ``spans`` (first and last word of each
    occurrence of a window, words counted from 0), ``n_hit`` (words inside any
    span) and ``items`` (ids of the items whose windows occur, in string
    order).  Null and empty texts have no words.  Repeated rows stay.  Items
    without an id mark words but are not listed.  Other columns are left out.
    """
    windows = materialize(item_windows(benchmark, window_words))
    lengths = [r["length"] for r in windows.select("length").distinct().collect()]  # at most window_words values

    def marks(hashes: Column) -> Column:
        return F.array_distinct(F.concat(F.array().cast("array<bigint>"), *[fingerprints(hashes, n) for n in lengths]))

    known = windows.select(
        F.explode(_with(_word_hashes(F.col("window")), marks)).alias("mark")
    ).distinct() if lengths else windows.selectExpr("0L as mark")
    if windows.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)

    measured = _with(_word_hashes(F.col("text")), lambda h: F.struct(F.size(h).cast("long").alias("n_words"), marks(h).alias("marks")))
    text_key = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_key")
    scanned = materialize(docs.select("doc_id", text_key, measured.alias("measured")).select("doc_id", "text_key", "measured.*"))
    suspects = (
        scanned.select("text_key", F.explode("marks").alias("mark")).join(known, "mark")
        .groupBy("text_key").agg(F.collect_set("mark").alias("known"))
    )
    texts = docs.select(text_key, "text").join(suspects, "text_key").dropDuplicates(["text_key"])

    def windows_at(words: Column, hashes: Column, n: int) -> Column:
        """The text's windows of ``n`` words whose fingerprint is known."""
        known_starts = F.filter(F.transform(fingerprints(hashes, n), lambda mark, i: F.when(F.array_contains("known", mark), i)), lambda i: i.isNotNull())
        return F.transform(known_starts, lambda i: F.struct(i.alias("first"), (i + n - 1).alias("last"), F.array_join(F.slice(words, i + 1, n), " ").alias("window")))

    none = F.expr("cast(array() as array<struct<first: int, last: int, window: string>>)")
    candidates = _with(words_of(F.col("text")), lambda w: _with(F.transform(w, _hash), lambda h: F.concat(none, *[windows_at(w, h, n) for n in lengths])))
    hits = materialize(
        texts.select("text_key", F.explode(candidates).alias("at")).select("text_key", "at.*")
        .join(windows.select("window").distinct(), "window")
    )
    spans = hits.groupBy("text_key").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("spans"))
    items = (
        hits.select("text_key", "window").distinct().join(windows, "window")
        .groupBy("text_key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    return (
        scanned.drop("marks").join(spans.join(items, "text_key"), "text_key", "left")
        .withColumn("n_hit", F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long"))
        .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
    )


def _covered(spans: Column) -> Column:
    """Words inside any of the spans, which ascend by their first word."""
    start = F.struct(F.lit(0).alias("words"), F.lit(-1).alias("reach"))
    return F.aggregate(
        spans, start,
        lambda seen, s: F.struct(
            (seen["words"] + F.greatest(F.lit(0), s["last"] - F.greatest(s["first"] - 1, seen["reach"]))).alias("words"),
            F.greatest(s["last"], seen["reach"]).alias("reach"),
        ),
        lambda seen: seen["words"],
    )


def run_decontaminate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that come from benchmark items, and the items."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )

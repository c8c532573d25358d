"""Repeated and nearly repeated lines across documents.

Two lines within k edits share at least one of k + 1 segments, in nearly the
same place.  Every distinct line is therefore entered in an index under its
segments and length, and looked up by the few substrings that could match a
segment of a line as long or slightly shorter.  Of the lines that meet there,
only those with nearly equal letter counts form pairs, so that of many variants of
one line, which share most segments, few pair up with each other.  Pairs are
compared by a banded edit distance that holds all states in the bits of one
integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedledger.session import materialize, read_table

#: Lines to compare, up to which their ids are sent to every task.
BROADCAST_ROWS = 2_000_000

#: Letters counted to tell lines apart before their texts are compared.  Lines
#: without them (other scripts) are all compared.
COUNTED_LETTERS = "abcdefghijklmnopqrstuvwxyz ,.01-"


def _written() -> Column:
    """Whether a line is not blank."""
    return F.col("line").rlike(r"\S")


def lines_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_id`` (a hash of the text), ``line_no`` (from 0), ``line``
    and its hashes ``id`` and ``check`` for every line.  Blank lines are hashed by
    their place, so that each is a line of its own and they form no large group."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    place = F.xxhash64("doc_id", "text_id", "line_no")
    return lines.withColumns({"id": F.when(_written(), F.xxhash64("line")).otherwise(place), "check": F.xxhash64(F.lit(1), "line")})


def _segment(length: Column, number: int, parts: int) -> tuple[Column, Column]:
    """Start (from 1) and length of a segment; later ones take the remainder."""
    base, long = F.floor(length / parts), length % parts
    short = parts - long
    start = base * number + F.greatest(F.lit(0), F.lit(number) - short) + 1
    return start, base + (F.lit(number) >= short).cast("int")


def _entry(line: Column, length: Column, number: int, start: Column, size: Column) -> Column:
    return F.xxhash64(F.lit(number), length, F.substring(line, start.cast("int"), size.cast("int")))


def index_keys(line: Column, max_edits: int) -> list[Column]:
    """One key for each segment of a line."""
    n = F.char_length(line)
    return [_entry(line, n, i, *_segment(n, i, max_edits + 1)) for i in range(max_edits + 1)]


def probe_keys(line: Column, max_edits: int) -> list[Column]:
    """The keys under which a close line of the same or smaller length may stand."""
    n, keys = F.char_length(line), []
    for shorter in range(max_edits + 1):
        for i in range(max_edits + 1):
            start, size = _segment(n - shorter, i, max_edits + 1)
            rest = max_edits - i  # edits left of a segment move it, and those right of it bound the move
            for shift in range(max(-i, shorter - rest), min(i, shorter + rest) + 1):
                keys.append(_entry(line, n - shorter, i, start + shift, size))
    return keys


def letter_counts(line: Column) -> Column:
    """Counts of some letters, modulo 4, in two bits each.

    Neighbouring counts differ in one bit, so an edit, which changes two counts
    by one at most, changes at most two bits.
    """
    counts = F.lit(0).cast("long")
    for place, letter in enumerate(COUNTED_LETTERS):
        n = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit("")))
        n = n.cast("long")
        counts = counts.bitwiseOR(F.shiftleft(n.bitwiseXOR(F.shiftright(n, 1)).bitwiseAND(1), 2 * place))
        counts = counts.bitwiseOR(F.shiftleft(F.shiftright(n, 1).bitwiseAND(1), 2 * place + 1))
    return counts


def edit_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Edit distance of two strings, or null beyond ``max_edits``.

    An automaton reads ``a``.  Its states are the diagonals of the band around
    the main one, one bit each, for every number of edits so far; they share
    one integer, which each character updates by shifts and masks.
    """
    width = 2 * max_edits + 1
    row = (1 << width) - 1
    place = lambda edits: edits * width

    def level(states: Column, edits: int) -> Column:
        return F.shiftright(states, place(edits)).bitwiseAND(row)

    def closed(levels: list[Column]) -> Column:
        """Let each level also skip a character of ``b`` from the one before."""
        out, before = F.lit(0).cast("long"), None
        for edits, bits in enumerate(levels):
            if before is not None:
                bits = bits.bitwiseOR(F.shiftleft(before, 1).bitwiseAND(row))
            out, before = out.bitwiseOR(F.shiftleft(bits, place(edits))), bits
        return out

    def read(states: Column, i: Column, left: Column, right: Column) -> Column:
        same = F.lit(0).cast("long")
        for d in range(width):
            at = i + d - max_edits
            same = same.bitwiseOR(F.when((at >= 0) & (F.get(right, at) == F.get(left, i)), F.lit(1 << d)).otherwise(F.lit(0)).cast("long"))

        def step(equal: Column) -> Column:
            levels = [level(states, 0).bitwiseAND(equal)]
            for edits in range(1, max_edits + 1):
                fewer = level(states, edits - 1)
                levels.append(level(states, edits).bitwiseAND(equal).bitwiseOR(fewer).bitwiseOR(F.shiftright(fewer, 1)))
            return closed(levels)

        return F.when(states == 0, states).otherwise(_with(same, step))

    start = sum(1 << place(e) + max_edits + d for e in range(max_edits + 1) for d in range(e + 1))

    def run(left: Column, right: Column) -> Column:
        indexes = F.when(F.size(left) > 0, F.sequence(F.lit(0), F.size(left) - 1)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(indexes, F.lit(start).cast("long"), lambda states, i: read(states, i, left, right))

    def result(states: Column) -> Column:
        end = F.char_length(b) - F.char_length(a) + max_edits
        reached = [F.when(F.call_function("shiftright", level(states, e), end.cast("int")).bitwiseAND(1) == 1, F.lit(e)) for e in range(max_edits + 1)]
        return F.coalesce(*reached)

    chars = lambda text: F.filter(F.split(text, ""), lambda c: c != "")
    near = F.abs(F.char_length(a) - F.char_length(b)) <= max_edits
    return F.when(near, _with(_with(chars(a), lambda left: _with(chars(b), lambda right: run(left, right))), result))


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def meeting_entries(lines: DataFrame, max_edits: int) -> DataFrame:
    """Index entries and probes (``probe`` true) under a ``key`` where another line also stands."""
    distinct = lines.select("line").distinct().withColumn("id", F.xxhash64("line"))
    index = distinct.select("id", F.explode(F.array(*index_keys(F.col("line"), max_edits))).alias("key")).alias("index")
    probes = distinct.select("id", F.explode(F.array(*probe_keys(F.col("line"), max_edits))).alias("key")).alias("probes")
    meet = F.expr("index.key = probes.key and index.id <> probes.id")
    found = index.join(probes, meet, "left_semi").withColumn("probe", F.lit(False))
    return found.union(probes.join(index, meet, "left_semi").withColumn("probe", F.lit(True)))


def close_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different lines within ``max_edits``, by id, with their ``edits``."""
    entries = materialize(meeting_entries(lines, max_edits))
    ids = materialize(entries.select("id").distinct())
    wanted = F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
    texts = materialize(lines.select("id", "line").join(wanted, "id").distinct().withColumn("counts", letter_counts(F.col("line"))))
    counted = entries.join(texts.select("id", "counts"), "id")
    index = counted.where("not probe").select("key", F.col("id").alias("a"), F.col("counts").alias("counts_a"))
    probes = counted.where("probe").select("key", F.col("id").alias("b"), F.col("counts").alias("counts_b"))
    alike = F.bit_count(F.col("counts_a").bitwiseXOR(F.col("counts_b"))) <= 2 * max_edits
    met = index.join(probes, "key").where((F.col("a") != F.col("b")) & alike)
    pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    text = texts.select("id", "line")
    both = pairs.join(text.toDF("a", "line_a"), "a").join(text.toDF("b", "line_b"), "b")
    return both.withColumn("edits", edit_distance(F.col("line_a"), F.col("line_b"), max_edits)).where("edits is not null").select("a", "b", "edits")


def lines_near_kept(links: DataFrame, first: DataFrame) -> DataFrame:
    """``id`` of the lines that are close to a kept line whose ``first`` place is earlier.

    Lines are decided in the order of their places.  In each round those without
    an undecided earlier neighbour stay, and their later neighbours go.
    """
    places = first.select("id", F.struct("first", "id").alias("place"))
    placed = links.join(places.toDF("a", "place_a"), "a").join(places.toDF("b", "place_b"), "b")
    in_order = F.col("place_a") < F.col("place_b")
    open_ = materialize(placed.select(F.when(in_order, F.col("a")).otherwise(F.col("b")).alias("early"), F.when(in_order, F.col("b")).otherwise(F.col("a")).alias("late")))
    gone = open_.select(F.col("late").alias("id")).limit(0)
    while not open_.isEmpty():
        kept = open_.select("early").distinct().join(open_.select(F.col("late").alias("early")), "early", "left_anti")
        now = materialize(open_.join(kept, "early").select(F.col("late").alias("id")).distinct())
        gone = gone.union(now)
        open_ = materialize(open_.join(now.toDF("late"), "late", "left_anti").join(now.toDF("early"), "early", "left_anti"))
    return gone


def repeated_lines(docs: DataFrame, max_edits: int = 2, min_chars: int = 20) -> DataFrame:
    """Decide for every line of ``docs(doc_id, text)`` whether to keep it.

    A line goes if an equal line, or a kept one within ``max_edits``, stands earlier:
    in a smaller ``doc_id`` (null first), or before it in the same document.
    Lines of fewer than ``min_chars`` characters go only if an equal one stands
    earlier, as a few edits make another word of them.  Blank lines part
    paragraphs and always stay.  A null text has no lines.  Rows that repeat both
    ``doc_id`` and text count as one document.  Returns ``doc_id``, ``line_no`` (from 0),
    ``line_id`` (the same for equal lines that are not blank), ``n_links`` (different lines close
    to it) and ``keep``.  Other columns are left out.
    """
    return _decisions(docs, max_edits, min_chars).drop("text_id")


def _decisions(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """``repeated_lines`` with the ``text_id`` that tells texts of one ``doc_id`` apart."""
    lines = lines_of(docs)
    first = materialize(lines.groupBy("id", "check").agg(F.min(F.struct("doc_id", "text_id", "line_no")).alias("first")))
    links = materialize(close_lines(lines.where((F.char_length("line") >= min_chars) & _written()), max_edits))
    counts = links.select("a").union(links.select("b")).toDF("id").groupBy("id").agg(F.count(F.lit(1)).alias("n_links"))
    gone = lines_near_kept(links, first).withColumn("leads", F.lit(False))
    kinds = first.join(counts, "id", "left").join(gone, "id", "left").select(
        "id", "check", "first", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("leads", F.lit(True)).alias("leads")
    )
    own = F.struct("doc_id", "text_id", "line_no")
    return lines.select("doc_id", "text_id", "line_no", "id", "check").join(kinds, ["id", "check"]).select(
        "doc_id", "text_id", "line_no", F.col("id").alias("line_id"), "n_links", (F.col("leads") & (own == F.col("first"))).alias("keep")
    )


def drop_repeated_lines(docs: DataFrame, max_edits: int = 2, min_chars: int = 20) -> DataFrame:
    """``docs`` with every repeated line taken out of its ``text``.

    All rows and columns stay; a text of which every line goes becomes empty,
    and a null text stays null.
    """
    gone = (
        _decisions(docs, max_edits, min_chars).where("not keep")
        .groupBy("doc_id", "text_id").agg(F.collect_set("line_no").alias("gone"))
        .select(F.col("doc_id").alias("gone_from"), F.col("text_id").alias("gone_text"), "gone")
    )
    kept = F.filter(F.split(docs["text"], "\n"), lambda line, at: ~F.array_contains(gone["gone"], at))
    text = F.when(F.isnull(gone["gone"]), docs["text"]).otherwise(F.array_join(kept, "\n"))
    same = docs["doc_id"].eqNullSafe(gone["gone_from"]) & (F.xxhash64(docs["text"]) == gone["gone_text"])
    return docs.join(gone, same, "left").select(
        *[text.alias(c) if c == "text" else docs[c] for c in docs.columns]
    )


def run_dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of all documents with its links and the decision."""
    return repeated_lines(read_table(spark, data_dir, "documents"))

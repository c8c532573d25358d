"""Toxicity scores from the nearest labelled examples.

Examples and documents are TF-IDF vectors over all terms of the examples.  Terms
that are spread unevenly over the labels weigh more, but none is left out.  An
inverted index over the examples keeps, for each term, its largest weight in
every block of examples.  These maxima bound the similarity that a block can
reach, so blocks are read from the most promising on until no other can hold a
nearer example.  Terms that many examples hold would have to be read in nearly
every block; they stand in a matrix instead, which many texts multiply at once.  The nearest examples vote by their similarity.
"""

from __future__ import annotations

import pickle
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedledger.llm.word_cache import text_chunks
from fedledger.session import materialize, read_table, ship_library

#: Labelled texts of each class that serve as examples, at most.
EXAMPLES_PER_LABEL = 2_000
#: Weight of a term that tells nothing about the label, beside the log-likelihood
#: that others gain.
PLAIN_WEIGHT = 0.01
NEIGHBOURS = 15
BLOCK = 512
#: Terms in at least this share of the examples stand in the matrix.
FREQUENT = 1 / 16
#: Texts that multiply it at once.
TEXTS_AT_ONCE = 256
#: Similarity that the share of label 1 among unlike texts counts for in a vote.
PRIOR_WEIGHT = 0.1
#: Texts also count as terms the starts of their longer words, so that inflected words meet.
STEM_CHARS = (4, 5)
#: Words whose terms a Python worker remembers; a full memory starts afresh.
REMEMBERED_WORDS = 1_000_000

_WORD = re.compile(r"[^\W\d_]+")


class TermCounter(dict):
    """Counts a text's terms: its words in lower case and their stems, by 64-bit hashes.

    ``vocabulary``, when given, is a sorted array of the terms to count, which
    are then named by their places in it.  Texts are cut at white space only, and
    the terms of each piece are remembered: no word crosses such a cut.
    """

    def __init__(self, vocabulary: np.ndarray | None = None):
        self._places = None if vocabulary is None else {t + (1 << 63): i for i, t in enumerate(vocabulary.tolist())}
        self._stems: dict[str, list[int]] = {}  # by the start of a word

    def __missing__(self, piece: str) -> bytes:
        terms = []
        for word in (piece,) if piece.isalpha() else _WORD.findall(piece):
            terms += self._named(word)
            if len(word) > STEM_CHARS[0]:
                start = word[: STEM_CHARS[-1] + 1]
                if start not in self._stems:
                    self._stems[start] = [t for n in STEM_CHARS if len(start) > n for t in self._named(start[:n] + "*")]
                terms += self._stems[start]
        self[piece] = found = array("q", terms).tobytes()
        return found

    def _named(self, name: str) -> tuple[int, ...]:
        """The term of this name, if it is to be counted."""
        term = xxhash.xxh64_intdigest(name)
        if self._places is None:
            return (term - (1 << 63),)
        return (self._places[term],) if term in self._places else ()

    def _terms(self, pieces: Iterable[str]) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self._stems.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.int64)

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The text's distinct terms in order, and how often each occurs."""
        return np.unique(self._terms(text.lower().split()), return_counts=True)

    def held(self, text: str) -> np.ndarray:
        """The text's terms in any order; some may repeat."""
        return self._terms(set(text.lower().split()))


def _spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start to before its end, and the size of each span."""
    sizes = ends - starts
    until = np.cumsum(sizes)
    return np.arange(until[-1] if len(until) else 0) + np.repeat(ends - until, sizes), sizes


@dataclass
class ExampleIndex:
    """Block-max inverted index over unit vectors of labelled examples.

    The postings of a term within one block form a cell.  Frequent terms have no
    postings but a row of weights.
    """

    vocabulary: np.ndarray  # sorted terms; their places name them below
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    weight: np.ndarray  # of each example in a vote
    cells_from: np.ndarray  # first cell of each term, and the end
    cell_block: np.ndarray
    cell_max: np.ndarray  # largest weight in a cell
    postings_from: np.ndarray  # first posting of each cell, and the end
    posting_example: np.ndarray
    posting_weight: np.ndarray
    frequent: np.ndarray  # row of each term in ``rows``, or the number of rows
    frequent_postings: tuple[np.ndarray, np.ndarray, np.ndarray]  # row, example and weight
    unlike: float  # share of label 1 among examples without any term

    @classmethod
    def build(cls, ids: np.ndarray, toxic: np.ndarray, counts: list[tuple[np.ndarray, np.ndarray]], vocabulary: np.ndarray, idf: np.ndarray, labelled: dict[int, int]) -> "ExampleIndex":
        """``counts`` holds each example's terms and their counts; ``labelled`` the
        number of labelled texts by label, of which the examples are a sample."""
        terms, weights = [], []
        for own, n in counts:
            terms.append(np.searchsorted(vocabulary, own))
            weights.append(_unit(terms[-1], n, idf))
        full = np.array([len(t) > 0 for t in terms], dtype=bool)
        taken = {y: int((toxic == y).sum()) for y in set(toxic.tolist())}
        stands_for = {y: labelled[y] / n for y, n in taken.items()}
        empty = [(y, stands_for[y]) for y in toxic[~full].tolist()]
        # The rarer label is heard among many examples of the other, but not made as common.
        say = {y: n * (sum(labelled.values()) / labelled[y]) ** 0.5 for y, n in stands_for.items()}
        terms, weights = ([x for x, f in zip(xs, full) if f] for xs in (terms, weights))
        heaviest = np.array([t[w.argmax()] for t, w in zip(terms, weights)], dtype=np.int64)
        # Examples with the same heaviest term share blocks, which keeps the bounds of other blocks low.
        order = np.argsort(heaviest, kind="stable")
        ids, toxic = ids[full][order], toxic[full][order]
        example = np.repeat(np.arange(len(order)), [len(terms[i]) for i in order])
        term = np.concatenate([np.zeros(0, np.int64), *(terms[i] for i in order)])
        weight = np.concatenate([np.zeros(0), *(weights[i] for i in order)])
        by_term = np.argsort(term, kind="stable")
        term, example, weight = term[by_term], example[by_term], weight[by_term]
        held = np.bincount(term, minlength=len(vocabulary)) >= max(2, FREQUENT * len(ids))
        frequent = np.where(held, np.cumsum(held) - 1, held.sum())
        example, weight = example.astype(np.min_scalar_type(len(ids))), weight.astype(np.float32)
        frequent_postings = tuple(x[held[term]] for x in (frequent[term].astype(np.int32), example, weight))
        term, example, weight = (x[~held[term]] for x in (term, example, weight))
        blocks = -(-len(ids) // BLOCK)
        cells, first = np.unique(term * max(1, blocks) + example.astype(np.int64) // BLOCK, return_index=True)
        return cls(
            vocabulary=vocabulary,
            idf=idf.astype(np.float32),
            ids=ids,
            toxic=toxic.astype(float),
            weight=np.array([say[y] for y in toxic.tolist()]),
            cells_from=np.searchsorted(cells, np.arange(len(idf) + 1) * max(1, blocks)).astype(np.int32),
            cell_block=(cells % max(1, blocks)).astype(np.int16),
            cell_max=np.maximum.reduceat(weight, first) if len(first) else weight,
            postings_from=np.append(first, len(term)).astype(np.int32),
            posting_example=example,
            posting_weight=weight,
            frequent=frequent.astype(np.int32),
            frequent_postings=frequent_postings,
            unlike=(sum(y * w for y, w in empty) + 0.1) / (sum(w for _, w in empty) + 1),
        )

    @cached_property
    def terms(self) -> TermCounter:
        """Counts the terms of texts, and remembers their words as long as the index lives."""
        return TermCounter(self.vocabulary)

    @cached_property
    def rows(self) -> np.ndarray:
        """Weights of the frequent terms in all examples, made where they are used."""
        row, example, weight = self.frequent_postings
        rows = np.zeros((int(row.max(initial=-1)) + 1, len(self.ids)), np.float32)
        rows[row, example] = weight
        return rows

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], ids: list[int | None], k: int) -> Iterator[list[tuple[float, int]]]:
        """For each text, the ``k`` examples of largest cosine above 0, ties to the earlier.

        ``texts`` holds terms and their counts.  The example that has a text's own
        id takes no part.
        """
        queries = [_unit(term, counts, self.idf) for term, counts in texts]
        parts = np.zeros((len(texts), len(self.rows) + 1), np.float32)  # the last column takes what is not frequent
        for part, (term, _), query in zip(parts, texts, queries):
            part[self.frequent[term]] = query
        for (term, _), query, scores, own in zip(texts, queries, parts[:, :-1] @ self.rows, ids):
            yield self._search(term, query, scores, self.ids != (-1 if own is None else own), k) if len(term) and len(self.ids) else []

    def _search(self, term: np.ndarray, query: np.ndarray, scores: np.ndarray, others: np.ndarray, k: int) -> list[tuple[float, int]]:
        """The nearest examples, given what the frequent terms add to the ``scores``."""
        scores = scores * others
        cells, held = _spans(self.cells_from[term], self.cells_from[term + 1])
        weight, block = np.repeat(query, held), self.cell_block.take(cells)
        starts = np.arange(0, len(scores), BLOCK)
        bounds = np.maximum.reduceat(scores, starts) + np.bincount(block, weight * self.cell_max.take(cells), len(starts))
        order = np.argsort(-bounds, kind="stable")
        exact, least, first, size = np.zeros(len(scores)), 0.0, 0, 8
        while first < len(order) and bounds[order[first]] > 0 and bounds[order[first]] >= least - 1e-12:
            wanted = np.zeros(len(order), dtype=bool)
            wanted[order[first : first + size]] = True
            read = np.flatnonzero(wanted[block])
            postings, held = _spans(self.postings_from.take(cells[read]), self.postings_from.take(cells[read] + 1))
            weights = np.repeat(weight[read], held) * self.posting_weight.take(postings)
            added = np.bincount(self.posting_example.take(postings), weights, len(scores))
            exact += np.where(np.repeat(wanted, BLOCK)[: len(scores)], scores + added * others, 0)
            if len(exact) > k:
                least = np.partition(exact, -k)[-k]
            first, size = first + size, 4 * size
        best = np.flatnonzero((exact > 0) & (exact >= least))
        best = best[np.argsort(-exact[best], kind="stable")][:k]
        return list(zip(exact[best].tolist(), best.tolist()))

    def score(self, texts: list[tuple[np.ndarray, np.ndarray]], ids: list[int | None], k: int) -> Iterator[tuple[float, list[tuple[float, int]]]]:
        """Weighted share of label 1 around each text, and its neighbours."""
        for near in self.nearest(texts, ids, k):
            total = sum(s * self.weight[i] for s, i in near)
            votes = sum(s * self.weight[i] * self.toxic[i] for s, i in near)
            yield float((votes + PRIOR_WEIGHT * self.unlike) / (total + PRIOR_WEIGHT)), near


def _unit(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[terms]
    return weights / np.sqrt(weights @ weights) if len(terms) else weights


def label_gain(held: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log-likelihood that the label gains from knowing whether a text has a term.

    ``held`` has a row for each term with the texts of each label that hold it;
    ``sizes`` are all texts of each label.
    """
    gain = np.zeros(len(held))
    for counts in (held, sizes - held):
        expected = counts.sum(axis=1, keepdims=True) * (sizes / max(1, sizes.sum()))
        gain += (counts * np.log(np.where(counts > 0, counts, 1) / np.where(counts > 0, expected, 1))).sum(axis=1)
    return np.maximum(gain, 0)


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of all documents, and of those that hold each term."""
    size = len(vocabulary)
    # Bounded by the number of examples; a Python worker keeps it, and the words it met, from task to task.
    shared = docs.sparkSession.sparkContext.broadcast(TermCounter(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        held = np.zeros(size + 1, dtype=np.int64)  # the last counts the documents
        for batch in batches:
            for part in text_chunks(batch.column("text")):
                for text in part:
                    held[terms.held(text)] += 1  # adds one for a term that repeats, too
                held[-1] += len(part)
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], ["place", "n"])

    counts = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(vocabulary) + 1, dtype=np.int64)
    held[counts.column("place").to_numpy()] = counts.column("n").to_numpy()
    return int(held[-1]), held[:-1]


def count_terms(texts: DataFrame) -> DataFrame:
    """``texts`` with its ``text`` replaced by ``terms``: the packed term hashes, then their counts."""

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        terms = TermCounter()
        return pa.array([np.stack(terms.count(t)).tobytes() for part in text_chunks(texts) for t in part], pa.binary())

    return texts.withColumn("terms", packed("text")).drop("text")


def fit_examples(docs: DataFrame, labels: DataFrame, seed: int = 0) -> ExampleIndex:
    """Build the index from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    Labels other than 0 and 1 and labels without a document are left out.  Of
    several texts under one id, one is taken.  At most ``EXAMPLES_PER_LABEL``
    examples of each class are taken, chosen by a hash of their id; document
    frequencies cover all documents.  Neither texts nor their terms reach the
    driver, only the finished index.
    """
    ship_library(docs.sparkSession)
    picked = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    labelled = {r["toxic"]: r["count"] for r in picked.groupBy("toxic").count().collect()}
    chosen = None
    for toxic in (0, 1):
        own = picked.where(F.col("toxic") == toxic).orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(EXAMPLES_PER_LABEL)
        chosen = own if chosen is None else chosen.union(own)
    texts = count_terms(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    examples = materialize(texts.groupBy("doc_id", "toxic").agg(F.min("terms").alias("terms")))

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, terms in zip(batch["toxic"].to_pylist(), batch["terms"]):
                own = pa.array(_unpacked(terms)[0])
                yield pa.RecordBatch.from_arrays([own, pa.array(np.full(len(own), toxic))], ["term", "toxic"])

    terms = examples.mapInArrow(hold, "term long, toxic long").groupBy("term").agg(
        F.count_if(F.col("toxic") == 0).alias("n0"), F.count_if(F.col("toxic") == 1).alias("n1")
    ).toArrow()
    order = np.argsort(terms["term"].to_numpy())
    vocabulary, by_label = (terms["term"].to_numpy()[order], np.stack([terms[n].to_numpy()[order] for n in ("n0", "n1")], axis=1))
    total, frequency = document_frequencies(docs, vocabulary)
    taken = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    sizes = np.array([taken.get(y, 0) for y in (0, 1)])
    idf = (np.log((1 + total) / (1 + frequency)) + 1) * (PLAIN_WEIGHT + label_gain(by_label, sizes))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, idf))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema).sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
        counts = [_unpacked(terms) for terms in table["terms"]]
        index = ExampleIndex.build(table["doc_id"].to_numpy(), table["toxic"].to_numpy().astype(np.int64), counts, *shared.value, labelled)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(index)], pa.binary())], ["index"])

    schema = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32()), ("terms", pa.binary())])
    # One task holds the examples, whose number is bounded; the driver gets the finished index.
    found = examples.select(F.col("doc_id").cast("long"), "toxic", "terms").repartition(1).mapInArrow(build, "index binary").toArrow()["index"]
    if not len(found):  # no labelled document at all
        return ExampleIndex.build(np.zeros(0, np.int64), np.zeros(0, np.int64), [], vocabulary, idf, labelled)
    return pickle.loads(found[0].as_buffer())


def _unpacked(terms: pa.Scalar) -> np.ndarray:
    """Terms and their counts, one row each."""
    return np.frombuffer(terms.as_buffer(), np.int64).reshape(2, -1)


def toxicity(spark: SparkSession, doc_id: Column | str, text: Column | str, index: ExampleIndex, neighbours: int = NEIGHBOURS) -> Column:
    """Struct of ``score`` (0 to 1) and ``evidence``, the ids of the nearest examples.

    A document is never its own evidence.  A null or empty text has no terms, and
    scores like the examples without any.
    """
    ship_library(spark)
    shared = spark.sparkContext.broadcast(index)  # bounded by the number of examples and terms

    @F.arrow_udf("score double, evidence array<long>")
    def of(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        own = shared.value
        terms = own.terms
        for ids, texts in batches:
            counts, names, found = (terms.count(t) for part in text_chunks(texts) for t in part), ids.to_pylist(), []
            for at in range(0, len(names), TEXTS_AT_ONCE):
                few = names[at : at + TEXTS_AT_ONCE]
                found.extend(own.score(list(islice(counts, len(few))), few, neighbours))
            scores = pa.array([s for s, _ in found], pa.float64())
            evidence = pa.array([[int(own.ids[i]) for _, i in near] for _, near in found], pa.list_(pa.int64()))
            yield pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])

    return of(doc_id, text)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document's label is kept from learning: a fifth of all ids."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def run_score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    index = fit_examples(docs, read_table(spark, data_dir, "labels").where(~held_out("doc_id")))
    scored = docs.select("doc_id", toxicity(spark, "doc_id", "text", index).alias("found"))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.evidence",
    )

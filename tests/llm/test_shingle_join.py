"""Documents joined by the similarity of their shingle sets, against all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

from fedledger.llm import shingle_join


def components(rows, words_each=5, percent=80):
    """Size of each row's set and the least id that links reach, from all pairs."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + words_each]) for i in range(max(1, len(words) - words_each + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        least[g] = min(least.get(g, doc_id), doc_id)
    return sorted((doc_id, len(s), least[g]) for (doc_id, _), s, g in zip(rows, sets, group))


def found(spark, rows):
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, set_id int").repartition(5)
    return sorted(tuple(r) for r in shingle_join.similar_documents(docs).collect())


def made_up_corpus():
    """Texts of a seeded generator: strangers, a shared passage, copies, chains of edits and short texts."""
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(5000)}"
    text = lambda n: [word() for _ in range(n)]
    passage, original, texts = text(40), text(120), []
    texts += [text(rng.randrange(1, 90)) for _ in range(60)]
    texts += [text(10) + passage + text(rng.randrange(60)) for _ in range(40)]
    for _ in range(150):  # one or two words changed: some of these pairs are just similar enough
        copy = list(original)
        for _ in range(rng.randrange(1, 4)):
            copy[rng.randrange(120)] = word()
        texts.append(copy)
    chain = text(60)
    for _ in range(12):
        chain = chain[2:] + text(2)
        texts.append(chain)
    texts += [original] * 20 + [["one"], ["ONE"], ["one", "two"]] * 2
    rows = [(i, rng.choice([" ", "\n", "\t "]).join(t)) for i, t in enumerate(texts)]
    return rows + [(900, None), (901, ""), (902, " \n"), (903, "É é " * 9), (904, "É É " * 9), (905, "x" * 2_000_000)]


def test_groups_equal_those_of_all_pairs(spark):
    rows = made_up_corpus()
    assert found(spark, rows) == components(rows)


def test_families_in_blocks_find_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "LONG_LIST", 3)
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 4000)
    rows = made_up_corpus()
    assert found(spark, rows) == components(rows)


def test_repeated_and_null_ids(spark):
    text = " ".join(f"a{i}" for i in range(50))
    rows = [(None, text), (None, text), (3, text), (3, "other words"), (None, "alone here"), (7, "other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = shingle_join.similar_documents(docs).collect()
    assert sorted(((r.doc_id or 0, r.n_shingles, r.component_id) for r in got), key=str) == sorted(
        [(0, 46, 3), (0, 46, 3), (3, 46, 3), (3, 1, 3), (0, 1, None), (7, 1, 3)], key=str
    )
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0


def test_search_divides_lists_without_losing_a_set():
    rng = np.random.default_rng(1)
    base = rng.choice(10**6, 200, replace=False).astype(np.uint64)
    sets = [np.unique(np.where(rng.random(200) < rng.random() * 0.2, rng.integers(0, 10**6, 200), base).astype(np.uint64)) for _ in range(300)]
    lists = shingle_join.InvertedLists(sets)
    for query in sets[::10]:
        overlaps = [len(np.intersect1d(query, s)) for s in sets]
        near = [i for i, (s, k) in enumerate(zip(sets, overlaps)) if 100 * k >= 80 * (len(query) + len(s) - k)]
        assert lists.search(query, 80, np.ones(len(sets), bool)).tolist() == near


def test_planted_copies_of_a_table(spark, sf_small):
    got = shingle_join.run_join_similar_documents(spark, sf_small)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    assert got.count() == docs.count()
    same = docs.where("text rlike '\\\\S'").join(got, "doc_id").groupBy("text").agg(F.countDistinct("component_id").alias("n"))
    assert same.where("n > 1").count() == 0

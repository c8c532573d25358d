"""Importance resampling against a plain version of the same rules."""

import hashlib
import random
import re
import zlib
from collections import Counter
from math import floor, log

from fedledger.llm import importance_resampling as resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]], len(words)


def expected(rows, target):
    own = [features(t) for _, t in rows]
    corpus, wanted = Counter(), Counter()
    for f, _ in own:
        corpus.update(f)
    for t in target:
        wanted.update(features(t)[0])
    every, all_wanted = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: floor(1000 * log((wanted[b] + 1) * (every + 10_000) / ((corpus[b] + 1) * (all_wanted + 10_000))))
    out = {}
    for (doc_id, _), (f, n) in zip(rows, own):
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        out[doc_id] = [len(f), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), n]
    drawn = sorted((-v[2], d) for d, v in out.items() if v[3] >= 20)
    ranks = {d: i + 1 for i, (_, d) in enumerate(drawn[: 25 * len(drawn) // 100])}
    return sorted((d, *v[:3], ranks.get(d)) for d, v in out.items())


def test_draw_equals_a_plain_version(spark):
    rng = random.Random(4)
    words = [f"wörd{i}" for i in range(60)] + ["A", "b2", "x" * 300, " ", "日本"]
    rows = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.randrange(60)))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "..."), (403, "Word " * 300_000), (404, "y" * 1_000_000), (405, rows[0][1])]
    target = [" ".join(rng.choices(words[:9], k=30)) for _ in range(20)] + [None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, score int").repartition(3)
    wanted = spark.createDataFrame([("a", t) for t in target], "item_id string, text string")
    got = resampling.resample(docs, wanted)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, target)


def test_null_and_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b " * 20)] * 3 + [(1, "a b " * 20)] * 5, "doc_id long, text string")
    ranks = [r["rank"] for r in resampling.resample(docs, docs.limit(0)).collect()]
    assert sorted(filter(None, ranks)) == [1, 2]
    assert resampling.resample(docs.limit(0), docs).count() == 0


def test_crc_of_joined_strings():
    rng = random.Random(1)
    for n in (0, 1, 5, 1000, 70_000):
        a, b = rng.randbytes(9), rng.randbytes(n)
        crcs = [resampling.np.array([x], "uint32") for x in (zlib.crc32(a), zlib.crc32(b))]
        assert resampling.joined_crcs(*crcs, resampling.np.array([n]))[0] == zlib.crc32(a + b)


def test_every_document_of_a_table(spark, sf_small):
    documents, benchmark = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("documents", "benchmark"))
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    got = sorted(tuple(r) for r in resampling.run_resample_documents(spark, sf_small).collect())
    assert got == expected(rows, [r.text for r in benchmark.collect()])

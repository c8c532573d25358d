"""Sharding, vector search, web archives, toxicity and the whole pipeline."""

import base64
import gzip
import hashlib
import os
import random
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from fedledger.llm import sharding, toxicity, vector_search, warc


def test_shards_are_gapless_and_equal(spark):
    df = spark.range(1003).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.lit("x").alias("slot")).repartition(5)
    rows = sharding.shuffle_into_shards(df, 4, seed=1).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert sorted(map(len, slots.values())) == [250, 251, 251, 251]
    assert all(found == list(range(len(found))) for found in slots.values())
    assert sorted(r.doc_id or -1 for r in rows) == sorted(r.doc_id or -1 for r in df.collect())
    assert sharding.shuffle_into_shards(df.limit(0), 4).count() == 0


def test_communication_matrix_is_fair():
    sums = sum(sharding.communication_matrix([30, 50, 20], 4, seed) for seed in range(400)) / 400
    assert np.allclose(sums, np.outer([30, 50, 20], [0.25] * 4), atol=0.5)


def test_search_finds_the_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(1500, 16)) + 3 * rng.normal(size=(8, 16))[rng.integers(0, 8, 1500)]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0]), (2004, rows[0][1]), (2005, rows[0][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.search(vectors, vectors.where("vec_id % 50 = 0"), k=5).collect()
    found = hits = 0
    usable = [r for r in rows if r[0] not in (2000, 2001, 2002, 2003)]
    for query in range(0, 1500, 50):
        best = sorted((float(np.sqrt(((np.array(v) - points[query]) ** 2).sum())), i) for i, v in usable if i != query)[:5]
        mine = [(r.score, r.vec_id) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query]
        assert len(mine) == 5 and mine == sorted(mine)
        hits += len({i for _, i in mine} & {i for _, i in best})
        found += 5
    assert hits / found >= 0.9
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 0][:2] == [2004, 2005]


def test_pages_come_back_from_the_archive(spark, tmp_path):
    html = ["<p>one</p>", None, "<p>one</p>", "", "WARC/1.1\r\n\r\n", "é\r\n\r\n", "x" * 3_000_000]
    rows = [(i + 1, f"http://example.com/{i}", h, 0) for i, h in enumerate(html)] + [(9, None, "last", 0)]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string, digest int"), str(tmp_path / "w"), "2026-03-01T00:00:00Z")
    got = {r.metadata.content.decode().split("\r\n")[0]: r for r in warc.assemble_captures(warc.read_records(spark, str(tmp_path / "w"))).collect()}
    first = {}
    for page, url, text, _ in rows:
        record, payload = got[f"page-id: {page}"], (text or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        leader = first.setdefault(digest, page)
        assert (record.payload_digest, record.target_uri) == (f"sha1:{digest}", url)
        assert record.type == ("response" if leader == page else "revisit")
        assert bytes(record.content) == (payload if leader == page else b"")
        assert record.request.content.startswith(b"GET ")


def test_archives_with_a_member_for_each_record_are_read_in_full(spark, tmp_path):
    # The records are made up for the test.
    record = "WARC/1.{}\r\nwarc-type:response\r\nWARC-Record-ID: <{}>\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    texts = [random.Random(i).randbytes(size).hex() for i, size in enumerate((0, 5, 400_000, 60, 200_000, 1))]
    members = [gzip.compress(record.format(i % 2, i, len(t), t).encode()) for i, t in enumerate(texts)]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    got = {r.record_id: bytes(r.content).decode() for r in warc.read_records(spark, str(tmp_path)).collect()}
    assert got == {f"<{i}>": t for i, t in enumerate(texts)}
    with pytest.raises(ValueError, match="cut off"):
        list(warc.unzipped(b"".join(members)[:-9]))


def test_archived_pages_keep_negative_ids(spark, tmp_path):
    rows = [(-5, "u", "same"), (3, "v", "same"), (-7, "w", None), (0, None, "")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.run_archive_pages(spark, str(tmp_path)).collect()}
    assert got == {-5: (4, "response", None), 3: (4, "revisit", -5), -7: (0, "response", None), 0: (0, "revisit", -7)}


def test_toxicity_of_held_out_texts(spark):
    # Insults and filler are made up for the test.
    random.seed(2)
    filler = [f"word{i}" for i in range(400)]
    rows = []
    for i in range(600):
        text = random.choices(filler, k=40) + (random.choices(["grublet", "snorfing", "snorfed"], k=3) if i % 4 == 0 else [])
        rows.append((i, " ".join(random.sample(text, len(text))), int(i % 4 == 0)))
    rows += [(1000, None, 0), (1001, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.fit_examples(table.select("doc_id", "text"), table.where(~toxicity.held_out("doc_id")).select("doc_id", "toxic"))
    scored = table.where(toxicity.held_out("doc_id") | F.col("doc_id").isin(1000, 1001)).select("toxic", toxicity.toxicity(spark, "doc_id", "text", index)["score"].alias("score")).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) and 0 <= r.score <= 1 for r in scored)


def test_toxic_terms_may_be_commoner_without_labels(spark):
    # The insult and filler are made up for the test.
    random.seed(6)
    filler = [f"word{i}" for i in range(400)]
    rows = [(i, " ".join(random.choices(filler, k=20) + ["grublet"] * (i % 10 == 0 or i >= 400)), int(i % 10 == 0)) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.fit_examples(table.select("doc_id", "text"), table.where("doc_id < 400").select("doc_id", "toxic"))
    score = toxicity.toxicity(spark, "doc_id", "text", index)["score"]
    assert table.where("doc_id >= 400").agg(F.min(score)).first()[0] >= 0.5


def test_scores_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some words"), (None, None), (1, "other words")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 7), (None, 1), (9, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        index = toxicity.fit_examples(docs, known)
        scores = [r.s for r in docs.select(toxicity.toxicity(spark, "doc_id", "text", index)["score"].alias("s")).collect()]
        assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)


def test_texts_without_insults_have_nearest_examples(spark):
    # The insult and filler are made up for the test.
    rows = [(i, f"rare{chr(97 + i)} common " + ("grublet" if i < 5 else "fine"), int(i < 5)) for i in range(20)]
    table = spark.createDataFrame(rows + [(20, "raren", None), (21, "rareb", None)], "doc_id long, text string, toxic int")
    index = toxicity.fit_examples(table.select("doc_id", "text"), table.where("toxic is not null").select("doc_id", "toxic"))
    found = table.where("toxic is null").select("doc_id", toxicity.toxicity(spark, "doc_id", "text", index, 1).alias("found")).collect()
    assert {r.doc_id: r.found.evidence for r in found} == {20: [13], 21: [1]}


def test_block_maxima_do_not_change_the_nearest():
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{chr(97 + x % 26)}{chr(97 + x // 26)}" for x in rng.zipf(1.4, rng.integers(0, 40)) % 600) for _ in range(700)]
    counter = toxicity.TermCounter()
    counts = [counter.count(t) for t in texts]
    vocabulary = np.unique(np.concatenate([terms for terms, _ in counts]))
    idf = rng.uniform(0.1, 5, len(vocabulary))
    index = toxicity.ExampleIndex.build(np.arange(700), np.arange(700) % 2, counts, vocabulary, idf, {0: 350, 1: 350})
    vectors = np.zeros((700, len(vocabulary)))
    for row, (terms, n) in zip(vectors, counts):
        places = np.searchsorted(vocabulary, terms)
        row[places] = toxicity._unit(places, n, idf)
    assert len(index.rows) and len(index.posting_example)
    known = toxicity.TermCounter(vocabulary)
    for i, near in enumerate(index.nearest([known.count(t) for t in texts], list(range(700)), 9)):
        cosines = vectors @ vectors[i]
        cosines[i] = 0  # a text is not its own neighbour
        best = np.sort(cosines[cosines > 1e-9])[::-1][:9]
        assert np.allclose([s for s, _ in near], best, atol=1e-6) and i not in {index.ids[j] for _, j in near}


def test_pipeline_keeps_clean_documents(spark, sf_small):
    import corpus_pipeline

    out = corpus_pipeline.run(spark, sf_small)
    kept = out.count()
    assert out.columns == ["doc_id", "ids", "decoded"] and 0.5 < kept / 1000 < 1
    texts = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    whole = out.join(texts, "doc_id").where("decoded = text").count()
    assert whole > 0 and out.where("decoded is null or (decoded = '') <> (size(ids) = 0)").count() == 0


def test_stages_decide_by_text_not_by_id(spark, tmp_path):
    import corpus_pipeline

    passage = " ".join(f"item{i}" for i in range(15))
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [" ".join(f"{name}{i}" for i in range(30)) for name in ("one", "two", "three")]
    rows = [(None, clean[0]), (None, f"before {passage} after"), (7, clean[1]), (7, clean[2]), (8, clean[2]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.remove_benchmark_documents(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, left)) == sorted(str(r) for r in docs.collect() if "item3" not in (r.text or ""))
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(str(r.text) for r in left) == sorted({str(t) for _, t in rows})


def test_library_does_without_these_operators():
    code = "import sys; sys.modules['fedledger.llm'] = None; import fedledger.plans.training, fedledger.streaming"
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    subprocess.run([sys.executable, "-c", code], check=True, cwd=root)

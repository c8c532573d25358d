"""Text operators against plain Python on small, odd rows made up for the tests."""

import collections
import hashlib
import os
import random

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from fedledger.llm import bpe, decontamination, line_dedup, repeated_spans, simhash, token_files

WORDS = "alpha beta gamma delta épsilon zeta eta theta iota kappa".split()
TEXTS = [
    None, "", " ", "a", "  two  spaces ", "line\n\nbreak\r\n end ", "x" * 3000, "it's 12 o'clock now", "ÉCOLE Straße 東京 🙂🙂",
    " ".join(WORDS * 40), " ".join(WORDS * 40), " ".join(WORDS[::-1] * 30),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s") for i, t in enumerate(TEXTS)] + [(None, "no id here", "s"), (3, "a", "s")]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string")


def test_bpe_matches_tiktoken_and_decodes(spark, docs):
    path = bpe.ranks_file()
    with open(path, "rb") as file:
        ranks = bpe.parse_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.encode_round_trip(docs, bpe.BytePairCodec(spark, path)).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_token_files_hold_all_ids_in_document_order(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = token_files.library_encoder(spark, path, end_id=0)
    token_files.write_token_files(docs, encode, str(tmp_path / "ids"))
    rows = token_files.with_starts(spark.read.orc(str(tmp_path / "ids"))).orderBy("row").collect()
    assert [r.doc_id for r in rows] == sorted([r.doc_id for r in docs.collect()], key=lambda x: (x is not None, x))
    start = 0
    for r in rows:
        assert r.start == start and r.n_tokens == len(r.ids) and r.ids[-1] == 0
        start += r.n_tokens


def test_simhash_groups(spark):
    random.seed(3)
    base = " ".join(random.choice(WORDS) + str(random.randint(0, 99)) for _ in range(300))
    rows = [(5, base), (2, base.replace("alpha", "ALPHA")), (9, base + " tail"), (4, None), (7, ""), (8, "other words entirely here"), (None, base)]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = {i: simhash.simhash(t or "", 3, 42) for i, t in rows}
    assert {i: r.fingerprint for i, r in got.items()} == prints
    assert got[5].component_id == got[2].component_id == got[None].component_id == 2
    assert got[4].component_id == got[7].component_id == 4 and got[8].component_id == 8
    assert simhash.simhash("abc", 3, 42) % (1 << 64) == xxhash.xxh64_intdigest(b"abc", 42)


def test_close_pairs_are_all_pairs_within_the_distance(spark):
    random.seed(4)
    prints = [random.getrandbits(63) for _ in range(40)]
    prints += [p ^ 1 << random.randrange(62) ^ 1 << random.randrange(62) for p in prints] + [p ^ 7 for p in prints]
    got = {(r.a, r.b) for r in simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 2).collect()}
    assert got == {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2}


def test_an_edit_changes_at_most_two_bits_of_the_letter_counts(spark):
    random.seed(5)
    letters, rows = line_dedup.COUNTED_LETTERS + "é東Z", []
    for _ in range(400):
        text = "".join(random.choices(letters, k=random.randrange(1, 60)))
        at = random.randrange(len(text))
        rows.append((text, text[:at] + random.choice(["", *letters]) + text[at + random.randrange(2) :]))
    bits = F.bit_count(line_dedup.letter_counts(F.col("a")).bitwiseXOR(line_dedup.letter_counts(F.col("b"))))
    assert spark.createDataFrame(rows, "a string, b string").agg(F.max(bits)).first()[0] == 2


def test_passages_match_a_scan_of_all_windows(spark, docs):
    items = [(1, " ".join(WORDS)), (2, "A"), (3, None), (4, ""), (None, "no id"), (5, " ".join(WORDS[::-1] + WORDS[:1]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: decontamination_words(t or "")
    windows = collections.defaultdict(set)
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for at in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[at : at + n])].add(item)
    texts = {hashlib.sha256((r.text or "").encode()).hexdigest(): r.text for r in docs.collect()}
    found = decontamination.find_passages(docs, benchmark).collect()
    assert len(found) == docs.count()
    for r in found:
        w, hit, held = words(texts[r.text_key]), set(), set()
        for window, ids in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    held |= ids
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(str(i) for i in held if i is not None))


def decontamination_words(text):
    marked = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c if c > "\x7f" or c.isalnum() else " " for c in text)
    return [w for w in marked.split(" ") if w]


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
        row = new
    return row[-1]


def test_close_lines_are_all_pairs_within_the_edits(spark):
    random.seed(1)
    lines = sorted({"".join(random.choice("ab") for _ in range(random.randint(6, 9))) for _ in range(120)})
    rows = spark.createDataFrame([(x,) for x in lines], "line string").withColumn("id", F.xxhash64("line"))
    ids = {r.line: r.id for r in rows.collect()}
    got = {(frozenset((r.a, r.b)), r.edits) for r in line_dedup.close_lines(rows, 2).collect()}
    assert got == {(frozenset((ids[a], ids[b])), levenshtein(a, b)) for i, a in enumerate(lines) for b in lines[:i] if levenshtein(a, b) <= 2}


def test_repeated_lines_leave_their_first_place(spark):
    line = "this line is long enough to compare"
    rows = [(2, f"{line}\nshort\nonly here, in the second document", 1), (1, f"{line}!\nshort", 1), (3, None, 1), (4, line, 1), (5, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone int")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: f"{line}!\nshort", 2: "only here, in the second document", 3: None, 4: "", 5: ""}


def test_texts_that_share_an_id_lose_their_own_lines_only(spark):
    texts = ["seen before", "one\nseen before\ntwo", "three\nfour\nfive"]
    docs = spark.createDataFrame([(None, texts[0]), (7, texts[1]), (7, texts[2])], "doc_id long, text string")
    got = sorted(r.text for r in line_dedup.drop_repeated_lines(docs).collect())
    assert got == ["one\ntwo", "seen before", "three\nfour\nfive"]


def test_lines_go_only_beside_a_kept_line(spark):
    random.seed(8)
    base = "a line that changes step by step until nothing of it is left"
    chain = [base] + [base[:-2 * i] + "#" * 2 * i for i in range(1, 8)]
    mixed = ["".join(random.choice("ab") for _ in range(21)) for _ in range(300)]
    lines = chain + mixed + chain[2:4]
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "doc_id long, text string")
    kept = []
    for line in lines:
        if not any(levenshtein(line, k) <= 2 for k in kept):
            kept.append(line)
    got = sorted((r.doc_id, r.keep) for r in line_dedup.repeated_lines(docs).collect())
    assert [lines[i] for i, keep in got if keep] == kept and len(kept) > 10


def test_short_lines_are_compared_for_equality(spark):
    docs = spark.createDataFrame([(1, "Menu\n\nHome"), (2, "Menu\n\nHomes"), (3, "Menu"), (4, "")], "doc_id long, text string")
    got = {(r.doc_id, r.line_no): r.keep for r in line_dedup.repeated_lines(docs).collect()}
    assert got == {(1, 0): True, (1, 1): True, (1, 2): True, (2, 0): False, (2, 1): True, (2, 2): True, (3, 0): False, (4, 0): True}


def test_repeated_spans_match_a_scan_of_all_strings(spark):
    random.seed(7)
    noise = lambda n: "".join(random.choice("abcdé ") for _ in range(n))
    shared = [noise(n) for n in (25, 30, 60, 200)]
    texts = [noise(random.randint(0, 80)) + random.choice(shared) + noise(random.randint(0, 80)) for _ in range(60)] + [None, "", "aaaa" * 30, noise(19)]
    rows = list(enumerate(texts)) + [(0, texts[0]), (None, texts[1])]
    width = 20
    raw = [(i, (t or "").encode()) for i, t in rows]
    counts = collections.Counter(b[a : a + width] for _, b in raw for a in range(len(b) - width + 1))
    expected = []
    for i, b in raw:
        gone = [False] * len(b)
        for a in range(len(b) - width + 1):
            if counts[b[a : a + width]] > 1:
                gone[a : a + width] = [True] * width
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        expected.append((i, bytes(c for c, g in zip(b, gone) if not g), spans))
    got = repeated_spans.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string"), width).collect()
    assert sorted(((r.doc_id, bytes(r.kept), r.n_spans) for r in got), key=repr) == sorted(expected, key=repr)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert simhash.near_duplicates(none).count() == 0
    assert line_dedup.repeated_lines(none).count() == 0
    assert repeated_spans.remove_repeated(none).count() == 0
    assert decontamination.find_passages(none, benchmark).count() == 0
    assert {r.n_hit for r in decontamination.find_passages(docs, benchmark).collect()} == {0}

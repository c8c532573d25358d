"""Texts encoded piece by piece against whole texts, on odd strings made up for the tests."""

import os
import random

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from fedledger.llm import bpe, token_files, word_cache

PARTS = [
    " ", " ", "  ", "\n", "\n\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", " ", "　", "\x00", "\x7f", "a", "It", "'s", "'ll", "'",
    "é", "ß", "É", "×", "÷", "ª", "µ", "ñandú", "œ", "ı", "Ж", "東京", "🙂", "é", "7", "2027", "٣", "½", ".", ",", "!!", "“", "—",
    "«", "_", "’", "<|endoftext|>", "the", " of", " hand", "THE",
]


def odd_texts():
    random.seed(7)
    return [None, "", " ", "\n", *("".join(random.choices(PARTS, k=random.randrange(1, 14))) for _ in range(20_000)), None]


def library(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.mark.parametrize(
    "name, chars, pieces",
    [("byte_bpe_50k.json", 8_000_000, 800_000), ("byte_bpe_50k.json", 500, 300), ("word_bpe_49k.json", 8_000_000, 800_000)],
)
def test_pieces_have_the_ids_of_whole_texts(monkeypatch, name, chars, pieces):
    monkeypatch.setattr(word_cache, "CHUNK_CHARS", chars)
    monkeypatch.setattr(word_cache, "CACHE_PIECES", pieces)
    texts, tokenizer = odd_texts(), library(name)
    cache = token_files.piece_cache(tokenizer)
    whole = tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)
    expected = [x.ids + [5] for x in whole]
    assert cache.encode_array(pa.array(texts), (5).to_bytes(4, "little")).to_pylist() == expected
    assert cache.encode_array(pa.array(texts, pa.large_string())[3:], (5).to_bytes(4, "little")).to_pylist() == expected[3:]


@pytest.mark.parametrize("pattern", [bpe.SPLIT_PATTERN, r" ?\S+|\s"])
def test_pieces_have_the_ids_of_whole_texts_by_ranks(spark, pattern):
    with open(bpe.ranks_file(), "rb") as file:
        ranks = bpe.parse_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts()
    codec = bpe.BytePairCodec(spark, bpe.ranks_file(), pattern)
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select("n", codec.encode("text").alias("ids"))
    assert dict(rows.collect()) == {n: library.encode_ordinary(t or "") for n, t in enumerate(texts)}


def test_a_word_is_encoded_once_whatever_follows_it():
    seen = []

    def encode_new(pieces):
        seen.extend(pieces)
        return [b"\1\0\0\0"] * len(pieces)

    cache = word_cache.PieceCache(encode_new, True)
    cache.encode_array(pa.array(["a hand, a hand.\nHand", "a hand! été, été.", None]))
    cache.encode_array(pa.array(["a hand; été"]))
    assert sorted(seen) == sorted(["a", " a", " hand", ",", ".\n", "Hand", "!", " été", ".", ";"])


def test_no_texts():
    assert word_cache.PieceCache(lambda pieces: [], True).encode_array(pa.array([], pa.string())).to_pylist() == []

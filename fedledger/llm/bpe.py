"""Byte-level BPE: texts to token ids by a table of merge ranks, and back.

A piece of text starts as one token per byte.  The neighbouring pair with the
lowest rank, leftmost first, merges until no pair has a rank.  A segment tree
over the byte positions keeps that minimum at its root, so a merge costs three
point updates of logarithmic depth, also in a piece of a million letters.
Pieces of similar length share one NumPy tree layout and advance together.
"""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedledger.llm.word_cache import PieceCache
from fedledger.session import read_table, ship_library

#: How texts split into pieces before merging, for the vocabularies of ``byte_bpe_50k``.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tree leaves handled at once; bounds the memory of a batch.
BATCH_LEAVES = 1 << 20

_NO_PAIR = np.int64(1) << 62


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks by token, from a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class PairRanks:
    """Rank of the token that two neighbouring tokens merge into."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self._keys = np.array(sorted(pairs), dtype=np.int64)
        self._ranks = np.array([pairs[k] for k in self._keys.tolist()], dtype=np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged rank of each pair, or -1."""
        if not len(self._keys):
            return np.full(len(left), -1, dtype=np.int64)
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._ranks[at], -1)


def merge_pieces(tokens: np.ndarray, lengths: np.ndarray, pairs: PairRanks) -> np.ndarray:
    """Merge every row of ``tokens`` to the end.

    ``tokens`` holds the byte tokens of one piece per row, its width a power of
    two.  Returns it with merged tokens at their first byte and -1 elsewhere.
    """
    rows, width = tokens.shape
    shift = width.bit_length() - 1
    place = np.arange(width)
    live = place < lengths[:, None]
    token = np.where(live, tokens, -1).ravel()
    after = np.where(place + 1 < lengths[:, None], place + 1, width).ravel()
    before = np.broadcast_to(place - 1, (rows, width)).ravel().copy()

    def leaf(at: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = pairs.find(left, right)
        return np.where(rank >= 0, rank << shift | at, _NO_PAIR)

    tree = np.full((rows, 2 * width), _NO_PAIR, dtype=np.int64)
    row, at = np.nonzero(place + 1 < lengths[:, None])
    tree[row, width + at] = leaf(at, token[row * width + at], token[row * width + at + 1])
    level = width
    while level > 1:
        children = tree[:, level : 2 * level]
        level //= 2
        tree[:, level : 2 * level] = np.minimum(children[:, ::2], children[:, 1::2])
    tree = tree.ravel()

    row = np.arange(rows)
    while True:
        best = tree[row * 2 * width + 1]
        row, best = row[best < _NO_PAIR], best[best < _NO_PAIR]
        if not len(row):
            break
        base, at, merged = row * width, best & (width - 1), best >> shift
        gone = after[base + at]
        follow = after[base + gone]
        token[base + at] = merged
        token[base + gone] = -1
        after[base + at] = follow
        has_next = follow < width
        before[(base + follow)[has_next]] = at[has_next]
        lead = before[base + at]
        has_lead = lead >= 0

        root = row * 2 * width
        tree[root + width + gone] = _NO_PAIR
        tree[root + width + at] = _NO_PAIR
        n = has_next
        tree[(root + width + at)[n]] = leaf(at[n], merged[n], token[(base + follow)[n]])
        p = has_lead
        tree[(root + width + lead)[p]] = leaf(lead[p], token[(base + lead)[p]], merged[p])
        roots = np.concatenate([root, root, root[p]])
        node = np.concatenate([at, gone, lead[p]]) + width
        for _ in range(shift):
            node >>= 1
            tree[roots + node] = np.minimum(tree[roots + 2 * node], tree[roots + 2 * node + 1])
    return token.reshape(rows, width)


class BytePairEncoder:
    """Encodes strings by a rank table, and decodes ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._split = regex.compile(pattern)
        self._pairs = PairRanks(ranks)
        self._byte_token = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self._bytes = {rank: token for token, rank in ranks.items()}

    def encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Ids of distinct pieces, as little-endian 32-bit bytes."""
        done = {p: self._ranks[p].to_bytes(4, "little") for p in pieces if p in self._ranks}
        by_width: dict[int, list[bytes]] = {}
        for piece in pieces:
            if piece and piece not in done:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(piece)
        for width, same in by_width.items():
            step = max(1, BATCH_LEAVES // width)
            for start in range(0, len(same), step):
                part = same[start : start + step]
                lengths = np.array([len(p) for p in part])
                raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in part), dtype=np.uint8)
                merged = merge_pieces(self._byte_token[raw].reshape(len(part), width), lengths, self._pairs)
                kept = merged >= 0
                ids = merged[kept].astype("<i4").tobytes()
                ends = (np.cumsum(kept.sum(axis=1)) * 4).tolist()
                done.update((p, ids[a:b]) for p, a, b in zip(part, [0, *ends], ends))
        return done

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word or other cut of a text, its pieces merged separately."""
        plain = {w: w.encode("utf-8") for w in words if w.removeprefix(" ").isalpha()}  # one piece each
        split = {w: [p.encode("utf-8") for p in self._split.findall(w)] for w in words if w not in plain}
        ids = self.encode_pieces(list({*plain.values(), *(p for pieces in split.values() for p in pieces)}))
        return [ids[plain[w]] if w in plain else b"".join(map(ids.__getitem__, split[w])) for w in words]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self._bytes.__getitem__, ids))


_ENCODERS: dict[tuple[str, str], tuple[BytePairEncoder, PieceCache]] = {}


class BytePairCodec:
    """Column functions that encode texts and decode ids by one rank file.

    The file is read once, on the driver, and broadcast; its size does not
    depend on the data.  Python workers keep their encoder between tasks.
    """

    def __init__(self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN):
        with open(ranks_path, "rb") as file:
            content = file.read()
        ship_library(spark)
        shared = spark.sparkContext.broadcast(content)
        key = hashlib.sha1(content).hexdigest(), pattern

        def encoder() -> tuple[BytePairEncoder, PieceCache]:
            if key not in _ENCODERS:
                own = BytePairEncoder(parse_ranks(shared.value), pattern)
                _ENCODERS[key] = own, PieceCache(own.encode_words, pattern == SPLIT_PATTERN)
            return _ENCODERS[key]

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return encoder()[1].encode_array(texts)

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            return pa.array([encoder()[0].decode(x.values.to_pylist()) if x.is_valid else None for x in ids], pa.binary())

        @F.arrow_udf("ids array<int>, decoded binary")
        def round_trip(texts: pa.Array) -> pa.Array:
            own, cache = encoder()
            ids = cache.encode_array(texts)
            return pa.StructArray.from_arrays([ids, pa.array([own.decode(x.values.to_pylist()) for x in ids], pa.binary())], ["ids", "decoded"])

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column | str) -> Column:
        """Token ids of a text; a null or empty text has none."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The UTF-8 bytes that an array of ids stands for; null for null."""
        return self._decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Struct of the ``ids`` of a text and the bytes ``decoded`` from them."""
        return self._round_trip(text)


def encode_round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add ``ids`` and, decoded from them, ``decoded`` to rows with a ``text``.

    Every row is treated alone, so repeated rows and null keys are kept as they
    are.  Input columns named ``ids`` or ``decoded`` are replaced.
    """
    kept = [docs[c] for c in docs.columns if c not in ("ids", "decoded")]
    return docs.select(F.struct(*kept).alias("row"), codec.round_trip("text").alias("coded")).select("row.*", "coded.*")


def run_encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and decoded bytes of every document."""
    codec = BytePairCodec(spark, ranks_file(tokenizer_dir))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_round_trip(docs, codec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def ranks_file(tokenizer_dir: str | None = None) -> str:
    """The rank file in a tokenizer folder, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

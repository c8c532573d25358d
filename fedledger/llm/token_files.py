"""Token ids of documents as ORC files, written in document order and read back.

ORC stores integers run-length encoded in stripes that tasks read separately.
Its row indexes and Bloom filters on the document id let a reader skip stripes
that cannot hold the documents it looks for.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fedledger.llm.word_cache import PieceCache
from fedledger.session import read_table, ship_library, work_dir

#: ``monotonically_increasing_id`` keeps the partition number above this bit.
_PARTITION_BIT = 33
_CACHES: dict[str, PieceCache] = {}

#: A word that byte-level splitting leaves whole, with the space before it.
_is_word = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch


def piece_cache(tokenizer: Tokenizer) -> PieceCache:
    """Cache of the ids that a tokenizer gives to pieces of text.

    Byte-level splitting leaves a plain word whole, so the tokenizer's model
    merges it directly, in less than half the time of the full steps.  All other
    pieces, and all pieces under other rules, take the full steps.
    """
    split, merge = tokenizer.pre_tokenizer, tokenizer.model.tokenize
    byte_level = (
        isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space and tokenizer.normalizer is None
        and all(t.special for t in tokenizer.get_added_tokens_decoder().values())
    )
    latin = [c for c in map(chr, range(256)) if c == " " or _is_word(c)]
    letters = str.maketrans({c: split.pre_tokenize_str(c)[0][0] for c in latin}) if byte_level else {}

    def encode(pieces: list[str]) -> list[bytes]:
        rest = [p for p in pieces if not (byte_level and _is_word(p))]
        full = dict(zip(rest, tokenizer.encode_batch_fast(rest, add_special_tokens=False)))
        return [array("i", full[p].ids if p in full else [t.id for t in merge(p.translate(letters))]).tobytes() for p in pieces]

    return PieceCache(encode, usual_pattern=byte_level)


def library_encoder(spark: SparkSession, tokenizer_path: str, end_id: int):
    """Column function: ids by a ``tokenizers`` file, then ``end_id``.

    The file is broadcast; its size does not depend on the data.  Strings of
    special tokens are ordinary text.
    """
    with open(tokenizer_path, "rb") as file:
        content = file.read()
    ship_library(spark)
    shared = spark.sparkContext.broadcast(content)
    key = hashlib.sha1(content).hexdigest()

    def cache() -> PieceCache:
        if key not in _CACHES:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core a task
            tokenizer = Tokenizer.from_buffer(shared.value)
            tokenizer.encode_special_tokens = True

            _CACHES[key] = piece_cache(tokenizer)
        return _CACHES[key]

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return cache().encode_array(texts, end_id.to_bytes(4, "little"))

    return encode


def write_token_files(docs: DataFrame, encode, path: str) -> None:
    """Write ``row``, ``doc_id``, ``n_tokens`` and ``ids`` of every document.

    Files and rows ascend by ``doc_id``, nulls first; rows with the same id
    follow each other by a hash of their text, which also spreads an id that
    very many rows share over several files.  ``row`` numbers the rows of a
    file, with the file's number above bit 33.  Other columns are left out.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    (
        keyed.repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", encode("text").alias("ids"))
        .select("row", "doc_id", F.size("ids").alias("n_tokens"), "ids")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .orc(path)
    )


def with_starts(rows: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all documents before each row's.

    ``rows`` holds ``row`` and ``n_tokens`` as written.  Files are summed
    first; running totals then stay within a file.
    """
    rows = rows.withColumn("file", F.shiftright("row", _PARTITION_BIT))
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("inner", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(bases, "file")
        .withColumn("start", F.col("base") + F.col("inner"))
        .drop("file", "inner", "base")
    )


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    sums = (zlib.crc32(x.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes()) if x.is_valid else None for x in ids)
    return pa.array(sums, pa.int64())


def run_write_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document into token files and describe each from the files."""
    path = f"{work_dir(spark)}/token-files/{uuid.uuid4().hex}"
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_table(spark, data_dir, "documents"), library_encoder(spark, tokenizer, end_id=0), path)
    written = spark.read.orc(path).select("row", "doc_id", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
    return with_starts(written).select("doc_id", "start", F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32")

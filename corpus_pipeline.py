"""Clean a document corpus for model training, stage by stage.

Each stage takes the documents that the one before it kept.  All stages but the
last return the columns of ``documents``; the last returns their token ids and
the text decoded from these.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedledger.llm import bpe, decontamination, line_dedup, simhash, toxicity
from fedledger.session import read_table, work_dir


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that look toxic beside their nearest labelled examples.

    Every row is decided by its own text; null and repeated ids do not matter.
    """
    index = toxicity.fit_examples(docs, read_table(spark, sf_dir, "labels"))
    scored = docs.withColumn("_toxicity", toxicity.toxicity(spark, "doc_id", "text", index)["score"])
    return scored.where("_toxicity < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of texts that stand in an earlier document already."""
    return line_dedup.drop_repeated_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    A document is an id with its text: ids may be null or repeat.  Rows that repeat
    both are one document and stay together.
    """
    document = F.struct("doc_id", F.xxhash64("text").alias("text_id")).alias("doc_id")
    groups = simhash.near_duplicates(docs.select(document, "text"))
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept")).distinct()
    same = docs["doc_id"].eqNullSafe(kept["kept.doc_id"]) & (F.xxhash64(docs["text"]) == kept["kept.text_id"])
    return docs.join(kept, same, "left_semi")


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that hold a passage of a benchmark item, whatever their ids."""
    found = decontamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    tainted = found.where("n_hit > 0").select("text_key").distinct()
    return docs.join(tainted, F.sha2(F.coalesce(docs["text"], F.lit("")), 256) == tainted["text_key"], "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, and the text ``decoded`` from them."""
    codec = bpe.BytePairCodec(spark, bpe.ranks_file())
    coded = bpe.encode_round_trip(docs.select("doc_id", "text"), codec)
    return coded.select("doc_id", "ids", F.col("decoded").cast("string").alias("decoded"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_documents),
    ("byte-level bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{work_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Preparing agency shards from raw transfers.

Clean (drop rows with any missing value and labels other than 0/1), encode the
transaction type once for everybody, permute by a seeded content hash and cut
the permutation into ``k`` contiguous shards whose sizes differ by at most
one row.  The shard table is written partitioned by ``node_id`` so that every
agency reads only its own partition.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fedledger.operators.cleaning import (
    cleaning_report,
    complete_rows,
    invalid_labels,
    kept_rows,
    model_columns,
    require_label,
)
from fedledger.operators.encoding import encode_types, type_code_table
from fedledger.operators.shards import (
    approx_shards,
    bucket_bits_for,
    bucket_offsets,
    node_label,
    rank_in_buckets,
    shard_of_position,
    shard_sizes,
    shuffle_positions,
    with_shuffle_key,
)
from fedledger.schema import DEFAULT_SEED, DEFAULT_SHARDS, FEATURES, LABEL, MODEL_COLUMNS, node_name
from fedledger.session import materialize, output_dir, path_exists, read_table, table_version

log = logging.getLogger(__name__)

SHARD_COLUMNS = ("node_id", "txn_id") + MODEL_COLUMNS


def prepare_shards(
    transfers: DataFrame,
    seed: int = DEFAULT_SEED,
    k: int = DEFAULT_SHARDS,
    key_cols=("txn_id",),
    bucket_bits: int = 0,
) -> DataFrame:
    """Shard rows: node_id, the key columns and the model columns, type encoded.

    Two passes over the kept rows.  The first is one small aggregate per
    (hash bucket, type text), which gives both the bucket offsets and the
    type code table; the second ranks rows inside their bucket.  The first
    pass runs when this is called; the second when the result is used.
    """
    require_label(transfers)
    kept = kept_rows(transfers)
    keys = [c for c in key_cols if c in kept.columns]
    model = kept.select(*keys, *[c for c in MODEL_COLUMNS if c in kept.columns])
    return shard_and_encode(model, seed=seed, k=k, bucket_bits=bucket_bits)


def shard_and_encode(model: DataFrame, seed: int = DEFAULT_SEED, k: int = DEFAULT_SHARDS, bucket_bits: int = 0) -> DataFrame:
    """Cut kept rows (key columns, then model columns with the type as text)
    into ``k`` equal shards of a seeded permutation and encode the type."""
    content = model.columns
    typed = "transactionType" in content
    keyed = with_shuffle_key(model, content, seed, bucket_bits)
    # One row per (bucket, type): small, and read by both the offsets and
    # the code table, so it is computed once instead of once per branch.
    summary = materialize(
        keyed.groupBy("_b", *(["transactionType"] if typed else [])).agg(F.count(F.lit(1)).alias("_c"))
    )
    offsets = bucket_offsets(summary.groupBy("_b").agg(F.sum("_c").alias("_c")))
    ranked = rank_in_buckets(keyed, content).join(offsets, "_b")
    shard = shard_of_position(F.col("_base") + F.col("_local"), F.col("_total"), k)
    sharded = ranked.withColumn("node_id", node_label(shard))
    if typed:
        vocab = summary.select(F.col("transactionType").alias("_type_text")).distinct()
        order = Window.orderBy("_type_text")
        codes = vocab.select("_type_text", (F.row_number().over(order) - 1).cast("int").alias("_code"))
        sharded = sharded.join(codes, sharded["transactionType"] == codes["_type_text"]).withColumn(
            "transactionType", F.col("_code")
        )
    return sharded.select("node_id", *content)


def write_shards(shards: DataFrame, path: str) -> None:
    """Replace the shard table at ``path``, one partition folder per node."""
    shards.write.mode("overwrite").partitionBy("node_id").parquet(path)


def read_shards(spark: SparkSession, path: str, columns=SHARD_COLUMNS) -> DataFrame:
    """The written shard table in its column order."""
    df = spark.read.parquet(path)
    return df.select(*[c for c in columns if c in df.columns])


def shard_stats_of(shards: DataFrame, k: int = DEFAULT_SHARDS) -> DataFrame:
    """node_id, rows and frauds for every node 1..k, empty nodes included."""
    nodes = shards.sparkSession.createDataFrame([(node_name(i),) for i in range(1, k + 1)], "node_id string")
    counts = shards.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum((F.col(LABEL) == 1).cast("long")).alias("frauds")
    )
    # k rows: the node list is as long as the shard count.
    return F.broadcast(nodes).join(counts, "node_id", "left").select(
        "node_id",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("frauds", F.lit(0)).cast("long").alias("frauds"),
    )


def write_prepared(
    spark: SparkSession,
    data_dir: str,
    path: str,
    seed: int = DEFAULT_SEED,
    k: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Prepare ``data_dir``'s transfers, replace the shard table at ``path``,
    report rows and frauds per shard, and return the written table.

    Writing cuts the lineage: training passes read the table, not the shuffle.
    """
    transfers = read_table(spark, data_dir, "transfers")
    require_label(transfers)
    bits = bucket_bits_for(transfers.count())  # answered from parquet footers
    write_shards(prepare_shards(transfers, seed=seed, k=k, bucket_bits=bits), path)
    shards = read_shards(spark, path)
    report_shards(shards, k)
    return shards


def report_shards(shards: DataFrame, k: int = DEFAULT_SHARDS) -> None:
    """Log rows and frauds of every shard."""
    for r in shard_stats_of(shards, k).orderBy("node_id").collect():
        log.info("%s: %d rows, %d frauds", r.node_id, r.rows, r.frauds)


def shard_table_path(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, k: int = DEFAULT_SHARDS
) -> str:
    """Where the shard table of the present ``transfers`` files lies: changed
    files have a table of their own."""
    version = table_version(spark, data_dir, "transfers")
    return output_dir(spark, data_dir, f"shards_s{seed}_k{k}/{version}")


def prepared_shards(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, k: int = DEFAULT_SHARDS
) -> DataFrame:
    """The shard table of ``data_dir``, prepared first only when no complete
    table of its present ``transfers`` files is there."""
    path = shard_table_path(spark, data_dir, seed, k)
    if path_exists(spark, f"{path}/_SUCCESS"):
        return read_shards(spark, path)
    return write_prepared(spark, data_dir, path, seed, k)


def _transfers(spark, data_dir):
    return read_table(spark, data_dir, "transfers")


def run_prepare_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three seed-42 agency shards, replacing the earlier table."""
    return write_prepared(spark, data_dir, shard_table_path(spark, data_dir))


def run_shard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and frauds per written shard."""
    return shard_stats_of(prepared_shards(spark, data_dir))


def run_complete_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without any missing value: the key and the seven model columns."""
    df = complete_rows(_transfers(spark, data_dir))
    return model_columns(df, "txn_id")


def run_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column and the totals of cleaning."""
    return cleaning_report(_transfers(spark, data_dir))


def run_invalid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows with a label other than 0 and 1."""
    return invalid_labels(_transfers(spark, data_dir)).select("txn_id", LABEL)


def run_transaction_type_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code table of the transaction type over the kept rows."""
    return type_code_table(kept_rows(_transfers(spark, data_dir)))


def run_shuffle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every kept row in the seed-42 permutation."""
    transfers = _transfers(spark, data_dir)
    kept = kept_rows(transfers).select("txn_id", *MODEL_COLUMNS)
    bits = bucket_bits_for(transfers.count())
    return shuffle_positions(kept, kept.columns, seed=DEFAULT_SEED, bucket_bits=bits).select("txn_id", "position")


def run_shard_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each of the three shards receives under the equal split."""
    total = kept_rows(_transfers(spark, data_dir)).agg(F.count(F.lit(1)).alias("n"))
    return shard_sizes(total, DEFAULT_SHARDS)


def run_approx_equal_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash-split shards: no ordering at all, sizes within a few sqrt(N)."""
    transfers = _transfers(spark, data_dir)
    kept = kept_rows(transfers)
    model = kept.select("txn_id", *MODEL_COLUMNS)
    split = approx_shards(model, model.columns, seed=DEFAULT_SEED, k=DEFAULT_SHARDS)
    return encode_types(split, type_code_table(kept)).select(*SHARD_COLUMNS)


def run_transfer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered feature vector and label of every shard row."""
    shards = prepared_shards(spark, data_dir)
    return shards.select(
        "node_id",
        "txn_id",
        F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("features"),
        F.col(LABEL).alias("label"),
    )


def fraud_by_type(transfers: DataFrame) -> DataFrame:
    """Label profile per raw type text, null type as its own group."""
    label = F.col(LABEL)
    prof = transfers.groupBy(F.col("transactionType").alias("transaction_type")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(label.isin(0, 1).cast("long")).alias("labelled"),
        F.sum((label == 1).cast("long")).alias("frauds"),
    )
    return prof.select(
        "transaction_type",
        F.col("rows").cast("long"),
        F.coalesce("labelled", F.lit(0)).cast("long").alias("labelled"),
        F.coalesce("frauds", F.lit(0)).cast("long").alias("frauds"),
        F.when(F.col("labelled") > 0, F.col("frauds") / F.col("labelled")).alias("fraud_rate"),
    )


def fraud_by_step(kept: DataFrame) -> DataFrame:
    """Hourly rows, frauds, amount and fraud amount of kept rows."""
    fraud = F.col(LABEL) == 1
    return kept.groupBy("step").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum(fraud.cast("long")).cast("long").alias("frauds"),
        F.sum("amount").alias("amount_total"),
        F.sum(F.when(fraud, F.col("amount")).otherwise(F.lit(0.0))).alias("fraud_amount"),
    )


def run_fraud_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, labelled rows, frauds and fraud rate per raw type text."""
    return fraud_by_type(_transfers(spark, data_dir))


def run_fraud_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly fraud series over the kept rows."""
    return fraud_by_step(kept_rows(_transfers(spark, data_dir)))



# Reference SQL (DuckDB) for the results that do not depend on the shuffle.
KEPT_TRANSFER_CONDITION = """
    txn_id IS NOT NULL AND step IS NOT NULL AND transactionType IS NOT NULL
    AND amount IS NOT NULL AND NOT isnan(amount) AND initiator IS NOT NULL
    AND oldBalInitiator IS NOT NULL AND NOT isnan(oldBalInitiator)
    AND newBalInitiator IS NOT NULL AND NOT isnan(newBalInitiator)
    AND recipient IS NOT NULL
    AND oldBalRecipient IS NOT NULL AND NOT isnan(oldBalRecipient)
    AND newBalRecipient IS NOT NULL AND NOT isnan(newBalRecipient)
    AND isFraud IS NOT NULL AND channel IS NOT NULL AND memo IS NOT NULL
"""

COMPLETE_TRANSFERS_SQL = f"""
SELECT txn_id, transactionType, amount, oldBalInitiator, newBalInitiator,
       oldBalRecipient, newBalRecipient, isFraud
FROM transfers WHERE {KEPT_TRANSFER_CONDITION}
"""

INVALID_LABELS_SQL = f"""
SELECT txn_id, isFraud FROM transfers
WHERE {KEPT_TRANSFER_CONDITION} AND isFraud NOT IN (0, 1)
"""

_MISSING_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS ord, count(*) FILTER (WHERE {c} IS NULL{nan}) AS missing_rows FROM transfers"
    for i, (c, nan) in enumerate(
        [
            ("txn_id", ""),
            ("step", ""),
            ("transactionType", ""),
            ("amount", " OR isnan(amount)"),
            ("initiator", ""),
            ("oldBalInitiator", " OR isnan(oldBalInitiator)"),
            ("newBalInitiator", " OR isnan(newBalInitiator)"),
            ("recipient", ""),
            ("oldBalRecipient", " OR isnan(oldBalRecipient)"),
            ("newBalRecipient", " OR isnan(newBalRecipient)"),
            ("isFraud", ""),
            ("channel", ""),
            ("memo", ""),
        ]
    )
)

CLEANING_REPORT_SQL = f"""
WITH flagged AS (SELECT isFraud, coalesce({KEPT_TRANSFER_CONDITION}, false) AS ok FROM transfers),
totals AS (
  SELECT count(*) AS rows_in,
         count(*) FILTER (WHERE NOT ok) AS rows_dropped,
         count(*) FILTER (WHERE ok AND isFraud NOT IN (0, 1)) AS bad_labels
  FROM flagged),
missing AS ({_MISSING_COUNTS})
SELECT column_name, CAST(missing_rows AS BIGINT) AS missing_rows, CAST(rows_in AS BIGINT) AS rows_in,
       CAST(rows_dropped AS BIGINT) AS rows_dropped, CAST(bad_labels AS BIGINT) AS bad_labels
FROM missing, totals
"""

TRANSACTION_TYPE_CODES_SQL = f"""
SELECT transactionType AS transaction_type,
       CAST(row_number() OVER (ORDER BY transactionType) - 1 AS INTEGER) AS code,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE isFraud = 1) AS BIGINT) AS frauds
FROM transfers WHERE {KEPT_TRANSFER_CONDITION} AND isFraud IN (0, 1)
GROUP BY transactionType
"""

SHARD_SIZES_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM transfers WHERE {KEPT_TRANSFER_CONDITION} AND isFraud IN (0, 1))
SELECT 'Agency_' || CAST(s AS VARCHAR) AS node_id,
       CAST(n // 3 + CASE WHEN s <= n % 3 THEN 1 ELSE 0 END AS BIGINT) AS rows
FROM n, range(1, 4) AS r(s)
"""

FRAUD_BY_TYPE_SQL = """
SELECT transactionType AS transaction_type,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE isFraud IN (0, 1)) AS BIGINT) AS labelled,
       CAST(count(*) FILTER (WHERE isFraud = 1) AS BIGINT) AS frauds,
       CASE WHEN count(*) FILTER (WHERE isFraud IN (0, 1)) > 0
            THEN count(*) FILTER (WHERE isFraud = 1) / count(*) FILTER (WHERE isFraud IN (0, 1)) END
            AS fraud_rate
FROM transfers GROUP BY transactionType
"""

FRAUD_BY_STEP_SQL = f"""
SELECT step, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE isFraud = 1) AS BIGINT) AS frauds,
       sum(amount) AS amount_total,
       coalesce(sum(amount) FILTER (WHERE isFraud = 1), 0.0) AS fraud_amount
FROM transfers WHERE {KEPT_TRANSFER_CONDITION} AND isFraud IN (0, 1)
GROUP BY step
"""

"""Shard preparation: exact sizes, disjoint complete shards, reproducibility."""

import pytest
from pyspark.sql import functions as F

from fedledger.operators.cleaning import kept_rows
from fedledger.operators.encoding import encode_types, type_code_table
from fedledger.operators.shards import equal_shards, shuffle_positions
from fedledger.plans import csv_prep, prepare
from fedledger.schema import MODEL_COLUMNS


def _sizes(df):
    return {r.node_id: r["count"] for r in df.groupBy("node_id").count().collect()}


@pytest.mark.parametrize("n,expected", [(10, [4, 3, 3]), (11, [4, 4, 3]), (2, [1, 1, 0])])
def test_equal_split_sizes(spark, n, expected):
    df = spark.range(n).select(F.col("id").alias("txn_id"), (F.col("id") * 7).alias("v"))
    sizes = _sizes(equal_shards(df, ["txn_id", "v"], seed=42, k=3, bucket_bits=2))
    assert [sizes.get(f"Agency_{i}", 0) for i in (1, 2, 3)] == expected


def test_positions_ignore_partitioning(spark):
    df = spark.range(5000).select(F.col("id").alias("txn_id"), (F.col("id") % 13).alias("v"))
    one = shuffle_positions(df.coalesce(1), ["txn_id", "v"], bucket_bits=3)
    seven = shuffle_positions(df.repartition(7), ["txn_id", "v"], bucket_bits=3)
    a = {r.txn_id: r.position for r in one.collect()}
    b = {r.txn_id: r.position for r in seven.collect()}
    assert a == b
    assert sorted(a.values()) == list(range(5000))
    other = {r.txn_id: r.position for r in shuffle_positions(df, ["txn_id", "v"], seed=7).collect()}
    assert other != a


def test_type_codes_use_kept_rows_only(spark):
    # Rows made up for the test: DEBIT appears only on a row without a label.
    rows = [(1, "TRANSFER", 0), (2, "TRANSFER", 1), (3, "CASH_IN", 0), (4, "DEBIT", None)]
    df = spark.createDataFrame(rows, "txn_id bigint, transactionType string, isFraud int")
    kept = kept_rows(df)
    codes = {r.transaction_type: r.code for r in type_code_table(kept).collect()}
    assert codes == {"CASH_IN": 0, "TRANSFER": 1}
    encoded = {r.txn_id: r.transactionType for r in encode_types(kept, type_code_table(kept)).collect()}
    assert encoded == {1: 1, 2: 1, 3: 0}


def test_missing_label_fails_before_writing(spark, sf_small):
    no_label = spark.read.parquet(f"{sf_small}/transfers.parquet").drop("isFraud")
    with pytest.raises(ValueError):
        prepare.prepare_shards(no_label)


def test_prepared_shards_are_exact_disjoint_and_complete(spark, sf_small):
    shards = prepare.run_prepare_shards(spark, sf_small)
    assert shards.columns == list(prepare.SHARD_COLUMNS)
    transfers = spark.read.parquet(f"{sf_small}/transfers.parquet")
    kept = kept_rows(transfers)
    n = kept.count()
    q, r = divmod(n, 3)
    sizes = _sizes(shards)
    assert [sizes[f"Agency_{i}"] for i in (1, 2, 3)] == [q + (1 if i <= r else 0) for i in (1, 2, 3)]
    # Every kept row exactly once per copy: compare multisets of the unencoded content.
    codes = {r.transaction_type: r.code for r in type_code_table(kept).collect()}
    want = sorted(
        (x.txn_id, codes[x.transactionType], *[x[c] for c in MODEL_COLUMNS[1:]])
        for x in kept.select("txn_id", *MODEL_COLUMNS).collect()
    )
    got = sorted(tuple(x) for x in shards.select("txn_id", *MODEL_COLUMNS).collect())
    assert got == want
    stats = {x.node_id: (x.rows, x.frauds) for x in prepare.run_shard_stats(spark, sf_small).collect()}
    assert sum(v[1] for v in stats.values()) == kept.where("isFraud = 1").count()
    # Same seed, same rows: the same shards, whatever the partitioning or bucketing.
    again = prepare.prepare_shards(transfers.repartition(5), bucket_bits=4)
    first = {(x.txn_id, x.node_id) for x in shards.select("txn_id", "node_id").collect()}
    assert {(x.txn_id, x.node_id) for x in again.select("txn_id", "node_id").collect()} == first


def test_approx_shards_within_bound(spark, sf_small):
    split = prepare.run_approx_equal_shards(spark, sf_small)
    n = split.count()
    bound = max(0.005 * n / 3, 4 * n**0.5)
    for size in _sizes(split).values():
        assert abs(size - n / 3) <= bound


def test_csv_shards(spark, odd_dir):
    shards = csv_prep.run_prepare_shards_from_csv(spark, odd_dir)
    n = shards.count()
    q, r = divmod(n, 3)
    sizes = _sizes(shards)
    assert sorted(sizes.values(), reverse=True) == [q + (1 if i < r else 0) for i in range(3)]
    assert shards.select("file_name", "line_no").distinct().count() == n


def test_approx_shards_ignore_partitioning(spark, sf_small):
    from fedledger.operators.shards import approx_shards

    kept = kept_rows(spark.read.parquet(f"{sf_small}/transfers.parquet")).select("txn_id", *MODEL_COLUMNS)
    a = approx_shards(kept.coalesce(1), kept.columns)
    b = approx_shards(kept.repartition(7, "amount"), kept.columns)
    assert sorted(map(tuple, a.select("txn_id", "node_id").collect())) == sorted(
        map(tuple, b.select("txn_id", "node_id").collect())
    )

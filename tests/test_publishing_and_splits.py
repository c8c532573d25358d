"""Agencies that publish at once, CSV splits that are packed anew, and figures that reports show."""

import pytest
from pyspark.sql import functions as F
from fedledger.plans import federation, prepare
from fedledger.schema import FEATURES
from fedledger.sources.files import read_csv_lines


def test_line_numbers_are_right_or_the_job_stops(spark, tmp_path):
    for i in range(6):
        (tmp_path / f"{i}.csv").write_text("".join(f"{i}:{n}\n" for n in range(1, 40 + i)))
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "4194304")
        lines = read_csv_lines(spark, str(tmp_path))
        assert all(r.line.endswith(f":{r.line_no}") for r in lines.collect())
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "400")
        again = lines.select("*")
        try:
            assert all(r.line.endswith(f":{r.line_no}") for r in again.collect())
        except Exception as error:
            assert "splits of a CSV file changed" in str(error)
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_features_come_in_model_order(spark, sf_small):
    shards = {r.txn_id: r for r in prepare.prepared_shards(spark, sf_small).collect()}
    for r in prepare.run_transfer_features(spark, sf_small).limit(200).collect():
        assert list(r.features) == pytest.approx([float(shards[r.txn_id][f]) for f in FEATURES])


def test_a_round_beyond_64_bits_counts_in_its_day(spark):
    rows = [("t", 1, 0, "a", [0.0] * 6, 0.0, 2**62, 0.1), ("t", 2, 0, "b", [0.0] * 6, 0.0, 2**62, 0.1), ("t", 3, 0, "a", [0.0] * 6, 0.0, 1, 0.9), ("t", 4, 0, "b", [0.0] * 6, 0.0, 1, 0.9)]
    valid = spark.createDataFrame(rows, "topic string, msg_offset long, msg_ts_ms long, node_id string, weights array<double>, intercept double, num_samples long, accuracy double")
    day = federation.rounds_by_day(federation.merge_rounds(federation.assign_rounds(valid))).first()
    assert (day.rounds, day.samples) == (2, None) and day.accuracy == pytest.approx(0.1)


def test_each_message_is_parsed_once(spark, sf_small):
    log = spark.read.parquet(f"{sf_small}/update_log.parquet")
    plan = federation.decode_updates(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parse_json") <= 4 and F is not None

"""Reading CSV drops and history documents from files."""

import json

from fedledger.sources.csv_lines import csv_rejects, scan_transfer_csv
from fedledger.sources.files import read_csv_lines
from fedledger.sources.transfer_file import import_transfer_file


def test_csv_files_bind_by_their_own_header(spark, tmp_path):
    # Two drop files made up for the test, with different column orders.
    (tmp_path / "a.csv").write_text(
        "transactionType,amount,oldBalInitiator,newBalInitiator,oldBalRecipient,newBalRecipient,isFraud\n"
        "PAYMENT,10.5,100,89.5,0,0,0\n"
        "\n"
        "TRANSFER,NA,1,2,3,4,1.0\n"
        "DEBIT,1,2,3,4,5\n"
    )
    (tmp_path / "b.csv").write_text(
        "isFraud,newBalRecipient,oldBalRecipient,newBalInitiator,oldBalInitiator,amount,transactionType,channel\r\n"
        "1,4,3,2,1,7.25,CASH_OUT,APP\r\n"
        "x,4,3,2,1,7.25,CASH_OUT,APP\r\n"
    )
    lines = read_csv_lines(spark, str(tmp_path))
    rows = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r for r in scan_transfer_csv(lines).collect()}
    assert rows[("a.csv", 2)].amount == 10.5 and rows[("a.csv", 2)].isFraud == 0
    assert rows[("a.csv", 4)].amount is None and rows[("a.csv", 4)].isFraud == 1
    assert rows[("b.csv", 2)].transactionType == "CASH_OUT" and rows[("b.csv", 2)].channel == "APP"
    assert rows[("b.csv", 2)].amount == 7.25 and rows[("b.csv", 2)].isFraud == 1
    rejected = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.reason for r in csv_rejects(lines).collect()}
    assert rejected == {("a.csv", 5): "field_count", ("b.csv", 3): "bad_value"}


def test_lines_keep_their_numbers_however_files_are_cut(spark, tmp_path):
    # Lines of very different lengths, made up for the test.
    want = {}
    for name, end in (("a.csv", "\n"), ("b.csv", "\r\n")):
        lines = [f"{name} {i} " + "x" * (i * 37 % 400) if i % 11 else "" for i in range(3000)]
        (tmp_path / name).write_bytes(end.join(lines).encode())
        want |= {(name, i + 1): line for i, line in enumerate(lines)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        read = read_csv_lines(spark, str(tmp_path))
        assert read.rdd.getNumPartitions() > 10
        got = [((r.file_name.rsplit("/", 1)[-1], r.line_no), r.line) for r in read.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(want) and dict(got) == want


def test_quoted_transfer_file(spark, tmp_path):
    # Transfers made up for the test, columns in an order of their own.
    (tmp_path / "all.csv").write_text(
        "memo,txn_id,amount,isFraud\n"
        '" a ""b"", c ",7,0.1,1\n'
        '"NA",8,,0\n'
        "short,9\n"
        "x,ten,1,0\n"
    )
    rows = import_transfer_file(spark, str(tmp_path / "all.csv"), str(tmp_path / "rejects")).collect()
    assert [(r.line_no, r.txn_id, r.amount, r.isFraud, r.memo, r.step) for r in sorted(rows)] == [
        (2, 7, 0.1, 1, ' a "b", c ', None),
        (3, 8, None, 0, None, None),
    ]
    rejects = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert sorted(map(tuple, rejects)) == [(4, "field_count"), (5, "bad_value")]


def test_imported_rows_are_not_parsed_again(spark, tmp_path):
    # Transfers made up for the test.
    (tmp_path / "all.csv").write_text("txn_id,amount\n1,2.5\n2,3.5\nx,1\n")
    rows = import_transfer_file(spark, str(tmp_path / "all.csv"), str(tmp_path / "rejects"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "reason" in plan and "from_csv" not in plan
    assert sorted((r.line_no, r.txn_id, r.amount) for r in rows.collect()) == [(2, 1, 2.5), (3, 2, 3.5)]

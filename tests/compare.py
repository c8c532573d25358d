"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb

TABLES = ("transfers", "transfer_csv_lines", "update_log", "history_files")


def duckdb_result(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(rows, digits=12):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 12):
    """Same columns, same multiset of rows (doubles to ``digits`` digits)."""
    cols, expected = duckdb_result(data_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    want = rows_of(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:3]

"""Shard preparation straight from raw agency CSV files.

Lines are parsed by their own file's header (``fedledger.sources.csv_lines``);
files without a label column and lines that do not parse are quarantined,
with the reason, instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fedledger.operators.shards import bucket_bits_for
from fedledger.plans.prepare import report_shards, shard_and_encode, write_shards
from fedledger.schema import DEFAULT_SEED, DEFAULT_SHARDS, MODEL_COLUMNS
from fedledger.session import materialize, output_dir, read_table
from fedledger.sources.csv_lines import (
    MISSING_TOKENS,
    accepted_lines,
    csv_file_check,
    csv_rejects,
    kept_parsed_rows,
    parse_lines,
    rejected_lines,
    unlabelled_files,
)

CSV_SHARD_COLUMNS = ("node_id", "file_name", "line_no") + MODEL_COLUMNS


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "transfer_csv_lines")


def quarantine(parsed: DataFrame, lines: DataFrame, path: str) -> None:
    """Replace the quarantine tables: rejected lines and unlabelled files."""
    rejected_lines(parsed).write.mode("overwrite").parquet(f"{path}/lines")
    unlabelled_files(lines).write.mode("overwrite").parquet(f"{path}/files")


def prepare_shards_from_parsed(
    parsed: DataFrame, seed: int = DEFAULT_SEED, k: int = DEFAULT_SHARDS, bucket_bits: int = 0
) -> DataFrame:
    """Shard rows of the kept CSV lines, keyed by file_name and line_no."""
    model = kept_parsed_rows(parsed).select("file_name", "line_no", *MODEL_COLUMNS)
    return shard_and_encode(model, seed=seed, k=k, bucket_bits=bucket_bits).select(*CSV_SHARD_COLUMNS)


def run_scan_transfer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every accepted CSV line; rejects go to quarantine."""
    parsed = materialize(parse_lines(_lines(spark, data_dir)))
    rejected_lines(parsed).write.mode("overwrite").parquet(output_dir(spark, data_dir, "csv_quarantine/lines"))
    return accepted_lines(parsed)


def run_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected CSV lines with their reason."""
    return csv_rejects(_lines(spark, data_dir))


def run_csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header and parse check of every CSV file."""
    return csv_file_check(_lines(spark, data_dir))


def run_prepare_shards_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three shards prepared from the raw CSV files."""
    lines = _lines(spark, data_dir)
    parsed = materialize(parse_lines(lines))
    quarantine(parsed, lines, output_dir(spark, data_dir, "csv_quarantine"))
    path = output_dir(spark, data_dir, "csv_shards")
    bits = bucket_bits_for(lines.count())  # answered from parquet footers
    write_shards(prepare_shards_from_parsed(parsed, bucket_bits=bits), path)
    shards = spark.read.parquet(path).select(*CSV_SHARD_COLUMNS)
    report_shards(shards)
    return shards




# Reference SQL (DuckDB): the same parse written against the lines table.
_CSV_TOKENS = ", ".join(
    f"'{t}'" for t in MISSING_TOKENS
)
_CSV_TYPES = (
    ("step", "int"), ("transactionType", "string"), ("amount", "double"), ("initiator", "string"),
    ("oldBalInitiator", "double"), ("newBalInitiator", "double"), ("recipient", "string"),
    ("oldBalRecipient", "double"), ("newBalRecipient", "double"), ("isFraud", "int"), ("channel", "string"),
)


def _raw(c):
    return (
        f"CASE WHEN len(f) = len(header) AND list_position(header, '{c}') IS NOT NULL "
        f"AND f[list_position(header, '{c}')] NOT IN ({_CSV_TOKENS}) "
        f"THEN f[list_position(header, '{c}')] END"
    )


def _typed(c, kind):
    raw = f"r_{c}"
    if kind == "double":
        return (
            f"CASE WHEN regexp_full_match({raw}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
            f"OR regexp_full_match(lower({raw}), '[+-]?(inf|infinity)') THEN TRY_CAST({raw} AS DOUBLE) END"
        )
    if kind == "int":
        return (
            f"CASE WHEN regexp_full_match({raw}, '[+-]?\\d+(\\.0*)?') "
            f"THEN TRY_CAST(regexp_extract({raw}, '^([+-]?\\d+)', 1) AS INTEGER) END"
        )
    return raw


PARSED_CSV_LINES_CTE = f"""
WITH heads AS (
  SELECT file_name, string_split(line, ',') AS header FROM transfer_csv_lines WHERE line_no = 1),
split AS (
  SELECT l.file_name, l.line_no, string_split(l.line, ',') AS f, h.header
  FROM transfer_csv_lines l JOIN heads h USING (file_name)
  WHERE l.line_no > 1 AND l.line <> ''),
cells AS (
  SELECT file_name, line_no, len(f) = len(header) AS width_ok,
         {", ".join(_raw(c) + " AS r_" + c for c, _ in _CSV_TYPES)}
  FROM split),
typed AS (
  SELECT file_name, line_no, width_ok, r_isFraud,
         {", ".join(_typed(c, k) + " AS " + c for c, k in _CSV_TYPES)},
         {" OR ".join(f"(r_{c} IS NOT NULL AND ({_typed(c, k)}) IS NULL)" for c, k in _CSV_TYPES if k != "string")}
           AS any_bad
  FROM cells),
parsed AS (
  SELECT *, CASE WHEN NOT width_ok THEN 'field_count' WHEN any_bad THEN 'bad_value' END AS reason FROM typed)
"""

SCAN_TRANSFER_CSV_SQL = PARSED_CSV_LINES_CTE + f"""
SELECT file_name, line_no, {", ".join(c for c, _ in _CSV_TYPES)} FROM parsed WHERE reason IS NULL
"""

CSV_REJECTS_SQL = PARSED_CSV_LINES_CTE + """
SELECT file_name, line_no, reason FROM parsed WHERE reason IS NOT NULL
"""

CSV_FILE_CHECK_SQL = PARSED_CSV_LINES_CTE + """
, per_file AS (
  SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_lines,
         coalesce(bool_or(reason IS NULL AND contains(r_isFraud, '.')), false) AS label_as_decimal
  FROM parsed GROUP BY file_name)
SELECT h.file_name, h.header AS header_columns, list_contains(h.header, 'isFraud') AS has_label,
       list_filter(['transactionType', 'amount', 'oldBalInitiator', 'newBalInitiator', 'oldBalRecipient',
                    'newBalRecipient'], lambda x: NOT list_contains(h.header, x)) AS missing_features,
       CAST(coalesce(p.data_lines, 0) AS BIGINT) AS data_lines,
       CAST(coalesce(p.rejected_lines, 0) AS BIGINT) AS rejected_lines,
       coalesce(p.label_as_decimal, false) AS label_as_decimal
FROM heads h LEFT JOIN per_file p USING (file_name)
"""

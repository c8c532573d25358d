"""Raw agency CSV files, one row per line, parsed by their own headers.

Line 1 of every file names its columns in any order.  The header is split
once per file and turned into one column index per known column; data lines
then pick their cells by index, so binding is by name with no per-line
lookup.  The per-file header table is as small as the file count and is
joined to the lines (broadcast when AQE sees it is small).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fedledger.schema import CSV_COLUMNS, FEATURES, LABEL
from fedledger.session import broadcast_if_small

# Cells that mean "no value", as pandas' CSV reader treats them.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_DOUBLE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$|^[+-]?(?i:inf|infinity)$"
_INTEGER = r"^[+-]?\d+(\.0*)?$"
TYPED = dict(CSV_COLUMNS)


def file_headers(lines: DataFrame) -> DataFrame:
    """file_name, header (array of names), n_fields and one ``_ix_<col>``
    1-based index per known column (0 when the file lacks it)."""
    head = lines.where(F.col("line_no") == 1).select(
        "file_name", F.split(F.col("line"), ",", -1).alias("header")
    )
    return head.select(
        "file_name",
        "header",
        F.size("header").alias("n_fields"),
        *[F.array_position("header", c).cast("int").alias(f"_ix_{c}") for c, _ in CSV_COLUMNS],
    )


def typed_cell(cell: Column, kind: str) -> Column:
    """Typed value of a raw cell, null when it does not parse."""
    if kind == "double":
        return F.when(cell.rlike(_DOUBLE), cell.try_cast("double"))
    if kind in ("int", "long"):
        return F.when(cell.rlike(_INTEGER), F.regexp_extract(cell, r"^([+-]?\d+)", 1).try_cast(kind))
    return cell


def parse_lines(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Every non-empty data line with its typed cells and its fate.  ``heads``
    may pass the ``file_headers`` of the lines when the caller has them.

    Columns: file_name, line_no, the eleven typed columns, ``has_<col>`` flags
    telling which columns the file declares, ``label_text`` (the raw label
    cell) and ``reason`` (null when the line is accepted, else
    'field_count' or 'bad_value').  Each step is its own projection over the
    previous one's columns, so no cell expression is repeated.
    """
    heads = file_headers(lines) if heads is None else heads
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    split = data.join(heads, "file_name").select(
        "file_name",
        "line_no",
        "n_fields",
        F.split(F.col("line"), ",", -1).alias("_fields"),
        *[F.col(f"_ix_{c}") for c, _ in CSV_COLUMNS],
    ).withColumn("_width_ok", F.size("_fields") == F.col("n_fields"))
    cells = split.select(
        "file_name",
        "line_no",
        "_width_ok",
        *[(F.col(f"_ix_{c}") > 0).alias(f"has_{c}") for c, _ in CSV_COLUMNS],
        *[
            F.when(F.col("_width_ok") & (F.col(f"_ix_{c}") > 0), F.element_at("_fields", F.greatest(F.col(f"_ix_{c}"), F.lit(1))))
            .alias(f"_cell_{c}")
            for c, _ in CSV_COLUMNS
        ],
    )
    flags = [f"has_{c}" for c, _ in CSV_COLUMNS]
    raws = cells.select(
        "file_name",
        "line_no",
        "_width_ok",
        *flags,
        *[
            F.when(~F.col(f"_cell_{c}").isin(*MISSING_TOKENS), F.col(f"_cell_{c}")).alias(f"_raw_{c}")
            for c, _ in CSV_COLUMNS
        ],
    )
    typed = raws.select(
        "file_name",
        "line_no",
        "_width_ok",
        *flags,
        F.col(f"_raw_{LABEL}").alias("label_text"),
        *[F.col(f"_raw_{c}") for c, k in CSV_COLUMNS if k != "string"],
        *[typed_cell(F.col(f"_raw_{c}"), k).alias(c) for c, k in CSV_COLUMNS],
    )
    bad = [F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull() for c, k in CSV_COLUMNS if k != "string"]
    any_bad = reduce(lambda a, b: a | b, bad)
    reason = F.when(~F.col("_width_ok"), F.lit("field_count")).when(any_bad, F.lit("bad_value"))
    return typed.select(
        "file_name", "line_no", *[c for c, _ in CSV_COLUMNS], *flags, "label_text", reason.alias("reason")
    )


OUTPUT = ("file_name", "line_no") + tuple(c for c, _ in CSV_COLUMNS)


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Typed rows of the accepted lines of ``parse_lines``."""
    return parsed.where(F.col("reason").isNull()).select(*OUTPUT)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """file_name, line_no, reason of the rejected lines of ``parse_lines``."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def scan_transfer_csv(lines: DataFrame) -> DataFrame:
    """Accepted data lines as typed transfer rows; absent columns are null."""
    return accepted_lines(parse_lines(lines))


def csv_rejects(lines: DataFrame) -> DataFrame:
    """file_name, line_no, reason of every rejected data line."""
    return rejected_lines(parse_lines(lines))


def csv_file_check(lines: DataFrame) -> DataFrame:
    """One validation row per file: header, label presence, missing features,
    data and rejected line counts, and whether labels are written as decimals.

    The headers are broadcast when they are few, so lines are counted where they
    are read and no file, however long, is gathered in one task."""
    heads = broadcast_if_small(file_headers(lines))
    parsed = parse_lines(lines, heads)
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.sum(F.col("reason").isNotNull().cast("long")).alias("rejected_lines"),
        F.max(F.col("reason").isNull() & F.col("label_text").contains(".")).alias("label_as_decimal"),
    )
    wanted = F.array(*[F.lit(f) for f in FEATURES])
    return heads.join(per_file, "file_name", "left").select(
        "file_name",
        F.col("header").alias("header_columns"),
        F.array_contains("header", LABEL).alias("has_label"),
        F.filter(wanted, lambda f: ~F.array_contains(F.col("header"), f)).alias("missing_features"),
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce("rejected_lines", F.lit(0)).cast("long").alias("rejected_lines"),
        F.coalesce("label_as_decimal", F.lit(False)).alias("label_as_decimal"),
    )


def unlabelled_files(lines: DataFrame) -> DataFrame:
    """Files whose header lacks the label: they are quarantined whole."""
    return file_headers(lines).where(F.col(f"_ix_{LABEL}") == 0).select(
        "file_name", F.lit("no_label").alias("reason")
    )


def kept_csv_rows(lines: DataFrame) -> DataFrame:
    """Accepted rows of labelled files with every declared column present and
    a label of 0 or 1."""
    return kept_parsed_rows(parse_lines(lines))


def kept_parsed_rows(parsed: DataFrame) -> DataFrame:
    """``kept_csv_rows`` of lines already run through ``parse_lines``."""
    parsed = parsed.where(F.col("reason").isNull() & F.col(f"has_{LABEL}"))
    complete = reduce(
        lambda a, b: a & b,
        [~F.col(f"has_{c}") | (F.col(c).isNotNull() & (~F.isnan(F.col(c)) if k == "double" else F.lit(True)))
         for c, k in CSV_COLUMNS],
    )
    return parsed.where(complete & F.col(LABEL).isin(0, 1)).select(*OUTPUT)

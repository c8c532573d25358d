"""One large CSV file of raw transfers to typed rows.

The file is read in splits (``sources.files.read_csv_lines``).  Fields may be
quoted, with inner quotes doubled, but a record is always one line.
"""

from __future__ import annotations

import csv
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedledger.schema import TRANSFER_COLUMNS
from fedledger.session import work_dir
from fedledger.sources.csv_lines import MISSING_TOKENS, typed_cell
from fedledger.sources.files import read_csv_lines


def parse_transfer_file(spark: SparkSession, path: str) -> DataFrame:
    """line_no, the transfer columns and ``reason`` of every data line that is
    not blank.

    Fields are bound by the header's names; unknown columns are ignored and
    absent ones are null.  Missing-value tokens are null, quoted or not.
    ``reason`` is null for a good line, else 'field_count' or 'bad_value'.
    """
    lines = read_csv_lines(spark, path)
    first = lines.where("line_no = 1").first()
    if first is None:
        raise ValueError(f"{path} has no header line")
    header = next(csv.reader([first.line]))
    fields = ", ".join(f"_{i} string" for i in range(len(header)))
    options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "columnNameOfCorruptRecord": "_bad",
    }
    cells = lines.where("line_no > 1 and line <> ''").select(
        "line_no", F.from_csv("line", f"{fields}, _bad string", options).alias("_cells")
    )
    text = {
        c: F.col(f"_cells._{header.index(c)}") if c in header else F.lit(None).cast("string")
        for c, _ in TRANSFER_COLUMNS
    }
    raw = cells.select(
        "line_no",
        F.col("_cells._bad").isNotNull().alias("_bad"),
        *[F.when(~cell.isin(*MISSING_TOKENS), cell).alias(f"_raw_{c}") for c, cell in text.items()],
    )
    typed = raw.select("*", *[typed_cell(F.col(f"_raw_{c}"), kind).alias(c) for c, kind in TRANSFER_COLUMNS])
    unread = reduce(
        lambda a, b: a | b, [F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull() for c, _ in TRANSFER_COLUMNS]
    )
    return typed.select(
        "line_no",
        *[c for c, _ in TRANSFER_COLUMNS],
        F.when(F.col("_bad"), "field_count").when(unread, "bad_value").alias("reason"),
    )


def import_transfer_file(spark: SparkSession, path: str, rejects_path: str) -> DataFrame:
    """Typed rows of the good lines; line_no and reason of the others
    replace the table at ``rejects_path``.

    Every line is parsed once, into a table under the work folder that both are
    read from.  A filter on ``reason`` over the parser itself would be pushed
    below it and parse a line again for every cell that it tests.
    """
    table = f"{work_dir(spark)}/transfer-files/{uuid.uuid4().hex}"
    parse_transfer_file(spark, path).write.parquet(table)
    parsed = spark.read.parquet(table)
    parsed.where("reason is not null").select("line_no", "reason").write.mode("overwrite").parquet(rejects_path)
    return parsed.where("reason is null").drop("reason")

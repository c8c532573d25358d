"""Readers for files as agencies and the aggregation service leave them.

Both produce the tables the rest of the library reads: CSV drops become
(file_name, line_no, line) rows, history documents become (path,
written_at, content) rows.  CSV files are read in splits, so one file may be
larger than any task's memory; a history document is read whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fedledger.session import broadcast_if_small


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """file_name, line_no (1-based; line 1 is the header) and line of every
    CSV file under ``path``; line breaks (LF or CRLF) are removed.

    A first pass, run when this is called, counts the lines of every split; a
    line's number is its place in its split plus the lines of earlier splits.
    Should Spark cut the files or pack the splits into tasks otherwise on the
    second pass, the first or last line of a split gets a place that the split
    does not have, and the job stops.
    """
    split = ["file_name", "_start", "_length"]
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("_metadata.file_block_length").alias("_length"),
        F.monotonically_increasing_id().alias("_id"),
        F.regexp_replace("value", r"\r$", "").alias("line"),
    )
    sizes = lines.groupBy(*split).agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*split, "_n", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.when(F.col("_id").between(F.col("_first"), F.col("_first") + F.col("_n") - 1), F.col("_before") + F.col("_id") - F.col("_first") + 1)
    moved = F.raise_error(F.lit("the splits of a CSV file changed while it was read; read it again"))
    return lines.join(broadcast_if_small(before), split, "left").select(
        "file_name", F.coalesce(place, moved.cast("long")).alias("line_no"), "line"
    )


def read_history_documents(spark: SparkSession, path: str) -> DataFrame:
    """path, written_at (file modification time) and content of every
    history document under ``path``.

    Spark's file sources skip zero-length files, so an empty document is
    absent here rather than present with empty content; both mean "no
    rounds yet" to the reports.
    """
    docs = spark.read.format("binaryFile").load(path)
    return docs.select(
        "path",
        F.col("modificationTime").alias("written_at"),
        F.decode("content", "UTF-8").alias("content"),
    )

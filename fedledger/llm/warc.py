"""WARC archives of web pages: one request, response and metadata record each.

Pages with equal payloads share one response; the others are written as
revisits of it without their payload.  Reading joins the three records of a
capture through the identifiers by which they name each other.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedledger.session import read_table, ship_library, work_dir

VERSION = "WARC/1.1"
_READABLE = ("WARC/1.0", VERSION)
_BREAK = "\r\n"
_END = "\r\n\r\n"
_RECORD_FIELDS = "record_id string, concurrent_to string, type string, target_uri string, payload_digest string, length long, content binary"
_READ_BYTES = 1 << 20


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary payload in upper-case base32."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, at, n), 16, 32), n * 4 // 5, "0") for at, n in ((1, 15), (16, 15), (31, 10))]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str | Column, record_id: Column, headers: dict[str, Column], content: Column) -> Column:
    """One record as text, without the line breaks that end it.  Null headers are left out."""
    lines = {"WARC-Type": kind if isinstance(kind, Column) else F.lit(kind), "WARC-Record-ID": record_id, **headers}
    lines["Content-Length"] = F.octet_length(content).cast("string")
    fields = [F.concat(F.lit(f"{name}: "), value) for name, value in lines.items()]
    return F.concat(F.concat_ws(_BREAK, F.lit(VERSION), *fields), F.lit(_END), content)


def write_archive(pages: DataFrame, path: str, captured_at: str) -> None:
    """Write ``pages(page_id, url, html)`` as compressed WARC files.

    Of pages with equal payloads, the one with the smallest ``page_id`` is the
    response and the others revisit it; repeated rows of that page are all
    responses, and pages without a ``page_id`` come last.  A null ``html`` is
    an empty payload and a null ``url`` gives no target.  Other columns are
    left out.
    """
    payload = F.coalesce("html", F.lit(""))
    digested = pages.select(
        "page_id", F.regexp_replace("url", r"[\r\n]", "").alias("url"), payload.alias("payload"),
        payload_digest(payload.cast("binary")).alias("digest"),
    )
    first = digested.groupBy("digest").agg(F.min_by(F.struct("page_id", "url"), F.struct(F.isnull("page_id"), "page_id")).alias("first"))
    known = digested.join(first, "digest").withColumn("revisit", ~F.col("page_id").eqNullSafe(F.col("first.page_id")))
    named = known.withColumn("id", F.uuid())
    capture = F.concat(F.lit("<urn:uuid:"), F.col("id"), F.lit(">"))
    date, uri = F.lit(captured_at), F.col("url")

    def sibling(kind: str) -> Column:  # a name-based identifier, different for each kind
        h = F.md5(F.concat(F.lit(kind), F.col("id")))
        return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))

    revisit = lambda value: F.when(F.col("revisit"), value)
    response = _record(
        F.when(F.col("revisit"), "revisit").otherwise("response"), capture,
        {
            "WARC-Date": date, "WARC-Target-URI": uri, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
            "WARC-Profile": revisit(F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            "WARC-Refers-To-Target-URI": revisit(F.col("first.url")), "WARC-Refers-To-Date": revisit(date),
            "Content-Type": F.lit("text/html; charset=utf-8"),
        },
        F.when(F.col("revisit"), "").otherwise(F.col("payload")),
    )
    request = _record(
        "request", sibling("request"), {"WARC-Date": date, "WARC-Target-URI": uri, "WARC-Concurrent-To": capture, "Content-Type": F.lit("application/http; msgtype=request")},
        F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(f" HTTP/1.1{_END}")),
    )
    fields = F.concat_ws(
        _BREAK, F.concat(F.lit("page-id: "), F.col("page_id")), F.concat(F.lit("payload-bytes: "), F.octet_length("payload")),
        revisit(F.concat(F.lit("refers-to-page-id: "), F.col("first.page_id"))),
    )
    metadata = _record("metadata", sibling("metadata"), {"WARC-Date": date, "WARC-Target-URI": uri, "WARC-Concurrent-To": capture, "Content-Type": F.lit("application/warc-fields")}, fields)
    (
        named.select(F.concat_ws(_END, request, response, metadata))
        .write.option("lineSep", _END).option("compression", "gzip").text(path)
    )


def parse_records(blocks: Iterator[bytes]) -> Iterator[dict]:
    """Records of a WARC stream that comes in blocks of any size."""
    data = bytearray()

    def fill(until: int) -> bool:
        while len(data) < until:
            block = next(blocks, None)
            if block is None:
                return False
            data.extend(block)
        return True

    while fill(1):
        while (end := data.find(b"\r\n\r\n")) < 0:
            if not fill(len(data) + 1):
                raise ValueError("a WARC record ends inside its headers")
        head = data[:end].decode("utf-8").split(_BREAK)
        if head[0] not in _READABLE:
            raise ValueError(f"no WARC record starts here: {head[0][:40]!r}")
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in head[1:])}
        start, length = end + 4, int(headers["content-length"])
        if not fill(start + length + 4):
            raise ValueError("a WARC record is cut off")
        yield {
            "record_id": headers["warc-record-id"], "concurrent_to": headers.get("warc-concurrent-to"), "type": headers["warc-type"],
            "target_uri": headers.get("warc-target-uri"), "payload_digest": headers.get("warc-payload-digest"),
            "length": length, "content": bytes(data[start : start + length]),
        }
        del data[: start + length + 4]


def unzipped(content: pa.Buffer | bytes) -> Iterator[bytes]:
    """The content of a gzip file, which may have one member or one for each record."""
    view, unzip = memoryview(content), zlib.decompressobj(wbits=31)
    for at in range(0, len(view), _READ_BYTES // 8):
        block = view[at : at + _READ_BYTES // 8]
        while len(block):
            if unzip.eof:
                unzip = zlib.decompressobj(wbits=31)
            yield unzip.decompress(block)
            block = block[len(block) - len(unzip.unused_data) :]
    if len(view) and not unzip.eof:
        raise ValueError("a compressed archive is cut off")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder, of version 1.0 or 1.1."""
    ship_library(spark)
    names = [f.split()[0] for f in _RECORD_FIELDS.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(list(zip(names, [pa.string()] * 5 + [pa.int64(), pa.binary()])))
        for batch in batches:
            for file in batch.column("content"):
                rows, size = [], 0
                for record in parse_records(unzipped(file.as_buffer())):
                    rows.append(record)
                    size += record["length"]
                    if size > 8 * _READ_BYTES or len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(parse, _RECORD_FIELDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row for each response or revisit, with its ``request`` and ``metadata``.

    Request and metadata records name the capture they belong to; one that is
    missing is null.
    """
    parts = F.struct("record_id", "content")
    beside = (
        records.where("concurrent_to is not null")
        .groupBy(F.col("concurrent_to").alias("record_id"))
        .agg(
            F.first(F.when(F.col("type") == "request", parts), ignorenulls=True).alias("request"),
            F.first(F.when(F.col("type") == "metadata", parts), ignorenulls=True).alias("metadata"),
        )
    )
    return records.where("type in ('response', 'revisit')").drop("concurrent_to").join(beside, "record_id", "left")


def run_archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and describe each capture."""
    path = f"{work_dir(spark)}/warc/{uuid.uuid4().hex}"
    write_archive(read_table(spark, data_dir, "pages"), path, captured_at="2026-03-01T00:00:00Z")
    field = lambda name: F.nullif(F.regexp_extract(F.col("metadata.content").cast("string"), rf"(?m)^{name}: (-?\d+)", 1), F.lit("")).cast("long")
    return assemble_captures(read_records(spark, path)).select(
        field("page-id").alias("page_id"),
        field("payload-bytes").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        F.col("type").alias("record_type"),
        field("refers-to-page-id").alias("refers_to"),
    )

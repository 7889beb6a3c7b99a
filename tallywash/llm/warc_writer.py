"""Write web pages as WARC 1.1 archives, with a request, a response and a metadata record for each.

Records are built with Spark expressions and written by Spark's own file writer, so failed or
retried tasks leave no partial or duplicate output. Python is only used for compression.
"""

import gzip
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.llm.workers import limit_arrow_batch_size, text_slices
from tallywash.operators.joins import join_lookup
from tallywash.sources import files

# Standard WARC profile for revisit records whose payload is identical to an earlier one.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Spark's `conv` outputs base32hex digits, while WARC digests use the RFC 4648 base32 alphabet.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_pages(
    pages: DataFrame, folder: str, captured_at: datetime, least_revisit_bytes: int = 0
) -> None:
    """Archive `page_id`, `url` and `html` as `.warc.gz` files in a folder that must not exist yet.

    Identical payloads of at least `least_revisit_bytes` are deduplicated: the page with the lowest
    id gets a response record, and the others get revisit records that refer to it. The page id is
    stored in the metadata record.

    Null HTML becomes an empty payload, and a null URL becomes `about:blank`. Spaces and line breaks
    in URLs are percent-encoded. A null id is omitted from the metadata and sorts last. Duplicate
    rows produce duplicate records with the same record ids. Other columns are not archived.
    """
    captures = pages.select(
        "page_id",
        _target_uri().alias("uri"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    captures = captures.withColumn(
        "capture", F.md5(F.to_json(F.struct("page_id", "uri", "sha1")))
    )

    first_capture = F.min(F.struct(F.isnull("page_id"), "page_id", "capture", "uri"))
    originals = (
        captures.filter(F.length("payload") >= least_revisit_bytes)
        .groupBy("sha1")
        .agg(first_capture.alias("first"), F.count("*").alias("pages"))
        .filter(F.col("pages") > 1)
        .selectExpr("sha1", "first.capture AS original", "first.uri AS original_uri")
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = join_lookup(captures, originals, ["sha1"]).select(
        F.explode(_build_capture_records(date))
    )
    limit_arrow_batch_size(pages.sparkSession)
    gzip_members = records.mapInArrow(_gzip_members, "member binary")
    gzip_members.select(F.col("member").cast("string")).write.text(
        folder, "none", lineSep="\0"
    )

    for name in files.list_matching(pages.sparkSession, folder, "part-*.txt"):
        archive_path = f"{folder}/{name.removesuffix('.txt')}.warc.gz"
        files.rename(pages.sparkSession, f"{folder}/{name}", archive_path)


def base32(sha1: Column) -> Column:
    """Convert a 40-character hex SHA-1 digest to base32."""
    groups = (F.conv(F.substring(sha1, start, 10), 16, 32) for start in (1, 11, 21, 31))
    return F.translate(
        F.concat(*(F.lpad(group, 8, "0") for group in groups)),
        _BASE32HEX_ALPHABET,
        _BASE32_ALPHABET,
    )


def _target_uri() -> Column:
    uri = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for char in " \t\r\n":
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return uri


def _build_capture_records(date: str) -> Column:
    """Build a capture's three records. The request and metadata records reference the response."""
    is_revisit = F.coalesce(F.col("original") != F.col("capture"), F.lit(False))
    response_id = _record_id("capture", 0)
    common_fields = {"WARC-Date": date, "WARC-Target-URI": F.col("uri")}
    related_fields = common_fields | {"WARC-Concurrent-To": response_id}

    host, target = (
        F.regexp_extract("uri", "://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    request = _record(
        {"WARC-Type": "request", "WARC-Record-ID": _record_id("capture", 1)}
        | related_fields,
        "application/http; msgtype=request",
        _format_header(
            F.concat(F.lit("GET /"), target, F.lit(" HTTP/1.1")), {"Host": host}
        ),
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.length("payload"),
    }
    response = _record(
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": response_id,
            **common_fields,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32(F.col("sha1"))),
            "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, _record_id("original", 0)),
            "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original_uri")),
            "WARC-Refers-To-Date": F.when(is_revisit, date),
        },
        "application/http; msgtype=response",
        F.concat(
            _format_header("HTTP/1.1 200 OK", http_fields),
            F.when(is_revisit, b"").otherwise(F.col("payload")),
        ),
    )
    metadata = _record(
        {"WARC-Type": "metadata", "WARC-Record-ID": _record_id("capture", 2)}
        | related_fields,
        "application/warc-fields",
        _format_fields({"page-id": F.col("page_id")}).cast("binary"),
    )
    return F.array(request, response, metadata)


def _record_id(capture_col: str, record_index: int) -> Column:
    """Build a name-based UUID from the capture's MD5, with `record_index` as the last digit."""
    segments = (
        ("<urn:uuid:", 1, 8),
        ("-", 9, 4),
        ("-3", 13, 3),
        ("-8", 16, 3),
        ("-", 19, 11),
    )
    parts = (
        F.concat(F.lit(prefix), F.substring(capture_col, start, length))
        for prefix, start, length in segments
    )
    return F.concat(*parts, F.lit(f"{record_index}>"))


def _record(
    fields: Mapping[str, Column | str], content_type: str, block: Column
) -> Column:
    header_fields = {
        **fields,
        "Content-Type": content_type,
        "Content-Length": F.length(block),
    }
    return F.concat(
        _format_header("WARC/1.1", header_fields), block, F.lit(b"\r\n\r\n")
    )


def _format_header(
    first_line: Column | str, fields: Mapping[str, Column | str]
) -> Column:
    return F.concat(
        F.lit(first_line), F.lit("\r\n"), _format_fields(fields), F.lit("\r\n")
    ).cast("binary")


def _format_fields(fields: Mapping[str, Column | str]) -> Column:
    """Format each non-null field as a `name: value` line."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"), F.lit("\r\n"))
        for name, value in fields.items()
    )
    return F.concat_ws("", *lines)


def _gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each record as a separate gzip member, as WARC tools expect.

    Spark's text writer appends a separator to every row, so we strip the trailing zero byte and use
    it as the separator. A member ends with the most significant byte of its uncompressed size. If
    that byte is nonzero, an empty member is appended first.
    """

    def compress_record(record: bytes) -> bytes:
        compressed = gzip.compress(record, compresslevel=1, mtime=0)
        return (
            compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed
        )[:-1]

    for batch in batches:
        for records in text_slices(batch.column(0)):
            yield pa.record_batch(
                [pa.array(map(compress_record, records.to_pylist()))], ["member"]
            )

"""Read WARC archives and join their records into one nested row per capture.

Records are matched to captures by id rather than position, so they may appear in any order and in
different files.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.llm.warc_writer import base32
from tallywash.llm.workers import SLICE_BYTES, limit_arrow_batch_size
from tallywash.operators.joins import null_safe_join
from tallywash.sources.scratch import materialize

RESPONSE_TYPES = ("response", "revisit", "resource")

_BLANK_LINE = b"\r\n\r\n"
_HEADER = re.compile(
    rb"WARC/\d+\.\d+\r\n(?:[^\n]*\n)*?(?i:Content-Length):[ \t]*(\d{1,18})"
)
_RAW_RECORD_SCHEMA = (
    "file string, warc_header string, http_header string, payload binary"
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc.gz` and `.warc` files at `path` into one row per record.

    `payload` is the content block without its `http_header`, if any. `payload_bytes` and
    `payload_digest` are computed from it, while `declared_digest` comes from the WARC header.
    Malformed or truncated data is returned as the payload of a row with a null `record_type`.

    Compressed files are streamed, so only one record has to fit in memory. Uncompressed files are
    loaded in full.
    """
    limit_arrow_batch_size(spark)
    file = F.col("_metadata.file_path").alias("file")
    compressed = spark.read.text(
        path, lineSep=_BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc")
    chunks = compressed.select(
        file, F.concat(F.col("value").cast("binary"), F.lit(_BLANK_LINE))
    )
    raw_records = chunks.union(uncompressed.select(file, "content")).mapInArrow(
        _split_files, _RAW_RECORD_SCHEMA
    )

    def build_field_pattern(name: str) -> str:
        return rf"\n(?i:WARC-{name}):[ \t]*([^\r\n]*)"

    def extract_field(name: str) -> Column:
        return F.nullif(
            F.regexp_extract("warc_header", build_field_pattern(name), 1), F.lit("")
        )

    return raw_records.withColumn("sha1", F.sha1("payload")).select(
        extract_field("Record-ID").alias("record_id"),
        F.lower(extract_field("Type")).alias("record_type"),
        F.regexp_extract_all(
            "warc_header", F.lit(build_field_pattern("Concurrent-To"))
        ).alias("concurrent_to"),
        extract_field("Refers-To").alias("refers_to"),
        extract_field("Target-URI").alias("target_uri"),
        extract_field("Date").try_cast("timestamp").alias("date"),
        extract_field("Payload-Digest").alias("declared_digest"),
        base32(F.col("sha1")).alias("payload_digest"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        *raw_records.columns,
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: `capture_id`, `response`, and `requests` and `metadata` arrays.

    The nested records include every column of `records`, so drop unneeded columns first. Either
    side may declare a link, and links may pass through one intermediate record, such as metadata to
    request to response. Records whose response is missing form a capture with a null `response`.
    Identical records are deduplicated, missing record ids are replaced with a content hash, and
    other record types are excluded.
    """
    record = F.struct(*(f"`{name}`" for name in records.columns))
    records_with_id = records.withColumn(
        "record_id", F.coalesce("record_id", F.md5(F.to_json(record)))
    )
    materialized = materialize(records_with_id)
    type_col = F.col("record_type")
    responses = materialized.filter(type_col.isin(*RESPONSE_TYPES))
    related_records = materialized.filter(type_col.isin("request", "metadata"))

    nested_cols = F.col("record_id").alias("id"), record.alias("record"), type_col
    resolved_records = null_safe_join(
        related_records.select(*nested_cols),
        _resolve_capture_ids(responses, related_records),
        ["id"],
    )
    capture_records = resolved_records.union(
        responses.select(*nested_cols, "record_id")
    )

    def collect_records(record_type: str) -> Column:
        return F.array_sort(
            F.collect_set(F.when(type_col == record_type, F.col("record")))
        )

    return capture_records.groupBy("capture_id").agg(
        F.min(F.when(type_col.isin(*RESPONSE_TYPES), F.col("record"))).alias(
            "response"
        ),
        collect_records("request").alias("requests"),
        collect_records("metadata").alias("metadata"),
    )


def with_originals(captures: DataFrame) -> DataFrame:
    """Add an `original` column with the capture that holds each revisit's payload, if present."""
    materialized = materialize(captures)
    refers_to = F.col("response.refers_to")
    originals = materialized.select(F.struct("*").alias("original"))
    revisits = materialized.filter(refers_to.isNotNull()).join(
        originals, refers_to == F.col("original.capture_id"), "left"
    )
    return revisits.unionByName(
        materialized.filter(refers_to.isNull()), allowMissingColumns=True
    )


def metadata_field(metadata: Column, name: str) -> Column:
    """Extract the first value of a field from a capture's metadata payloads, or null if absent."""
    lines = F.array_join(metadata["payload"].cast("array<string>"), "\n")
    return F.nullif(
        F.regexp_extract(lines, rf"(?im)^{re.escape(name)}:[ \t]*(.*)", 1), F.lit("")
    )


def _resolve_capture_ids(responses: DataFrame, related_records: DataFrame) -> DataFrame:
    """Map each record `id` to a `capture_id` by following `concurrent_to` links for two hops.

    A response maps to itself. Any other record links to a response that references it, falling back
    to the first record that it references.
    """
    record_id = F.col("record_id")
    concurrent_to = F.col("concurrent_to")
    next_hops = (
        responses.select(
            record_id.alias("id"), F.lit(0).alias("choice"), record_id.alias("next")
        )
        .union(responses.select(F.explode(concurrent_to), F.lit(1), record_id))
        .union(
            related_records.select(
                record_id, F.lit(2), F.coalesce(F.get(concurrent_to, 0), record_id)
            )
        )
        .groupBy("id")
        .agg(F.min(F.struct("choice", "next"))["next"].alias("next"))
    )
    two_hops = null_safe_join(next_hops, next_hops.toDF("next", "last"), ["next"])
    return two_hops.select("id", F.coalesce("last", "next").alias("capture_id"))


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse ordered (file path, byte chunk) rows into batches that match `_RAW_RECORD_SCHEMA`."""

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        arrow_types = pa.string(), pa.string(), pa.string(), pa.binary()
        columns = list(map(pa.array, zip(*rows, strict=True), arrow_types))
        return pa.record_batch(
            columns, ["file", "warc_header", "http_header", "payload"]
        )

    chunks = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    rows, buffered_bytes = [], 0
    for file, file_chunks in groupby(chunks, itemgetter(0)):
        for header, block in _split_records(map(itemgetter(1), file_chunks)):
            http_header, payload = None, block
            if re.search(rb"\n(?i:Content-Type:[ \t]*application/http)", header):
                raw_http_header, _, payload = block.partition(_BLANK_LINE)
                http_header = raw_http_header.decode(errors="replace")
            rows.append((file, header.decode(errors="replace"), http_header, payload))
            buffered_bytes += len(header) + len(block)
            if buffered_bytes >= 4 * SLICE_BYTES:
                yield to_record_batch(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield to_record_batch(rows)


def _split_records(chunks: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Yield the header and content block of each record.

    Blocks are delimited by Content-Length, so they may contain arbitrary bytes.
    """
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while (header_end := buffer.find(_BLANK_LINE)) >= 0:
            header_match = _HEADER.search(buffer, 0, header_end)
            start = header_end + len(_BLANK_LINE)
            end = start + int(header_match[1]) if header_match else start
            if len(buffer) < end:
                break
            if unparsed := buffer[
                : header_match.start() if header_match else header_end
            ].strip():
                yield b"", bytes(unparsed)
            if header_match:
                yield bytes(buffer[header_match.start() : header_end]), bytes(
                    buffer[start:end]
                )
            del buffer[:end]
    if unparsed := buffer.strip():
        yield b"", bytes(unparsed)

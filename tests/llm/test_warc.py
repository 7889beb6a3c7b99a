"""WARC archives follow the standard, round-trip losslessly, and link records by ID."""

import zlib
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import functions as F

from tallywash.llm import queries, reference_sql
from tallywash.llm.warc_reader import (
    assemble_captures,
    metadata_field,
    read_records,
    with_originals,
)
from tallywash.llm.warc_writer import write_pages
from tests.building import values
from tests.comparing import assert_matches_sql
from tests.llm.building import EDGE_CASE_TEXTS, table, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


def record(record_type, record_id, *concurrent_to, block=b""):
    """Build a synthetic WARC record as a third-party crawler might write it."""
    lines = ["WARC/1.0", f"warc-type: {record_type}", f"content-length: {len(block)}"]
    lines += [f"WARC-Record-ID: <{record_id}>"] if record_id else []
    lines += [f"WARC-Concurrent-To: <{linked_id}>" for linked_id in concurrent_to]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def iter_gzip_members(path):
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(remaining)
        assert decompressor.eof
        remaining = decompressor.unused_data


def test_payloads_round_trip_unchanged(spark, output):
    nested_record = record("response", "inner", block=b"x").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        nested_record,
        "\r\n\r\n",
        "\r\n\r\r\n\r\n\r",
        "y" * 17_000_000,
        nested_record,
    ]
    rows = [(n, f"https://example.org/{n}?q#f", text) for n, text in enumerate(texts)]
    write_pages(
        with_conflicting_columns(
            table(spark, rows, PAGE_SCHEMA), "payload", "sha1", "uri"
        ),
        output,
        NOON,
    )
    captures_df = with_originals(assemble_captures(read_records(spark, output))).select(
        metadata_field(F.col("metadata"), "page-id").cast("int"),
        "response.target_uri",
        F.coalesce("original.response.payload", "response.payload").cast("string"),
        "requests.http_header",
    )
    assert values(captures_df) == [
        (n, url, text or "", [f"GET /{n}?q HTTP/1.1\r\nHost: example.org"])
        for n, url, text in rows
    ]


def test_each_record_is_a_gzip_member_in_standard_warc_format(spark, output):
    write_pages(
        table(spark, [(7, "http://example.org/a b", "héllo")], PAGE_SCHEMA),
        output,
        NOON,
    )
    members = [
        member
        for path in Path(output).glob("*.warc.gz")
        for member in iter_gzip_members(path)
    ]
    request, response, metadata = members
    header, _, block = response.partition(b"\r\n\r\n")
    fields = dict(line.split(": ") for line in header.decode().split("\r\n")[1:])
    assert header.startswith(b"WARC/1.1\r\n") and block.endswith(
        "héllo\r\n\r\n".encode()
    )
    assert int(fields["Content-Length"]) == len(block) - 4
    assert fields["WARC-Date"] == "2025-03-01T12:00:00Z"
    assert fields["WARC-Target-URI"] == "http://example.org/a%20b"
    link_header = f"WARC-Concurrent-To: {fields['WARC-Record-ID']}\r\n".encode()
    assert link_header in request and link_header in metadata


def test_small_payloads_are_not_written_as_revisits(spark, output):
    rows = [(n, None, text) for n, text in enumerate(["ab", "ab", "abc", "abc"])]
    write_pages(table(spark, rows, PAGE_SCHEMA), output, NOON, least_revisit_bytes=3)
    responses_df = read_records(spark, output).filter(
        F.col("declared_digest").isNotNull()
    )
    assert values(responses_df, "record_type") == ["response"] * 3 + ["revisit"]


def test_links_resolve_bidirectionally_over_two_hops_and_across_files(spark, tmp_path):
    first_records = [
        record("warcinfo", "info"),
        record("metadata", "m1", "q1"),
        record("response", "r2"),
        record("request", "q3", "lost"),
        record("metadata", "m2", "q2", "r2"),
        record("response", "r4"),
    ]
    second_records = [
        record("response", "r1", "q1"),
        record("request", "q1"),
        record("request", "q2", "r2"),
        record("request", "q2", "r2"),
        record("metadata", "m2b", "r2"),
        record("metadata", "m3", "lost"),
        record("resource", None),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_records))
    (tmp_path / "second.warc.gz").write_bytes(
        zlib.compress(b"".join(second_records), wbits=31)
    )
    captures_df = assemble_captures(
        with_conflicting_columns(read_records(spark, str(tmp_path)), "id", "capture_id")
    )
    id_columns = [f"{part}.record_id" for part in ("response", "requests", "metadata")]
    actual = values(captures_df, "capture_id", *id_columns)
    assert len(actual) == 5 and [row for row in actual if row[0].startswith("<")] == [
        ("<lost>", None, ["<q3>"], ["<m3>"]),
        ("<r1>", "<r1>", ["<q1>"], ["<m1>"]),
        ("<r2>", "<r2>", ["<q2>"], ["<m2>", "<m2b>"]),
        ("<r4>", "<r4>", [], []),
    ]


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    # The corrupt data is synthetic.
    truncated = record("response", "c", block=b"long enough")[:-9]
    content = record("response", "a") + b"noise" + record("response", "b") + truncated
    (tmp_path / "damaged.warc").write_bytes(content)
    actual = values(read_records(spark, str(tmp_path)), "record_id", "payload")
    assert actual == [(None, truncated), (None, b"noise"), ("<a>", b""), ("<b>", b"")]


def test_archived_pages_matches_reference_sql(spark, as_if_large, tmp_path):
    rows = [(99 - n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS * 3)]
    table(spark, rows, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    result_df = queries.archived_pages(spark, str(tmp_path))
    assert_matches_sql(result_df, reference_sql.ARCHIVED_PAGES, str(tmp_path))


def test_archived_pages_handles_null_ids_duplicates_and_empty_input(spark, tmp_path):
    def run_query(dir_name, rows):
        table(spark, rows, PAGE_SCHEMA).write.parquet(
            str(tmp_path / dir_name / "pages.parquet")
        )
        result_df = queries.archived_pages(spark, str(tmp_path / dir_name))
        return values(result_df, "page_id", "record_type", "refers_to")

    rows = [(None, "a\r\nWARC-Type: x", "same"), (5, "", "same"), (5, "", "same")]
    assert run_query("odd", rows) == [(None, "revisit", 5), (5, "response", None)]
    assert run_query("empty", []) == []

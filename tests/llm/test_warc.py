import gzip
import hashlib
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from gridtally.llm.warc.reader import DAMAGED, ArchiveReader, list_archives, read_warc
from gridtally.llm.warc.records import PAGE_ID, format_record
from gridtally.llm.warc.writer import write_warc
from tests.llm.made_up import collect_sorted, prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_uncompressed_member(page_id: int, payload: bytes) -> bytes:
    """Build a WARC record as an uncompressed gzip member, so its payload appears verbatim."""
    return gzip.compress(
        format_record({"WARC-Type": "resource", PAGE_ID: page_id}, payload), 0
    )


def read_in_ranges(content: bytes, split_bytes: int) -> list:
    reader = ArchiveReader(pa.BufferReader(content))
    return [
        record.get("page_id", DAMAGED)
        for start in range(0, len(content), split_bytes)
        for member in reader.members(start, start + split_bytes)
        for record in member.records
    ]


def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, random, tmp_path, any_plan
):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    long_text = prose(random, 300_000)
    rows = [
        (5, "http://a.test/5", at_threshold),
        (-3, "http://a.test/a b\r\nWARC-Type: forged", at_threshold),
        (-3, None, at_threshold),
        (None, "", at_threshold),
        (6, None, below_threshold),
        (7, None, below_threshold),
        (8, None, None),
        (9, None, ""),
        (10, None, long_text),
        (11, None, "\r\n\r\nWARC/1.1\r\n"),
    ]
    output_dir = str(tmp_path / "with space+plus")
    archives_df = write_warc(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)), output_dir
    )
    assert collect_sorted(list_archives(spark, output_dir), "*") == collect_sorted(
        archives_df, "*"
    )

    def make_expected_row(id: int, html: str | None) -> tuple:
        payload = (html or "").encode()
        type_fields = ("revisit", -3, None) if id == 5 else ("response", None, payload)
        return id, len(payload), hashlib.sha256(payload).hexdigest(), *type_fields

    records_df = read_warc(archives_df.union(archives_df), split_bytes=100_000)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert collect_sorted(records_df, *columns) == collect_sorted(
        [make_expected_row(id, html) for id, _, html in rows]
    )
    headers = {
        row.page_id: row.fields for row in records_df.filter("url > ''").collect()
    }
    assert headers[5]["warc-refers-to"] == headers[-3]["warc-record-id"]
    assert (
        headers[-3]["warc-target-uri"] == "http://a.test/a%20b%0D%0AWARC-Type:%20forged"
    )


def test_archive_is_standard_gzip_and_is_not_overwritten(spark, tmp_path):
    pages_df = spark.createDataFrame([(1, "http://a.test/", "<p>")], PAGES_SCHEMA)
    write_warc(pages_df, str(tmp_path), captured_at=datetime(2024, 3, 1, tzinfo=UTC))
    (archive,) = tmp_path.iterdir()
    content = gzip.decompress(archive.read_bytes())
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert b"\r\nWARC-Date: 2024-03-01T00:00:00Z\r\n" in content
    assert content.endswith(b"Content-Length: 3\r\n\r\n<p>\r\n\r\n")
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_empty_table_produces_no_records(spark, tmp_path):
    assert (
        read_warc(
            write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
        ).collect()
        == []
    )


@pytest.mark.parametrize("size", [1, 2, 7, 100, 10_000])
def test_reads_each_record_once_despite_embedded_magic_bytes_and_nested_archives(size):
    nested = make_uncompressed_member(98, b"a") + make_uncompressed_member(99, b"b")
    payloads = [b"", b"\x1f\x8b\x08" * 9, gzip.compress(b"no record"), nested]
    content = b"".join(
        make_uncompressed_member(id, payload) for id, payload in enumerate(payloads)
    )
    assert read_in_ranges(content, size) == [0, 1, 2, 3]


@pytest.mark.parametrize("size", [9_000, 70_000, 200_000])
def test_large_nested_archive_is_not_parsed_as_records(random, size):
    nested = b"".join(
        make_uncompressed_member(99, random.randbytes(900)) for _ in range(300)
    )
    payloads = [nested if id == 50 else random.randbytes(2000) for id in range(99)]
    content = b"".join(
        make_uncompressed_member(id, payload) for id, payload in enumerate(payloads)
    )
    assert read_in_ranges(content, size) == list(range(99))


@pytest.mark.parametrize("size", [1, 50, 10_000])
def test_reports_each_corrupt_region_once_and_continues_reading(size):
    # The archive is corrupted on purpose for the test.
    corrupted = make_uncompressed_member(2, b"payload").replace(b"payload", b"pay1oad")
    content = (
        b"junk"
        + make_uncompressed_member(1, b"a")
        + corrupted
        + make_uncompressed_member(3, b"c")
        + make_uncompressed_member(4, b"d")[:-5]
    )
    assert read_in_ranges(content, size) == [DAMAGED, 1, DAMAGED, 3, DAMAGED]

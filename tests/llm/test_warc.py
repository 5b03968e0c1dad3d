import gzip
import random
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from farehouse.llm.queries import warc_round_trip
from farehouse.llm.warc import extract_page_metadata, read_warc, write_warc
from farehouse.llm.warc_records import GZIP_MAGIC, Archive, format_record, gzip_member
from farehouse.plain_sql import build_sql
from tests.builders import values
from tests.compare import assert_frames_equal, fetch_arrow, open_duckdb
from tests.llm.corpora import sorted_tuples, with_conflicting_columns

# Synthetic pages around the size threshold at which duplicates become revisit records.
PAGES = [
    (1, "http://example.com/a", "é" * 500),
    (2, "http://example.com/b", "é" * 500),
    (None, None, "é" * 500),
    (3, "http://example.com/c", "x" * 999),
    (4, "http://example.com/d", "x" * 999),
    (5, "http://example.com/\r\nWARC-Type: revisit", None),
    (6, "", ""),
    (7, "http://example.com/ü", "\r\n\r\nWARC/1.1\r\n\0\x1f\x8b 🚕\n" * 60),
    *[(8, "http://example.com/twice", "y" * 2000)] * 2,
    *[(0, "http://example.com/again", "y" * 2000)] * 2,
    (9, "http://example.com/huge", "z" * (17 << 20)),
]


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def make_warc_member(record_id: int, block: bytes, level: int = 6) -> bytes:
    headers = {"WARC-Type": "resource", "WARC-Record-ID": f"<urn:test:{record_id}>"}
    return gzip_member(format_record(headers, block), level)


def read_in_splits(content: bytes, split_bytes: int) -> list:
    return [
        member.records and member.records[0].block
        for start in range(0, len(content), split_bytes)
        for member in Archive(pa.BufferReader(content)).members(
            start, start + split_bytes
        )
    ]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "my 100% archives"
    captured_at = datetime(2024, 5, 1, tzinfo=UTC)
    write_warc(
        with_conflicting_columns(make_pages_df(spark, PAGES)),
        str(archive_dir),
        captured_at=captured_at,
    )
    return archive_dir


def test_warc_round_trip_matches_reference_sql(spark, medium_dir):
    expected = fetch_arrow(open_duckdb(medium_dir), build_sql("warc_round_trip"))
    assert_frames_equal(warc_round_trip(spark, medium_dir), expected)


@pytest.mark.parametrize("split_bytes", [700, 1 << 24])
def test_page_metadata_matches_reference_sql_on_edge_cases(
    spark, archives, split_bytes
):
    connection = duckdb.connect()
    connection.register("pages", make_pages_df(spark, PAGES).toArrow())
    actual_df = extract_page_metadata(
        read_warc(spark, str(archives), split_bytes=split_bytes)
    )
    assert_frames_equal(
        actual_df, fetch_arrow(connection, build_sql("warc_round_trip"))
    )


def test_payloads_round_trip_directly_or_via_revisit_reference(spark, archives):
    records = read_warc(spark, str(archives)).collect()
    payloads = {record.headers["warc-record-id"]: record.payload for record in records}
    actual = [
        (
            r.headers.get("page-id", "None"),
            payloads.get(r.headers.get("warc-refers-to"), r.payload),
        )
        for r in records
    ]
    assert sorted(actual) == sorted(
        (str(page_id), (html or "").encode()) for page_id, _, html in PAGES
    )
    assert {"about:blank", "http://example.com/%C3%BC"} <= {
        record.url for record in records
    }


def test_archives_are_valid_gzip(archives):
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in archives.glob("*.warc.gz")
    )
    assert content.startswith(b"WARC/1.1\r\n")
    assert content.count(b"\r\nWARC-Date: 2024-05-01T00:00:00Z\r\n") == len(PAGES)


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(make_pages_df(spark, []), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).collect() == []


def test_records_are_read_exactly_once_for_any_split_size():
    blocks = [b"", b"one", GZIP_MAGIC * 5, b"two" * 40]
    content = b"".join(
        make_warc_member(record_id, block, level=0)
        for record_id, block in enumerate(blocks)
    )
    for size in range(1, len(content) + 2):
        assert read_in_splits(content, size) == blocks


@pytest.mark.parametrize("size", [997, 30_000, 70_000])
def test_archive_nested_in_payload_is_not_parsed_as_records(size):
    rng = random.Random(1)
    nested_archive = b"".join(
        make_warc_member(record_id, rng.randbytes(3000)) for record_id in range(50)
    )
    blocks = [
        b"first",
        nested_archive,
        b"between",
        nested_archive[:9000],
        make_warc_member(0, b"at the very end"),
    ]
    content = b"".join(
        make_warc_member(record_id, block, level=0)
        for record_id, block in enumerate(blocks)
    )
    assert read_in_splits(content, size) == blocks


@pytest.mark.parametrize("size", [500, 4096, 50_000, 1 << 20])
def test_corrupt_members_are_reported_once_without_losing_valid_records(size):
    rng = random.Random(2)
    blocks = [rng.randbytes(2000) for _ in range(100)]
    members = [
        make_warc_member(record_id, block) for record_id, block in enumerate(blocks)
    ]
    # Truncate three gzip members to simulate corruption.
    for index in (0, 50, 99):
        members[index], blocks[index] = members[index][:900], None
    assert read_in_splits(b"".join(members), size) == blocks


def test_corrupt_archive_raises_only_in_strict_mode(spark, tmp_path):
    # Insert invalid bytes between two records to simulate corruption.
    (tmp_path / "a.warc.gz").write_bytes(
        make_warc_member(1, b"one") + b"junk" + make_warc_member(2, b"two")
    )
    with pytest.raises(PythonException, match="no sound WARC record"):
        read_warc(spark, str(tmp_path)).collect()
    actual = values(
        read_warc(spark, str(tmp_path), strict=False), "record_type", "payload"
    )
    assert sorted_tuples(actual) == [
        ("damaged", None),
        ("resource", b"one"),
        ("resource", b"two"),
    ]

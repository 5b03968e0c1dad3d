"""Write web pages as WARC archives and read archives of any size in parallel.

Each record is a separate gzip member, so the reader needs no index. Files are split into byte
ranges. Each task scans its range for the gzip magic bytes, validates a candidate by decoding it,
and reads the records that start within the range.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.errors import FileRefused
from farehouse.llm.batches import SLICE_BYTES, Batches, map_batches, slice_batches
from farehouse.llm.frames import (
    has_duplicates,
    key_digest,
    row_key,
    salted_join,
    text_bytes,
    with_row_numbers,
)
from farehouse.llm.warc_records import (
    Archive,
    Record,
    format_message,
    format_record,
    gzip_member,
    parse_message,
)
from farehouse.runtime import stored
from farehouse.sources.folders import Folder

SPLIT_BYTES = 16 << 20
REVISIT_FROM_BYTES = 1000
RECORD_SCHEMA = (
    "file string, offset long, size long, record_type string, url string,"
    " headers map<string, string>, http_headers map<string, string>, payload binary"
)

_RECORDS_PER_FILE = 250_000


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    revisit_from_bytes: int = REVISIT_FROM_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``revisit_from_bytes`` are deduplicated: the page with the largest id becomes a response, and
    the rest become revisit records that reference it and store only the payload size and digest.
    Null ids sort lowest, duplicate rows each get a record, a null URL is written as
    ``about:blank``, and other columns are ignored. Spark commits the files, so task retries do not
    produce duplicate output.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    keyed_pages = pages.select(
        row_key("page_id", "html").alias("key"),
        "page_id",
        F.col("url").cast("binary"),
        text_bytes("html").alias("text"),
    )
    revisits = _find_revisits(keyed_pages, revisit_from_bytes)
    if has_duplicates(pages, "page_id"):
        joined = salted_join(
            with_row_numbers(keyed_pages), revisits, ["key"], "_row", how="left"
        )
    else:
        joined = keyed_pages.join(revisits, "key", "left")
    members = map_batches(
        joined.drop("key", "_row"), _encode_unterminated_members, "member binary", date
    )
    # The text writer passes bytes through unchanged; its line separator completes each member.
    writer = members.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", _RECORDS_PER_FILE).text(
        path, "none", lineSep="\0"
    )
    folder = Folder(pages.sparkSession, path)
    for name in folder.names():
        folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read the gzip-compressed archives at ``path`` into a DataFrame with ``RECORD_SCHEMA``.

    ``offset`` and ``size`` locate each record's gzip member, and header names are lowercased. The
    payload is the HTTP body, or the whole block if there are no HTTP headers. Corrupt data fails
    the job. With ``strict=False`` it produces a row of type ``damaged`` instead, and all valid
    records are still read. Empty files produce no rows. Tasks open the files through pyarrow.
    """
    if split_bytes < 1:
        raise ValueError("A split holds at least one byte.")
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    start_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = files.select("path", F.explode(start_offsets).alias("start"))
    partitioned_splits = splits.repartition(max(1, splits.count()))
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    return map_batches(
        partitioned_splits, _read_splits, RECORD_SCHEMA, schema, split_bytes, strict
    )


def extract_page_metadata(records: DataFrame) -> DataFrame:
    """Extract per-page metadata from records written by ``write_warc``.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1 in hex), ``record_type`` and
    ``refers_to``. Size and digest are computed from the payload for responses, and read from the
    headers without verification for revisits.
    """

    def get_header(name: str, column: str = "headers") -> Column:
        return F.try_element_at(column, F.lit(name))

    is_revisit = F.col("record_type") == "revisit"
    size = F.when(is_revisit, get_header("content-length", "http_headers").cast("long"))
    digest = F.when(is_revisit, get_header("payload-sha1"))
    return records.select(
        get_header("page-id").cast("long").alias("page_id"),
        size.otherwise(F.length("payload")).alias("payload_bytes"),
        digest.otherwise(F.sha1("payload")).alias("payload_digest"),
        "record_type",
        get_header("refers-to-page-id").cast("long").alias("refers_to"),
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``key`` of each revisit, with the id and URL of the response it references.

    Duplicates are detected on keys alone. Payloads are then joined to the result on their row keys,
    which avoids skew from all copies of a page landing in one task.
    """
    candidates = pages.where(F.length("text") >= min_bytes).drop("text")
    candidates = with_row_numbers(candidates).withColumn("content", key_digest())
    responses = candidates.groupBy("content").agg(
        F.max(F.struct("page_id", "url")).alias("response"),
        F.count("*").alias("copies"),
    )
    duplicates = salted_join(
        candidates, responses.where("copies > 1"), ["content"], spread_by="_row"
    )
    revisits = duplicates.where("not page_id <=> response.page_id").selectExpr(
        "key", "response.page_id as refers_to", "response.url as refers_to_url"
    )
    return stored(revisits.distinct())


def _encode_unterminated_members(
    batches: Batches, date: str
) -> Iterator[pa.RecordBatch]:
    """Encode each page as a gzip member without its trailing zero byte.

    That byte is the most significant byte of the record size. It may be nonzero for records of
    16 MiB or more, in which case an empty member is appended, which readers skip.
    """
    for batch in slice_batches(batches):
        members = (
            gzip_member(_format_page_record(date, **page)) for page in batch.to_pylist()
        )
        terminated = (
            member + gzip_member(b"") if member[-1] else member for member in members
        )
        yield pa.record_batch(
            {"member": pa.array([m[:-1] for m in terminated], pa.binary())}
        )


def _format_page_record(
    date: str,
    page_id: int | None,
    url: bytes | None,
    text: bytes,
    refers_to: int | None,
    refers_to_url: bytes | None,
) -> bytes:
    digest = hashlib.sha1(text, usedforsecurity=False)

    def format_target_uri(raw_url: bytes | None) -> str:
        return quote(raw_url or b"about:blank", safe=string.punctuation)

    def build_record_id(target_page_id: int | None, raw_url: bytes | None) -> str:
        name = (
            f"{format_target_uri(raw_url)} {date} {target_page_id} {digest.hexdigest()}"
        )
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": build_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": format_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest.digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if refers_to is not None:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": build_record_id(refers_to, refers_to_url),
            "WARC-Refers-To-Target-URI": format_target_uri(refers_to_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": refers_to,
            "Payload-SHA1": digest.hexdigest(),
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(text),
    }
    body = text if refers_to is None else b""
    return format_record(headers, format_message("HTTP/1.1 200 OK", http_headers, body))


def _read_splits(
    batches: Batches, schema: pa.Schema, split_bytes: int, strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for split in batch.to_pylist():
            for row in _read_split_rows(
                split["path"], split["start"], split_bytes, strict
            ):
                rows.append(row)
                buffered_bytes += row["size"] + len(row.get("payload", b""))
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_split_rows(path: str, start: int, size: int, strict: bool) -> Iterator[dict]:
    with _open(path) as file:
        for offset, end, records in Archive(file).members(start, start + size):
            location = {"file": path, "offset": offset, "size": end - offset}
            if records is not None:
                yield from (
                    location | _extract_record_fields(record) for record in records
                )
            elif strict:
                raise FileRefused(
                    f"{path} holds no sound WARC record at byte {offset}."
                )
            else:
                yield location | {"record_type": "damaged"}


def _extract_record_fields(record: Record) -> dict:
    is_http = record.headers.get("content-type", "").startswith("application/http")
    http_headers, body_offset = parse_message(record.block) if is_http else (None, 0)
    return {
        "record_type": record.headers["warc-type"],
        "url": record.headers.get("warc-target-uri"),
        "headers": record.headers,
        "http_headers": http_headers,
        "payload": record.block[body_offset:],
    }


def _open(hadoop_path: str) -> pa.NativeFile:
    scheme, _, rest = hadoop_path.partition(":")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    filesystem, path = pyarrow.fs.FileSystem.from_uri(
        f"{scheme}:{quote(rest, safe='/:@')}"
    )
    return filesystem.open_input_file(path)

"""Indexed reads and writes of web archives (WARC 1.1).

Each record is a separate gzip member, and the index stores its file, offset, length, URL and
digest. Records are selected by querying the index; only the selected byte ranges are then read, in
file order, with nearby ranges coalesced into one request. Files written by a crawler are scanned
once to build the same index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, sha2, struct, unhex

from riskmart.llm.jobs import Columns, map_partitions, staged_job
from riskmart.operators.joins import skew_join
from riskmart.runtime import (
    make_dirs,
    materialize,
    qualify_path,
    get_shuffle_partitions,
)
from riskmart.sources.files import resolve_arrow_path

# Standard WARC profile URI for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, digest string,"
    " file string, offset long, length long"
)
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string,"
    " payload_bytes long, payload binary"
)

# File split size. Records that start in the same split are read by the same task.
STRETCH_BYTES = 16 << 20

# A scan fails on a larger gzip member, which is most likely a file that was compressed as a whole.
MAX_RECORD_BYTES = 256 << 20

_SCAN_BYTES = 64 << 10
_SCAN_ROWS = 10_000
_SHA1 = re.compile(r"sha1:([A-Z2-7]{32})")
_NO_ID = "none"


class Record(NamedTuple):
    """A row of ``RECORD_SCHEMA``."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    payload_digest: str | None
    payload_bytes: int | None
    payload: bytes | None


class ByteRange(NamedTuple):
    offset: int
    length: int

    @property
    def stop(self) -> int:
        return self.offset + self.length


def _rows_to_columns(schema: str, rows: list[tuple]) -> Columns:
    return dict(zip((field.split()[0] for field in schema.split(",")), zip(*rows)))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _serialize_message(
    start_line: str, headers: dict[str, object], body: bytes
) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"{start_line}\r\n{lines}\r\n".encode() + body


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body."""
    head, _, body = message.partition(b"\r\n\r\n")
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _serialize_record(page: dict, digest: str, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"

    is_revisit = page["refers_to"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _serialize_message(
        "HTTP/1.1 200 OK", http_headers, b"" if is_revisit else page["payload"]
    )
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="!#$%&'()*+,/:;=?@[]"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": _NO_ID if page["page_id"] is None else page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = make_record_id(page["refers_to"])
        headers["Refers-To-Page-ID"] = page["refers_to"]
    return _serialize_message("WARC/1.1", headers, block) + b"\r\n\r\n"


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    file_bytes: int,
    level: int,
) -> Iterator[Columns]:
    """Write a partition's pages to new files, and yield their index rows."""
    fs, path = resolve_arrow_path(folder)
    batch = next(batches, None)
    while batch is not None:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with fs.open_output_stream(f"{path}/{filename}", compression=None) as file:
            while batch is not None and offset < file_bytes:
                entries = []
                for page in batch.to_pylist():
                    digest = payload_digest(page["payload"])
                    member = gzip.compress(
                        _serialize_record(page, digest, date), level, mtime=0
                    )
                    file.write(member)
                    metadata = (
                        page[key]
                        for key in ("page_id", "url", "record_type", "refers_to")
                    )
                    entries.append((*metadata, digest, filename, offset, len(member)))
                    offset += len(member)
                yield _rows_to_columns(INDEX_SCHEMA, entries)
                batch = next(batches, None)


def coalesce_ranges(
    ranges: Iterable[ByteRange], max_gap: int, max_read: int
) -> Iterator[list[ByteRange]]:
    """Group sorted ranges into reads of up to ``max_read`` bytes, with gaps up to ``max_gap``."""
    group: list[ByteRange] = []
    for byte_range in ranges:
        if group and (
            byte_range.offset - group[-1].stop > max_gap
            or byte_range.stop - group[0].offset > max_read
        ):
            yield group
            group = []
        group.append(byte_range)
    if group:
        yield group


def _resolve_page_id(declared_id: str | None, record_id: str | None) -> int | None:
    """Return the declared page id, or a 63-bit hash of the record id for crawler records."""
    if declared_id:
        return None if declared_id == _NO_ID else int(declared_id)
    return xxhash.xxh3_64_intdigest(record_id.encode()) >> 1 if record_id else None


def _parse_record(record: bytes) -> Record | None:
    """Parse a decompressed response or revisit record. Return None for other record types."""
    headers, body = _split_message(record)
    record_type = headers["warc-type"]
    content_length = int(headers["content-length"])
    if len(body) < content_length or body[content_length:].strip():
        raise ValueError(
            f"record {headers['warc-record-id']} is not one whole gzip member"
        )
    if record_type not in ("response", "revisit"):
        return None
    http_headers, payload = _split_message(body[:content_length])
    page_id = _resolve_page_id(headers.get("page-id"), headers["warc-record-id"])
    url = headers["warc-target-uri"].strip("<>")
    digest_match = _SHA1.fullmatch(headers.get("warc-payload-digest", ""))
    if record_type == "revisit":
        refers_to = _resolve_page_id(
            headers.get("refers-to-page-id"), headers.get("warc-refers-to")
        )
        size = (
            int(length)
            if (length := http_headers.get("content-length", "")).isdecimal()
            else None
        )
        return Record(
            page_id,
            url,
            record_type,
            refers_to,
            digest_match[1] if digest_match else None,
            size,
            None,
        )
    digest = payload_digest(payload)
    if digest_match and digest_match[1] != digest:
        raise ValueError(
            f"record {headers['warc-record-id']} does not match its digest"
        )
    return Record(page_id, url, record_type, None, digest, len(payload), payload)


def _iter_gzip_members(
    file: pa.NativeFile, filename: str
) -> Iterator[tuple[ByteRange, bytes]]:
    """Yield the byte range and decompressed content of each gzip member in a stream."""
    offset, pending = 0, b""
    while pending := pending or file.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        record = bytearray()
        length = 0
        while not decompressor.eof:
            if not pending or len(record) > MAX_RECORD_BYTES:
                raise ValueError(
                    f"the record at byte {offset} of {filename} is cut off or too large"
                )
            record += decompressor.decompress(pending)
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data or file.read(_SCAN_BYTES)
        yield ByteRange(offset, length), bytes(record)
        offset += length


def _scan_files(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    """Stream through each ``file``, one record at a time, and yield the index rows of its pages."""
    fs, path = resolve_arrow_path(folder)
    entries = []
    for filename in (
        filename for batch in batches for filename in batch["file"].to_pylist()
    ):
        with fs.open_input_stream(
            f"{path}/{filename}", None, buffer_size=STRETCH_BYTES
        ) as file:
            for byte_range, member in _iter_gzip_members(file, filename):
                if record := _parse_record(member):
                    metadata = (
                        record.page_id,
                        record.url,
                        record.record_type,
                        record.refers_to,
                    )
                    entries.append(
                        (*metadata, record.payload_digest, filename, *byte_range)
                    )
                if len(entries) == _SCAN_ROWS:
                    yield _rows_to_columns(INDEX_SCHEMA, entries)
                    entries = []
    if entries:
        yield _rows_to_columns(INDEX_SCHEMA, entries)


def _read_ranges(
    batches: Iterator[pa.RecordBatch], folder: str, max_gap: int, max_read: int
) -> Iterator[Columns]:
    fs, path = resolve_arrow_path(folder)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for filename, file_entries in groupby(entries, key=lambda entry: entry["file"]):
        ranges = (ByteRange(entry["offset"], entry["length"]) for entry in file_entries)
        with fs.open_input_file(f"{path}/{filename}") as file:
            for group in coalesce_ranges(ranges, max_gap, max_read):
                base = group[0].offset
                data = file.read_at(group[-1].stop - base, base)
                members = (
                    data[byte_range.offset - base : byte_range.stop - base]
                    for byte_range in group
                )
                yield _rows_to_columns(
                    RECORD_SCHEMA,
                    [_parse_record(gzip.decompress(member)) for member in members],
                )


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Map duplicate pages to the smallest id with the same payload, shuffling only hashes."""
    hashed = materialize(
        payloads.filter(F.length("payload") >= min_bytes).select("page_id", "content")
    )
    originals = materialize(
        hashed.groupBy("content")
        .agg(expr("min(page_id) AS refers_to"), expr("max(page_id) AS last_page"))
        .filter("refers_to < last_page")
        .drop("last_page")
    )
    duplicates = skew_join(hashed, originals, "content", spread="page_id")
    return materialize(duplicates.filter("page_id > refers_to").distinct())


class WarcArchive:
    """A folder with WARC files in ``records`` and their Parquet index in ``index``.

    The folder must be on a shared file system that Arrow can open. Each task attempt writes
    uniquely named files and only successful attempts are indexed, so retries add no duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.records_folder = qualify_path(spark, f"{folder}/records")
        self.index_folder = qualify_path(spark, f"{folder}/index")

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        file_bytes: int = 1 << 30,
        compression_level: int = 4,
    ) -> None:
        """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
        is written as a response and the others as revisits. Null HTML becomes an empty payload,
        and a missing URL is recorded as ``about:blank``. Duplicate input rows each get a record,
        and a row without an id is always a response.
        """
        capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(
            timezone.utc
        )
        options = (
            self.records_folder,
            f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
            file_bytes,
        )
        payloads = pages.selectExpr(
            "CAST(page_id AS long)",
            "url",
            "CAST(coalesce(html, '') AS binary) AS payload",
        ).withColumn("content", unhex(sha2("payload", 256)))
        make_dirs(self.spark, self.records_folder)
        with staged_job(self.spark):
            revisits = _find_revisits(payloads, min_revisit_bytes)
            records = payloads.join(
                revisits, ["page_id", "content"], "left"
            ).selectExpr(
                "* EXCEPT (content)",
                "IF(refers_to IS NULL, 'response', 'revisit') AS record_type",
            )
            map_partitions(
                records,
                lambda batches: _write_files(batches, *options, compression_level),
                INDEX_SCHEMA,
            ).write.parquet(self.index_folder)

    def build_index(self) -> None:
        """Index the ``*.warc.gz`` files that a crawler has written to ``records``.

        Only responses and revisits are indexed. A revisit without a reference resolves to the
        lowest-id response with the same digest. Payloads are used as stored, without HTTP decoding.
        A file that is truncated, or not compressed per record, fails the job.
        """
        folder = self.records_folder
        listing = self.spark.read.format("binaryFile").load(
            folder, pathGlobFilter="*.warc.gz"
        )
        files = listing.selectExpr("substring_index(path, '/', -1) AS file")
        with staged_job(self.spark):
            entries = materialize(
                map_partitions(
                    files, lambda batches: _scan_files(batches, folder), INDEX_SCHEMA
                )
            )
            responses = entries.filter("record_type = 'response'")
            revisits = entries.filter("record_type = 'revisit'")
            originals = responses.groupBy("digest").agg(
                expr("min(page_id) AS original")
            )
            resolved = (
                skew_join(revisits, originals, "digest", "left", spread="file, offset")
                .withColumn("refers_to", coalesce("refers_to", "original"))
                .drop("original")
            )
            responses.unionByName(resolved).write.parquet(self.index_folder)

    @property
    def index(self) -> DataFrame:
        return self.spark.read.schema(INDEX_SCHEMA).parquet(self.index_folder)

    def read(
        self, index_rows: DataFrame, max_gap: int = 256 << 10, max_read: int = 2 << 20
    ) -> DataFrame:
        """Read the records referenced by ``index_rows`` and verify their payload digests.

        A revisit has the size and digest of the full payload, but a null ``payload``. URLs are
        returned as recorded, with invalid URI characters percent-encoded.
        """
        folder = self.records_folder
        split_id = expr(f"offset DIV {STRETCH_BYTES}")
        sorted_ranges = (
            index_rows.select("file", "offset", "length")
            .repartition(get_shuffle_partitions(self.spark), "file", split_id)
            .sortWithinPartitions("file", "offset")
        )
        return map_partitions(
            sorted_ranges,
            lambda batches: _read_ranges(batches, folder, max_gap, max_read),
            RECORD_SCHEMA,
        )

    def read_pages(self, index_rows: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` for ``index_rows``, resolving revisits.

        Each stored payload is read once, however many of the selected pages refer to it. A revisit
        of a record that is not in this archive has a null ``html``.
        """
        requested = index_rows.selectExpr(
            "page_id",
            "url",
            "struct(coalesce(refers_to, page_id) AS page_id, digest) AS stored_as",
        )
        responses = (
            self.index.filter("record_type = 'response'")
            .withColumn("stored_as", struct("page_id", "digest"))
            .join(requested.select("stored_as").distinct(), "stored_as", "left_semi")
            .dropDuplicates(["stored_as"])
        )
        payloads = self.read(responses).selectExpr(
            "struct(page_id, payload_digest AS digest) AS stored_as",
            "string(payload) AS html",
        )
        pages = skew_join(
            requested, materialize(payloads), "stored_as", "left", spread="page_id"
        )
        return pages.drop("stored_as")

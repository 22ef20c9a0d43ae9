import base64
import gzip
import hashlib
import re
import shutil
from datetime import datetime, timezone

import pytest

from riskmart.llm.warc import WarcArchive, ByteRange, coalesce_ranges, payload_digest
from riskmart.runtime import setting
from tests.llm.corpus import (
    PAGES_SCHEMA,
    TextGenerator,
    table,
    with_conflicting_columns,
)
from tests.support import records, collect_tuples

# A payload that imitates the end of one record and the start of another.
EMBEDDED_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


@pytest.fixture
def archive_of(spark, tmp_path):
    def write_archive(rows, **options):
        archive = WarcArchive(spark, str(tmp_path / "an archive"))
        archive.write(
            with_conflicting_columns(table(spark, PAGES_SCHEMA, rows)), **options
        )
        return archive

    return write_archive


def test_pages_round_trip_and_duplicate_payloads_are_stored_once(
    spark, archive_of, no_broadcast
):
    rows = [
        (1, "https://a.invalid/é x\r\nWARC-Type: other", EMBEDDED_WARC_HEADER),
        (2, None, None),
        (3, "", ""),
        *[(4, "https://a.invalid/4", EMBEDDED_WARC_HEADER)] * 2,
        (5, "https://a.invalid/5", TextGenerator(1).text(400_000)),
        (None, "https://a.invalid/6", EMBEDDED_WARC_HEADER),
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"):
        archive = archive_of(rows, file_bytes=1)
    assert archive.index.select("file").distinct().count() == len(rows)
    restored_df = archive.read_pages(archive.index)
    assert collect_tuples(restored_df) == [
        (n, url, html or "") for n, url, html in rows
    ]

    records_df = archive.read(archive.index)
    revisit_targets = {3: 2, 4: 1}
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert collect_tuples(records_df, *columns) == [
        (
            page_id,
            len(payload := (html or "").encode()),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "revisit" if page_id in revisit_targets else "response",
            revisit_targets.get(page_id),
        )
        for page_id, _, html in rows
    ]


def test_index_row_points_to_one_complete_record(archive_of, tmp_path):
    payloads = ["abc", "abc", "ab", "ab"]
    rows = [(n, f"https://a.invalid/{n}", html) for n, html in enumerate(payloads)]
    captured_at = datetime(2024, 5, 1, tzinfo=timezone.utc)
    index_df = archive_of(rows, min_revisit_bytes=3, captured_at=captured_at).index
    texts = []
    for _, file_name, offset, length in collect_tuples(
        index_df, "page_id", "file", "offset", "length"
    ):
        path = tmp_path / "an archive" / "records" / file_name
        texts.append(
            gzip.decompress(path.read_bytes()[offset : offset + length]).decode()
        )
    for text, record_type in zip(
        texts, ["response", "revisit", "response", "response"], strict=True
    ):
        header, block = text.split("\r\n\r\n", 1)
        assert header.startswith(f"WARC/1.1\r\nWARC-Type: {record_type}\r\n")
        assert "WARC-Date: 2024-05-01T00:00:00Z" in header
        assert (
            block[int(re.search(r"Content-Length: (\d+)", header)[1]) :] == "\r\n\r\n"
        )
    assert f"WARC-Refers-To: {re.search('<urn:uuid:.*>', texts[0])[0]}" in texts[1]
    assert texts[0].endswith("\nabc\r\n\r\n") and "\nabc" not in texts[1]


def test_decodes_only_selected_byte_ranges(archive_of, tmp_path):
    archive = archive_of(
        [(n, f"https://a.invalid/{n % 3}", f"page {n}") for n in range(30)]
    )
    predicate = "url = 'https://a.invalid/0'"
    # Deliberately corrupt all unselected records.
    for row in records(archive.index.filter(f"NOT {predicate}")):
        with open(tmp_path / "an archive" / "records" / row["file"], "r+b") as file:
            file.seek(row["offset"])
            file.write(b"?" * row["length"])
    for max_gap in (0, 10_000):
        records_df = archive.read(archive.index.filter(predicate), max_gap)
        assert collect_tuples(records_df, "page_id", "payload") == [
            (n, b"page %d" % n) for n in range(0, 30, 3)
        ]
    with pytest.raises(Exception, match="gzip"):
        archive.read(archive.index).collect()


def test_rebuilt_index_matches_original_index(spark, archive_of, tmp_path):
    payloads = [
        EMBEDDED_WARC_HEADER,
        None,
        EMBEDDED_WARC_HEADER,
        TextGenerator(2).text(100_000),
        "",
    ]
    rows = [
        (n or None, f"https://a.invalid/{n}", html)
        for n, html in enumerate(payloads * 2)
    ]
    original_archive = archive_of(rows)
    shutil.copytree(
        tmp_path / "an archive" / "records", tmp_path / "a copy" / "records"
    )
    copied_archive = WarcArchive(spark, str(tmp_path / "a copy"))
    copied_archive.build_index()
    assert collect_tuples(copied_archive.index) == collect_tuples(
        original_archive.index
    )


def make_warc_record(record_id, record_type, payload=b"", fields=""):
    """Build a synthetic WARC record with the loosely formatted headers that crawlers produce."""
    block = b"HTTP/1.1 200 OK\r\nserver:caf\xe9\r\n\r\n" + payload
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:x:{record_id}>\r\n{fields}"
        f"WARC-Target-URI: <https://a.invalid/{record_id}>\r\ncontent-length:{len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


@pytest.fixture
def scanned(spark, tmp_path):
    def write_and_index(*files):
        (tmp_path / "records").mkdir()
        for file_index, content in enumerate(files):
            (tmp_path / "records" / f"crawl {file_index}.warc.gz").write_bytes(content)
        archive = WarcArchive(spark, str(tmp_path))
        archive.build_index()
        return archive

    return write_and_index


def test_indexes_crawler_files_and_resolves_revisits(scanned):
    matching_digest, unmatched_digest = (
        f"WARC-Payload-Digest: sha1:{payload_digest(p)}\r\n" for p in (b"abc", b"x")
    )
    first_file = [
        make_warc_record(0, "warcinfo"),
        make_warc_record(1, "response", b"abc"),
        make_warc_record(2, "request"),
    ]
    second_file = [
        make_warc_record(
            3, "revisit", fields=f"{matching_digest}WARC-Refers-To: <urn:x:1>\r\n"
        ),
        make_warc_record(4, "revisit", fields=matching_digest),
        make_warc_record(5, "revisit", fields=unmatched_digest),
    ]
    archive = scanned(
        *(b"".join(map(gzip.compress, file)) for file in (first_file, second_file, []))
    )
    assert collect_tuples(archive.read_pages(archive.index), "url", "html") == [
        (f"https://a.invalid/{record_id}", html)
        for record_id, html in [(1, "abc"), (3, "abc"), (4, "abc"), (5, None)]
    ]
    assert collect_tuples(archive.read(archive.index), "page_id") == collect_tuples(
        archive.index, "page_id"
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (gzip.compress(make_warc_record(1, "response"))[:-5], "cut off"),
        (
            gzip.compress(
                make_warc_record(0, "warcinfo") + make_warc_record(1, "response")
            ),
            "one whole gzip member",
        ),
    ],
    ids=["cut off", "compressed as a whole"],
)
def test_indexing_rejects_truncated_or_multi_record_gzip_members(
    scanned, content, complaint
):
    with pytest.raises(Exception, match=f"ValueError: .*{complaint}"):
        scanned(content)


def test_empty_directory_produces_empty_index(scanned):
    assert scanned().index.isEmpty()


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [
        ByteRange(*args) for args in [(0, 10), (15, 10), (31, 10), (41, 90), (131, 500)]
    ]
    reads = coalesce_ranges(ranges, max_gap=5, max_read=100)
    assert list(reads) == [ranges[:2], ranges[2:4], ranges[4:]]


def test_empty_table(archive_of):
    archive = archive_of([])
    assert archive.read(archive.index).isEmpty()

"""Tests for WARC archiving. All pages and records are synthetic; some are deliberately corrupted."""

import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabstand.llm import queries, warc
from tests.comparing import assert_same_rows
from tests.llm.corpora import assert_job_matches_sql, random_text, with_clashing_columns

CAPTURE_TIME = "2024-03-11T07:00:00Z"
PAGE = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n</p>".ljust(99, "x")
PAGES = [
    (7, "https://example.org/a b\r\nWARC-Type: revisit", PAGE),
    (3, None, PAGE),
    (3, None, PAGE),
    (None, "https://example.org/", PAGE),
    (-9, "https://example.org/long", random_text(60_000, 1)),
    *[(i, "https://example.org/short", PAGE[:-1]) for i in (10, 11)],
    (12, "", None),
    (13, "", ""),
]


def make_external_record(record_type, block, *headers):
    lines = [
        b"WARC/1.0",
        b"warc-type:  " + record_type,
        *headers,
        b"content-length: %d" % len(block),
    ]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block


IMAGE_BYTES = bytes(range(256)) * 3 + b"\xf0\r\n\r\n\xff"
HTTP_CONTENT_TYPE_HEADER = b"Content-Type: application/http;msgtype=response"
EXTERNAL_RECORDS = [
    make_external_record(b"warcinfo", b"software: none\r\n\r\n"),
    make_external_record(
        b"response",
        b"HTTP/1.0 200 OK\r\nServer: caf\xe9\r\n\r\n" + IMAGE_BYTES,
        HTTP_CONTENT_TYPE_HEADER,
    ),
    make_external_record(
        b"resource", IMAGE_BYTES, b"WARC-Payload-Digest: sha1:NOTCHECKED"
    ),
    make_external_record(
        b"response", b"HTTP/1.0 200 cut off", HTTP_CONTENT_TYPE_HEADER
    ),
    make_external_record(b"revisit", b"", b"WARC-Payload-Digest: sha256:" + b"0" * 64),
]


def pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def records(spark, values):
    return spark.createDataFrame([(value,) for value in values], "record binary")


def collect_record_bytes(df):
    return sorted(bytes(row.record) for row in df.collect())


@pytest.mark.usefixtures("without_broadcasts")
def test_pages_round_trip_exactly_and_payloads_are_deduplicated(spark, tmp_path):
    records_df = warc.build_page_records(pages(spark, PAGES), CAPTURE_TIME)
    archive = warc.Archive(spark, str(tmp_path))
    archive.add(records_df)
    assert collect_record_bytes(archive.records()) == collect_record_bytes(records_df)
    assert len(pq.read_table(tmp_path / "payloads")) == 4
    parsed_df = warc.parse_records(archive.records()).select(
        warc.parse_page_id("WARC-Record-ID"),
        warc.header_field("WARC-Type"),
        warc.parse_page_id("WARC-Refers-To"),
        "payload",
    )
    assert_same_rows(
        [(*row[:3], row.payload.decode()) for row in parsed_df.collect()],
        [
            (i, *(("revisit", 3) if i == 7 else ("response", None)), html or "")
            for i, _, html in PAGES
        ],
    )


def test_external_warc_records_round_trip_unchanged(spark, tmp_path):
    gzip_members = [gzip.compress(record + b"\r\n\r\n") for record in EXTERNAL_RECORDS]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(gzip_members))
    archive = warc.Archive(spark, str(tmp_path / "archive"))
    page_records_df = warc.build_page_records(pages(spark, PAGES), CAPTURE_TIME)
    archive.add(
        warc.read_warc_files(spark, str(tmp_path / "crawl.warc.gz")).union(
            page_records_df
        )
    )
    warc.write_warc_files(archive.records(), str(tmp_path / "out"))
    assert collect_record_bytes(
        warc.read_warc_files(spark, str(tmp_path / "out"))
    ) == sorted(EXTERNAL_RECORDS + collect_record_bytes(page_records_df))


def test_incremental_crawl_adds_only_new_payloads(spark, tmp_path):
    archive = warc.Archive(spark, str(tmp_path))
    archive.add(records(spark, [EXTERNAL_RECORDS[1], None]))
    archive.add(records(spark, EXTERNAL_RECORDS[:3]))
    assert collect_record_bytes(archive.records()) == sorted(
        [EXTERNAL_RECORDS[1], *EXTERNAL_RECORDS[:3]]
    )
    assert len(pq.read_table(tmp_path / "payloads")) == 2


def test_declared_digest_mismatch_raises(spark, tmp_path):
    digest_header = (
        b"WARC-Payload-Digest: sha256:" + hashlib.sha256(b"other").hexdigest().encode()
    )
    with pytest.raises(Exception, match="declared digest"):
        warc.Archive(spark, str(tmp_path)).add(
            records(spark, [make_external_record(b"resource", b"x", digest_header)])
        )


def test_corrupt_payload_raises(spark, tmp_path):
    digest = hashlib.sha256(IMAGE_BYTES).hexdigest()
    pq.write_to_dataset(
        pa.table({"digest": [digest], "payload": [IMAGE_BYTES[:-1]]}),
        tmp_path / "payloads",
    )
    archive = warc.Archive(spark, str(tmp_path))
    archive.add(records(spark, [EXTERNAL_RECORDS[2]]))
    with pytest.raises(Exception, match="damaged or missing payload"):
        archive.records().collect()


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(EXTERNAL_RECORDS[1][:-5])
    with pytest.raises(Exception, match="cut-off WARC record"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive = warc.Archive(spark, str(tmp_path))
    archive.add(warc.build_page_records(pages(spark, []), CAPTURE_TIME))
    assert archive.records().collect() == []


def test_job_matches_reference_sql(spark, usual_data, tmp_path):
    pq.write_table(
        pa.table(list(map(list, zip(*PAGES))), ["page_id", "url", "html"]),
        tmp_path / "pages.parquet",
    )
    for data_dir in (usual_data, str(tmp_path)):
        assert_job_matches_sql(spark, queries.archived_pages, data_dir, "pages")

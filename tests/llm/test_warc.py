"""Tests for WARC I/O. All pages and archives are synthetic, and some are deliberately corrupt."""

import io
from pathlib import Path

import pytest
import zstandard

from reelrank.llm.queries import ARCHIVED_PAGES_SQL, archive_pages
from reelrank.llm.warc import (
    extract_archived_pages,
    find_archives,
    read_warc,
    write_warc,
)
from reelrank.llm.warc_format import read_records, serialize_record
from tests.comparing import assert_matches_sql
from tests.llm.samples import EDGE_CASE_TEXTS, by_id, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:uuid:1>",
    "WARC-Date": "2024-05-06T07:08:09Z",
    "WARC-Target-URI": "http://example.com/",
}
VALID_RECORD = serialize_record(WARC_HEADERS, b"hello\r\n\r\nworld")


def make_edge_case_pages() -> list[tuple]:
    htmls = [*EDGE_CASE_TEXTS, "é" * 50, "a" * 99, "\r\n\r\nWARC/1.1\r\n" * 20] * 3
    htmls += [f"<p>{generate_text(80, n)}</p>" for n in range(200)] + [
        generate_text(50, "hot")
    ] * 100
    return [(1000 - n, f"http://example.com/{n}", html) for n, html in enumerate(htmls)]


def read_record_errors(archive: bytes) -> list[str | None]:
    return [record.error for record in read_records(io.BytesIO(archive))]


@pytest.mark.parametrize("is_large", [False, True])
def test_round_trip_matches_reference_sql(spark, tmp_path, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    spark.createDataFrame(make_edge_case_pages(), PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    sql = f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'; {ARCHIVED_PAGES_SQL}"
    assert_matches_sql(archive_pages(spark, str(tmp_path)), str(tmp_path), sql)


def test_archive_rollover_preserves_all_pages(spark, tmp_path):
    pages = [*make_edge_case_pages(), (1, None, "x"), (2, "a b\r\nc", "y")]
    output_dir = f"{tmp_path}/with space"
    manifest = write_warc(
        spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(1), output_dir, 60_000
    ).collect()
    assert len(manifest) > 1 and sum(row.n_records for row in manifest) == len(pages)
    magic_numbers = {path.read_bytes()[:4] for path in Path(output_dir).iterdir()}
    assert b"\x5d\x2a\x4d\x18" in magic_numbers

    records_df = read_warc(find_archives(spark, output_dir), strict=True)
    rows = by_id(extract_archived_pages(records_df))
    for page_id, _, html in pages:
        assert rows[rows[page_id].refers_to or page_id].html == (html or "")
    assert (rows[1].url, rows[2].url) == ("about:blank", "a%20b%0D%0Ac")
    headers = [row.fields for row in records_df.collect()]
    record_ids = {fields["warc-record-id"] for fields in headers}
    assert len(record_ids) == len(pages) and {
        f.get("warc-refers-to") for f in headers
    } <= record_ids | {None}


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"HTTP/1.1"), "version"),
        (VALID_RECORD.replace(b"Length: 14", b"Length: 13"), "length"),
        (VALID_RECORD.replace(b"Length: 14", b"Length: -1"), "content-length"),
        (VALID_RECORD.replace(b"2024-05-06T", b"yesterday "), "warc-date"),
        (VALID_RECORD.replace(b"WARC-Type:", b"WARC-Type"), "named field"),
        (VALID_RECORD + VALID_RECORD, "length"),
        (serialize_record(WARC_HEADERS | {"WARC-Target-URI": None}, b""), "target"),
        (
            serialize_record(WARC_HEADERS | {"WARC-Block-Digest": "sha1:AAAA"}, b"x"),
            "digest",
        ),
    ],
)
def test_malformed_record_is_reported_without_affecting_others(record, complaint):
    first, error, last = read_record_errors(
        b"".join(map(zstandard.compress, [VALID_RECORD, record, VALID_RECORD]))
    )
    assert first is None and last is None and complaint in error


def test_reads_format_variants_from_other_writers():
    samples = [
        serialize_record(WARC_HEADERS, generate_text(50, n).encode())
        for n in range(100)
    ]
    dictionary = zstandard.train_dictionary(2000, samples)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    extra_headers = {
        "WARC-Block-Digest": "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ",
        "Note": "a\r\n b",
    }
    frames = [
        b"\x5d\x2a\x4d\x18"
        + len(dictionary).to_bytes(4, "little")
        + dictionary.as_bytes(),
        compressor.compress(serialize_record(WARC_HEADERS | extra_headers, b"")),
        b"\x50\x2a\x4d\x18\x02\x00\x00\x00hi",
        compressor.compress(serialize_record(WARC_HEADERS, bytes(500_000))),
    ]
    empty_record, zero_filled_record = read_records(io.BytesIO(b"".join(frames)))
    assert (empty_record.offset, empty_record.fields["note"]) == (len(frames[0]), "a b")
    assert zero_filled_record.payload == bytes(500_000)
    assert all(read_record_errors(b"".join(frames[1:])))


def test_reports_truncation_at_any_offset():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(VALID_RECORD)
    for size in range(1, len(frame)):
        intact_error, truncated_error = read_record_errors(frame + frame[:size])
        assert intact_error is None and truncated_error


def test_strict_read_raises_on_corrupt_archive(spark, tmp_path):
    (tmp_path / "bad.warc.zst").write_bytes(
        zstandard.compress(VALID_RECORD) + b"rubbish"
    )
    archives = find_archives(spark, str(tmp_path))
    assert [bool(row.error) for row in read_warc(archives).collect()] == [False, True]
    with pytest.raises(Exception, match="no Zstandard frame"):
        read_warc(archives, strict=True).collect()

"""Tests for extracting archives and rebuilding from them. The corrupt archives are synthetic."""

import csv
import hashlib
import io
import re
import warnings
import zipfile
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from reelrank.plans.consolidation import consolidate_deliveries
from reelrank.plans.duckdb_sql import TOP_THREE_PER_GENRE
from reelrank.plans.rebuild import (
    load_unpacked_csv,
    rebuild_and_search,
    unpack_archives,
)
from reelrank.plans.search import Search
from reelrank.sources.records import split_records
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.samples import at, make_dataset_zip, write_tables, make_zip

MOVIES_CSV = (
    '﻿id,title,genres\r\n1,"Two\r\n""Lines"", The (2000)",War\r\n2,5" Tall (2001),War'
)
RATINGS_CSV = "header\n1,1,4,1\n1,3,1,1\n"
VALID_ZIP = make_dataset_zip(MOVIES_CSV, RATINGS_CSV)
UNCOMPRESSED_ZIP = make_dataset_zip(MOVIES_CSV, RATINGS_CSV, zipfile.ZIP_STORED)


def write_archives(directory: Path, archives: list[bytes | None]) -> str:
    rows = [
        (archive_id, at("2024-01-01"), content)
        for archive_id, content in enumerate(archives)
    ]
    return write_tables(directory / "in", dataset_archives=rows[::-1])


def amend_zip(content: bytes, comment: bytes = b"", **members: str) -> bytes:
    buffer = io.BytesIO(content)
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "a"
    ) as archive:
        archive.comment = comment
        for name, text in members.items():
            archive.writestr(f"dataset/{name}.csv", text)
    return buffer.getvalue()


def test_unpack_returns_manifest_and_writes_landing_files(spark, tmp_path, out):
    both_unreadable = ("unreadable", "unreadable")
    cases = [
        (amend_zip(VALID_ZIP, tags="not wanted"), ("ok", "ok")),
        (
            amend_zip(make_dataset_zip("superseded", RATINGS_CSV), movies=MOVIES_CSV),
            ("ok", "ok"),
        ),
        (
            make_zip(
                {"dataset/Movies.csv": MOVIES_CSV, "dataset/ratings.csv": RATINGS_CSV}
            ),
            ("missing", "ok"),
        ),
        (UNCOMPRESSED_ZIP.replace(b"Tall", b"Fall"), ("unreadable", "ok")),
        (
            amend_zip(VALID_ZIP, é="a bad name").replace("/é.".encode(), b"/\xff\xff."),
            ("ok", "ok"),
        ),
        (make_zip({}), ("missing", "missing")),
        (None, both_unreadable),
        (b"<html>Not found</html>", both_unreadable),
        (VALID_ZIP[:-1], both_unreadable),
        (amend_zip(VALID_ZIP, b"a comment")[:-3], both_unreadable),
        (make_zip({"inner.zip": VALID_ZIP}, zipfile.ZIP_STORED)[:-40], both_unreadable),
    ]
    data_dir = write_archives(tmp_path, [content for content, _ in cases])
    expected_manifest, expected_files = [], {}
    for archive_id, (_, statuses) in enumerate(cases):
        for member, text, status in zip(
            ("movies.csv", "ratings.csv"), (MOVIES_CSV, RATINGS_CSV), statuses
        ):
            size_and_checksum = (None, None)
            if status == "ok":
                content = expected_files[
                    Path(out, "landing", str(archive_id), member)
                ] = text.encode()
                size_and_checksum = (len(content), hashlib.sha256(content).hexdigest())
            expected_manifest.append((archive_id, member, status, *size_and_checksum))

    for _ in range(2):
        assert (
            collect_sorted_rows(unpack_archives(spark, data_dir, out))
            == expected_manifest
        )
        assert {
            path: path.read_bytes() for path in Path(out, "landing").glob("*/*")
        } == expected_files
        next(iter(expected_files)).write_text("stale")


def test_rebuild_skips_invalid_archives_entirely(spark, tmp_path, out, warehouse):
    data_dir = write_archives(
        tmp_path,
        [
            make_dataset_zip("h\n1,Skipped (1999),War\n", "h\n1,1,1,1\n\n"),
            VALID_ZIP,
            VALID_ZIP,
            make_dataset_zip(
                "h\n1,Later (1999),War\n3,Elsewhere (1999),War\n", "h\n1,1,1,1\n1,2,2,1"
            ),
            make_dataset_zip(b"h\n4,\xff (1999),War\n", "h\n1,1,1,1\n"),
            make_dataset_zip('h\n4,"Open (1999),War\n5,B (1999),War\n', "h\n1,1,1,1\n"),
            make_zip({"dataset/ratings.csv": "h\n1,1,1,1\n"}),
            None,
        ],
    )
    for _ in range(2):
        assert collect_sorted_rows(rebuild_and_search(spark, data_dir, out)) == [
            (1, "War", 'Two\r\n"Lines", The', 2000, 3.0),
            (2, "War", '5" Tall', 2001, 2.0),
            (3, "War", "Elsewhere", 1999, 1.0),
        ]
    skipped_df = warehouse.table("quarantine/skipped_archives").read()
    assert collect_sorted_rows(skipped_df, "archive_id", "reason") == [
        (0, "field_count"),
        (4, "undecodable"),
        (5, "quote"),
        (6, "missing"),
        (7, "unreadable"),
    ]
    assert spark.table(f"{warehouse.name}_serving.catalog").count() == 3
    search_df = rebuild_and_search(
        spark, "not read", out, Search(pattern="Tall"), rebuild=False
    )
    assert collect_sorted_rows(search_df, "year") == [(2001,)]


def read_with_stdlib(content: bytes | None) -> tuple[list, list]:
    """Parse an archive's movies and votes with the standard library; return empty lists if invalid."""

    def read_csv_member(archive, member):
        text = archive.read(f"dataset/{member}.csv").decode().partition("\n")[2]
        return csv.reader(io.StringIO(text, newline=""), strict=True)

    def extract_number(text, pattern):
        return re.fullmatch(f" *({pattern}) *", text)[1]

    int_pattern = "[0-9]{1,18}"
    decimal_pattern = r"[+-]?[0-9]+(\.[0-9]+)?"
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        movies = [
            (int(extract_number(key, int_pattern)), title, genres)
            for key, title, genres in read_csv_member(archive, "movies")
        ]
        return movies, [
            (
                int(extract_number(key, int_pattern)),
                float(extract_number(rating, decimal_pattern)),
            )
            for _, key, rating, _ in read_csv_member(archive, "ratings")
        ]
    except (zipfile.BadZipFile, csv.Error, KeyError, TypeError, ValueError):
        return [], []


def test_rebuild_from_sample_archives_matches_reference_sql(
    spark, medium_dir, tmp_path
):
    archives = pq.read_table(f"{medium_dir}/dataset_archives.parquet").sort_by(
        "archive_id"
    )
    parsed_archives = [
        read_with_stdlib(content) for content in archives["zip_bytes"].to_pylist()
    ]
    movie_records = [record for movies, _ in parsed_archives for record in movies]
    reference_dir = write_tables(
        tmp_path,
        movies=[(line_no, *record) for line_no, record in enumerate(movie_records)],
        ratings=[
            (None, *vote, None, at("2024-01-01"))
            for _, votes in parsed_archives
            for vote in votes
        ],
    )
    assert_matches_sql(
        rebuild_and_search(spark, medium_dir), reference_dir, TOP_THREE_PER_GENRE
    )


@given(
    st.lists(
        st.lists(st.text('",aé\r\n', max_size=4), min_size=2, max_size=3), max_size=6
    ),
    st.sampled_from(["\n", "\r\n"]),
    st.booleans(),
    st.integers(1, 12),
)
def test_split_records_is_independent_of_chunk_boundaries(
    rows, newline, omit_final_newline, chunk_bytes
):
    def format_csv_row(row):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    records = [*map(format_csv_row, rows), '5" tall,x']
    text = newline.join(['a "header', *records]) + (
        "" if omit_final_newline else newline
    )
    chunks = split_records(io.BytesIO(text.encode()), chunk_bytes)
    assert [record for chunk in chunks for record in chunk.to_pylist()] == records


def test_unpacked_files_load_independently_in_archive_order(spark, tmp_path, out):
    later_archive = make_dataset_zip("h\n1,Tenth,War\n4,Good,War\n", "h\n1,1,good,1")
    data_dir = write_archives(
        tmp_path, [None, None, VALID_ZIP, VALID_ZIP, *[None] * 6, later_archive]
    )
    for _ in range(2):
        assert collect_sorted_rows(load_unpacked_csv(spark, data_dir, out)) == [
            (1, 'Two\n"Lines", The (2000)', "War", 4.0),
            (2, '5" Tall (2001)', "War", None),
            (3, None, None, 1.0),
            (4, "Good", "War", None),
        ]


def test_consolidates_deliveries_by_source_precedence(spark, tmp_path, out, warehouse):
    day = at("2024-01-01")
    archive = make_dataset_zip(
        "h\n2,Zip (2000),War\n3,Zip (2000),War|War", "h\n,1,1,\n,3,2,\n,4,2,"
    )
    data_dir = write_tables(
        tmp_path / "in",
        movies=[(1, 1, "Row (2000)", "War"), (2, 4, "No year", "War")],
        ratings=[(1, 1, 5.0, day, day)] * 2,
        movie_lines=[("a", 1 + n, f"{n},File (2000),War") for n in (1, 2, 4)]
        + [("b", 2, "x")],
        rating_lines=[("a", 2, ",1,1,"), ("a", 3, ",2,4,")],
        dataset_archives=[(1, day, archive), (2, day, None)],
    )
    for _ in range(2):
        merged_df = consolidate_deliveries(spark, data_dir, out)
        assert collect_sorted_rows(
            merged_df, "movie_id", "title", "rating", "n_votes", "source"
        ) == [
            (1, "Row", 3.0, 4, "rows"),
            (2, "File", 4.0, 1, "files"),
            *[(3, "Zip", 2.0, 1, "archives")] * 2,
        ]
    assert collect_sorted_rows(warehouse.catalog.read()) == collect_sorted_rows(
        merged_df.drop("n_votes", "source")
    )
    assert collect_sorted_rows(
        warehouse.table("reports/rejected_deliveries").read().drop("report")
    ) == [
        ("archives", "2", "unreadable"),
        ("files", "b", "field_count"),
    ]

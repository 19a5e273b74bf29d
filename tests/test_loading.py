"""Test loads and rebuilds from tables and CSV files. The malformed lines here are synthetic."""

import csv
import io
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.errors import RejectedRowsError
from reelrank.plans.catalog import build_catalog, catalog_surrogate_ids, write_serving
from reelrank.plans.loading import (
    load_movies,
    load_movies_csv,
    load_ratings,
    validate_csv_files,
)
from reelrank.plans.rebuild import ResumableRebuild
from reelrank.plans.staging import stage_movies, stage_rating_means
from reelrank.session import session_settings
from reelrank.sources.csv_files import (
    MOVIES_LAYOUT,
    movie_records,
    parse_records,
    scan_lines,
)
from tests.comparing import rows_moved, collect_sorted_rows
from tests.samples import at, write_files, write_tables


@pytest.fixture
def data_dir(tmp_path):
    day = at("2024-01-01")
    return write_tables(
        tmp_path / "in",
        movies=[
            (1, 1, "A (2000)", f"War|{'g' * 61}|Drama"),
            (2, None, "B (2000)", "War"),
        ],
        ratings=[
            (1, 1, 4.0, day, day),
            (1, None, 4.0, day, day),
            (1, 1, None, day, day),
        ],
    )


def parse_movie_lines(spark, lines):
    lines_df = spark.createDataFrame([(line,) for line in lines], "line_text STRING")
    return collect_sorted_rows(
        parse_records(lines_df, MOVIES_LAYOUT), *MOVIES_LAYOUT.loaded, "reason"
    )


@pytest.mark.parametrize(
    ("line", "record"),
    [
        ('007,"a ""b"", c",', (7, 'a "b", c', "")),
        (' 1 , "a" ,b"', (1, ' "a" ', 'b"')),
        ('"1","a\\","\0"""', (1, "a\\", '\0"')),
    ],
)
def test_fields_are_unquoted_and_otherwise_unchanged(spark, line, record):
    assert parse_movie_lines(spark, [line]) == [(*record, None)]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.text('",\\ \t#é\r\n', max_size=6)] * 2), min_size=50, max_size=80
    )
)
def test_csv_writer_output_round_trips(spark, text_pairs):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    records = [(movie_id, *pair) for movie_id, pair in enumerate(text_pairs)]
    assert parse_movie_lines(spark, map(to_csv_line, records)) == [
        (*record, None) for record in records
    ]


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    line_numbers = range(2, 300)
    text = "0,Header,Like a record\r\n" + "\r\n".join(
        f"{n},Title,War" for n in line_numbers
    )
    lines_df = scan_lines(spark.read, write_files(tmp_path, big=text))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        records_df = movie_records(lines_df)
    assert collect_sorted_rows(records_df, "line_no", "movie_id", "genres") == [
        (n, n, "War") for n in line_numbers
    ]


def test_load_is_atomic_per_file_and_idempotent(tmp_path, warehouse):
    files = {
        "a": "h\n1,First,X\n1,Second,X\n",
        "b": "h\n2,Lost,X\n\nbad\n",
        "c": "h\n01,Third,X",
    }
    path = write_files(tmp_path / "files", **files)
    for _ in range(2):
        load_movies(warehouse, path)
        assert collect_sorted_rows(warehouse.movies.read()) == [(1, "First", "X")]
    rejected_df = warehouse.table("quarantine/movies_files").read()
    assert collect_sorted_rows(rejected_df) == [
        (f"file:{path}/b.csv", 3, "", "field_count")
    ]


def test_strict_load_fails_on_malformed_file(tmp_path, out, warehouse):
    path = write_files(tmp_path / "files", a="h\n1,1,4,1\n", b="h\n1,1,good,1\n")
    with pytest.raises(RejectedRowsError, match="good"):
        load_ratings(warehouse, path, strict=True)
    assert not Path(out).exists()
    load_ratings(warehouse, f"{path}/a.csv", strict=True)
    assert collect_sorted_rows(warehouse.means.read()) == [(1, 4.0)]


def test_reports_use_source_file_names(spark, awkward_dir, out, warehouse):
    validate_csv_files(spark, awkward_dir, out)
    validation_df = (
        warehouse.table("reports/file_verdicts")
        .read()
        .filter(F.col("source") == "movies")
    )
    assert collect_sorted_rows(validation_df.drop("source")) == [
        ("B.csv", 1, 0, True),
        ("_empty.csv", 0, 0, True),
        ("a/bad.csv", 1, 14, False),
        ("b +%é.csv", 90, 0, True),
    ]
    load_movies_csv(spark, awkward_dir, out)
    rejected_df = warehouse.table("quarantine/movies_files").read()
    assert collect_sorted_rows(rejected_df, "file_name", "line_no") == [
        ("a/bad.csv", 3)
    ]


@pytest.mark.parametrize(
    ("job", "quarantine", "n_rows"),
    [
        (stage_movies, "movies_without_id", 1),
        (stage_rating_means, "not_votes", 2),
        (build_catalog, "too_wide", 1),
    ],
)
def test_invalid_rows_are_quarantined(
    spark, data_dir, out, warehouse, job, quarantine, n_rows
):
    job(spark, data_dir, out)
    assert warehouse.table(f"quarantine/{quarantine}").read().count() == n_rows


@pytest.mark.parametrize("job", [stage_rating_means, build_catalog])
def test_strict_jobs_fail_and_write_nothing(spark, data_dir, out, job):
    with pytest.raises(RejectedRowsError):
        job(spark, data_dir, out, strict=True)
    assert not Path(out).exists()


def test_catalog_build_requires_both_staging_tables(spark, data_dir, out, warehouse):
    stage_movies(spark, data_dir, out)
    with pytest.raises(FileNotFoundError):
        write_serving(warehouse)
    stage_rating_means(spark, data_dir, out)
    write_serving(warehouse)
    assert collect_sorted_rows(warehouse.catalog.read(), "genre") == [
        ("Drama",),
        ("War",),
    ]


def test_append_duplicates_catalog_rows_and_overwrite_does_not(spark, data_dir, out):
    row_counts = [
        build_catalog(spark, data_dir, out, append).count()
        for append in (True, True, False)
    ]
    assert row_counts == [2, 4, 2]


def test_appended_surrogate_ids_continue_from_max_id(spark, data_dir, out):
    catalog_surrogate_ids(spark, data_dir, out)
    rows = collect_sorted_rows(
        catalog_surrogate_ids(spark, data_dir, out), "id", "genre"
    )
    assert rows == [(1, "Drama"), (2, "War"), (3, "Drama"), (4, "War")]


@pytest.mark.parametrize("stop_after", ["movies", "means"])
def test_interrupted_rebuild_keeps_old_catalog_until_resumed(
    spark, tmp_path, warehouse, stop_after
):
    def read_published_rows():
        serving_df = spark.table(f"{warehouse.name}_serving.catalog")
        assert collect_sorted_rows(serving_df) == collect_sorted_rows(
            warehouse.catalog.read()
        )
        return collect_sorted_rows(serving_df, "title", "rating")

    ratings_path = write_files(tmp_path / "ratings", a="h\n1,1,4,1\n1,1,5,1\n")
    old_movies_path = write_files(tmp_path / "old", a="h\n1,Old (2000),War\n")
    new_movies_path = write_files(tmp_path / "new", a="h\n1,New (2000),War\n")
    ResumableRebuild(warehouse, "monday").run(old_movies_path, ratings_path)
    ResumableRebuild(warehouse, "tuesday").run(
        new_movies_path, ratings_path, stop_after
    )

    resumed_rebuild = ResumableRebuild(warehouse, "tuesday")
    assert resumed_rebuild.finished_stages()[-1] == stop_after
    assert read_published_rows() == [("Old", 4.5)]
    resumed_rebuild.run(str(tmp_path / "not read again"), ratings_path)
    assert read_published_rows() == [("New", 4.5)]


def test_input_lines_keep_file_name_and_line_number_regardless_of_content(
    spark, tmp_path, warehouse
):
    lines = [
        ("a", 1, "id"),
        ("a", 2, '1,"Two\nLines",X'),
        ("b", 1, '{"piece_of":"0","from_line":2}'),
        ("b", 9, "1,Later,X"),
        ("c", 2, "2,Lost,X"),
        ("c", 7, "bad"),
    ]
    data_dir = write_tables(tmp_path / "lines", movie_lines=lines)
    assert collect_sorted_rows(load_movies_csv(spark, data_dir, warehouse.folder)) == [
        (1, "Two\nLines", "X")
    ]
    rejected_df = warehouse.table("quarantine/movies_files").read()
    assert collect_sorted_rows(rejected_df) == collect_sorted_rows(
        validate_csv_files(spark, data_dir).drop("source")
    )
    assert collect_sorted_rows(rejected_df, "file_name", "line_no") == [("c", 7)]


def test_rating_files_are_scanned_once_without_writing_raw_votes(
    spark, tmp_path, warehouse
):
    votes = "".join(f"{n},{n % 2},{1 + n % 4},1\n" for n in range(20_000))
    files = {
        "good": f"9,1,99,9\n{votes}",
        "only_header": "9,5,5,9",
        "bad": f"h\n{votes}1,1,x,1",
    }
    path = write_files(tmp_path / "files", **files)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "60000"}):
        with rows_moved(spark) as row_counts:
            load_ratings(warehouse, path)
    assert collect_sorted_rows(warehouse.means.read()) == [(0, 2.0), (1, 3.0)]
    assert collect_sorted_rows(
        warehouse.table("quarantine/ratings_files").read(), "line_no"
    ) == [(20_002,)]
    assert 40_000 < row_counts["read"] < 41_000 and row_counts["written"] < 100


def test_multi_line_option_loads_titles_with_newlines(tmp_path, warehouse):
    path = write_files(
        tmp_path / "a b+c", a='h\r\n1,"Two\r\nLines",X\r\n', b="h\n1,Later,X"
    )
    Path(path, "c.csv").write_bytes(b"h\n2,\xff,X")
    load_movies(warehouse, path, multi_line=True)
    assert collect_sorted_rows(warehouse.movies.read()) == [(1, "Two\nLines", "X")]
    rejected_df = warehouse.table("quarantine/movies_files").read()
    assert collect_sorted_rows(rejected_df, "file_name", "reason") == [
        (f"file:{path}/c.csv", "undecodable")
    ]

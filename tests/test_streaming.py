"""Tests for streaming jobs, including interrupted micro-batches and out-of-order input."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelrank.plans.catalog import build_catalog, read_catalog
from reelrank.plans.staging import read_staged_means, read_staged_movies
from reelrank.plans.votes import is_complete_vote, is_late, is_vote, read_ratings
from reelrank.session import BACKLOG_BATCHES_KEY, BATCH_BYTES_KEY, session_settings
from reelrank.sources.inputs import input_path, read_input
from reelrank.streaming import duckdb_sql as sql
from reelrank.streaming.charts import DailyGenreVotes, GenreLeaderboard, MostVotedCharts
from reelrank.streaming.listings import (
    FirstWeekVotes,
    LiveCatalog,
    stream_movie_changes,
)
from reelrank.streaming.requests import BestHitAnswers
from reelrank.streaming.sessions import RatingSessions, stream_rating_sessions
from reelrank.streaming.votes import (
    DeduplicatedVotes,
    CurrentVoteMeans,
    RatingFileMeans,
)
from tests.comparing import assert_matches_sql, rows_moved, collect_sorted_rows
from tests.samples import at, write_tables


@pytest.fixture
def one_batch_per_run(spark):
    with session_settings(spark, {BACKLOG_BATCHES_KEY: "1"}):
        yield


def make_job(job_class, warehouse, data_dir):
    """Instantiate a streaming job with the static tables it requires."""
    static_readers = {
        GenreLeaderboard: [read_staged_movies],
        DailyGenreVotes: [read_staged_movies],
        LiveCatalog: [read_staged_movies, read_staged_means],
        BestHitAnswers: [read_catalog],
    }
    return job_class(
        warehouse,
        *[
            read(warehouse.spark, data_dir)
            for read in static_readers.get(job_class, [])
        ],
    )


def write_third_of_table(spark, data_dir, table, landing_dir, split_index):
    """Append every third row of a table to the landing directory, ignoring event-time order."""
    df = read_input(spark, data_dir, table).withColumn(
        "no", F.monotonically_increasing_id()
    )
    split_df = df.filter(F.col("no") % 3 == split_index).drop("no")
    split_df.write.parquet(input_path(landing_dir, table), "append")


def simulate_uncommitted_batch(warehouse, batch_id, last_write_too):
    """Simulate a mid-batch crash by deleting the batch's checkpoint commit files.

    If `last_write_too` is set, also delete the _SUCCESS marker of the batch's last write.
    """
    warehouse_dir = Path(warehouse.folder.removeprefix("file:"))
    for commit_file in warehouse_dir.glob("streams/*/checkpoint/commits/*"):
        if commit_file.name in (str(batch_id), f".{batch_id}.crc"):
            commit_file.unlink()
    if last_write_too:
        success_markers = warehouse_dir.rglob(f"*-batch{batch_id}/_SUCCESS")
        max(success_markers, key=lambda marker: marker.stat().st_mtime_ns).unlink()


EXPECTED_SQL_BY_JOB = {
    DeduplicatedVotes: sql.DISTINCT_VOTES,
    CurrentVoteMeans: sql.CURRENT_VOTE_MEANS,
    RatingSessions: sql.RATING_SESSIONS,
    GenreLeaderboard: sql.GENRE_LEADERBOARD,
    DailyGenreVotes: sql.DAILY_GENRE_VOTES,
    MostVotedCharts: sql.FOUR_WEEK_CHARTS,
    LiveCatalog: sql.EDITED_CATALOG,
    BestHitAnswers: sql.BEST_HITS,
    FirstWeekVotes: sql.FIRST_WEEK_VOTES,
}


@pytest.mark.parametrize("kind", EXPECTED_SQL_BY_JOB)
@pytest.mark.usefixtures("one_batch_per_run")
def test_handles_out_of_order_input_and_interrupted_batches(
    spark, awkward_dir, tmp_path, warehouse, kind
):
    landing_dir = str(tmp_path / "landing")
    for batch_id in range(3):
        for table in kind.inputs:
            write_third_of_table(spark, awkward_dir, table, landing_dir, batch_id)
        result_df = make_job(kind, warehouse, awkward_dir).run(landing_dir)
        if batch_id:
            simulate_uncommitted_batch(
                warehouse, batch_id, last_write_too=batch_id == 2
            )
            result_df = make_job(kind, warehouse, awkward_dir).run(landing_dir)
    assert_matches_sql(result_df, awkward_dir, EXPECTED_SQL_BY_JOB[kind])


def test_backlog_is_split_into_batches_and_rerun_is_idempotent(small_dir, warehouse):
    for _ in range(2):
        job = MostVotedCharts(warehouse)
        assert_matches_sql(job.run(small_dir), small_dir, sql.FOUR_WEEK_CHARTS)
        assert len(job.weekly.versions()) == 3


@pytest.mark.usefixtures("one_batch_per_run")
def test_file_with_old_modification_time_is_not_skipped(
    spark, small_dir, tmp_path, warehouse
):
    landing_dir = tmp_path / "landing"
    job = DeduplicatedVotes(warehouse)
    for split_index in range(3):
        existing_files = set(landing_dir.rglob("part-*"))
        write_third_of_table(spark, small_dir, "ratings", str(landing_dir), split_index)
        if split_index == 2:
            for path in set(landing_dir.rglob("part-*")) - existing_files:
                os.utime(path, (1e9, 1e9))
        job.run(str(landing_dir))
    assert_matches_sql(job.read(), small_dir, sql.DISTINCT_VOTES)


@pytest.mark.usefixtures("one_batch_per_run")
def test_replayed_file_batch_does_not_duplicate_votes_or_bad_lines(
    awkward_dir, warehouse
):
    job = RatingFileMeans(warehouse)
    job.run(awkward_dir)
    simulate_uncommitted_batch(warehouse, 0, last_write_too=True)
    assert_matches_sql(job.run(awkward_dir), awkward_dir, sql.VALID_LINE_MEANS)
    reasons = [*["rating"] * 6, "movie_id", "field_count"]
    assert collect_sorted_rows(
        job.bad_lines.read(), "file_name", "line_no", "reason"
    ) == [("01", line_no, reason) for line_no, reason in enumerate(reasons, start=3)]


@pytest.mark.usefixtures("one_batch_per_run")
def test_quarantine_tables_capture_invalid_and_late_records(
    spark, awkward_dir, warehouse
):
    job_classes = DeduplicatedVotes, DailyGenreVotes, BestHitAnswers, LiveCatalog
    dedup_job, daily_job, search_job, catalog_job = jobs = [
        make_job(cls, warehouse, awkward_dir) for cls in job_classes
    ]
    for job in jobs:
        job.run(awkward_dir)

    ratings_df = read_ratings(spark, awkward_dir)
    catalog_df = read_catalog(spark, awkward_dir)
    assert (
        dedup_job.incomplete.read().count()
        == ratings_df.filter(~is_complete_vote()).count()
        > 0
    )
    late_df = ratings_df.filter(is_vote() & is_late()).join(
        catalog_df, "movie_id", "left_semi"
    )
    assert daily_job.late_votes.read().count() == late_df.count() > 0
    search_log_df = read_input(spark, awkward_dir, "search_log")
    invalid_df = search_log_df.filter(
        F.col("title_regex").isin("(war", "*war")
    ).distinct()
    assert collect_sorted_rows(search_job.invalid.read()) == collect_sorted_rows(
        invalid_df, "request_id", "title_regex"
    )
    null_id_df = read_input(spark, awkward_dir, "movie_changes").filter(
        "movie_id IS NULL"
    )
    assert (
        collect_sorted_rows(catalog_job.without_id.read())
        == collect_sorted_rows(null_id_df)
        != []
    )


def test_late_vote_merges_two_sessions(spark, tmp_path):
    def make_vote(minute, arrival_day):
        return (
            1,
            1,
            3.0,
            at("2024-01-01", minutes=minute),
            at("2024-01-02", days=arrival_day),
        )

    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "out")
    batches = [
        [make_vote(0, 0), make_vote(60, 0), make_vote(91, 5)],
        [make_vote(30, 9)],
    ]
    for batch_id, (votes, expected_sizes) in enumerate(
        zip(batches, [[1, 1, 1], [1, 3]], strict=True)
    ):
        ratings_df = read_ratings(
            spark, write_tables(tmp_path / str(batch_id), ratings=votes)
        )
        ratings_df.write.parquet(input_path(landing_dir, "ratings"), "append")
        sessions_df = stream_rating_sessions(spark, landing_dir, output_dir)
        assert collect_sorted_rows(sessions_df, "n_votes") == [
            (size,) for size in expected_sizes
        ]


def test_long_running_query_picks_up_new_files(spark, small_dir, tmp_path, warehouse):
    landing_dir = str(tmp_path / "landing")
    job = make_job(GenreLeaderboard, warehouse, small_dir)
    write_third_of_table(spark, small_dir, "ratings", landing_dir, 0)
    query = job.start(
        job.open_stream(landing_dir, "ratings", batches=1), every="100 milliseconds"
    )
    try:
        for split_index in (1, 2):
            query.processAllAvailable()
            write_third_of_table(spark, small_dir, "ratings", landing_dir, split_index)
        # Wait twice: the first call may return on a file listing that began before the last write.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.read(), small_dir, sql.GENRE_LEADERBOARD)


@pytest.mark.usefixtures("one_batch_per_run")
def test_movie_changes_are_reapplied_after_catalog_rebuild(spark, small_dir, out):
    stream_movie_changes(spark, small_dir, out)
    build_catalog(spark, small_dir, out)
    assert_matches_sql(
        stream_movie_changes(spark, small_dir, out), small_dir, sql.EDITED_CATALOG
    )


@pytest.mark.usefixtures("one_batch_per_run")
def test_batch_size_limit_splits_input(spark, small_dir, tmp_path, warehouse):
    read_ratings(spark, small_dir).repartition(4).write.parquet(
        input_path(tmp_path, "ratings")
    )
    job = MostVotedCharts(warehouse)
    with session_settings(spark, {BATCH_BYTES_KEY: "1"}):
        assert_matches_sql(job.run(str(tmp_path)), small_dir, sql.FOUR_WEEK_CHARTS)
    assert len(job.weekly.versions()) == 4


def write_hourly_votes(
    spark, landing_dir, start_id, end_id, movie="id % 50", rating="3.0"
):
    """Append one vote per hour to the landing directory, each from a distinct user."""
    timestamp_expr = "timestamp_seconds(3600 * id)"
    column_exprs = [
        "id",
        f"bigint({movie})",
        f"double({rating})",
        timestamp_expr,
        timestamp_expr,
    ]
    votes_df = spark.range(start_id, end_id, numPartitions=1).selectExpr(*column_exprs)
    votes_df = votes_df.toDF("user_id", "movie_id", "rating", "rated_at", "received_at")
    votes_df.write.parquet(input_path(landing_dir, "ratings"), "append")


@pytest.mark.parametrize(
    "kind", [CurrentVoteMeans, RatingSessions, GenreLeaderboard, FirstWeekVotes]
)
@pytest.mark.usefixtures("one_batch_per_run")
def test_small_batch_does_not_scan_full_history(spark, tmp_path, warehouse, kind):
    landing_dir = str(tmp_path / "landing")
    n_votes = 100_000
    static_dir = write_tables(
        tmp_path, movies=[(n, n, "A (2000)", "War") for n in range(50)]
    )
    changes_df = spark.range(n_votes // 5, numPartitions=1).selectExpr(
        "id AS change_id",
        "id * 5 AS movie_id",
        "'insert' AS change_type",
        "timestamp_seconds(18000 * id) AS changed_at",
    )
    changes_df.write.parquet(input_path(landing_dir, "movie_changes"))
    write_hourly_votes(spark, landing_dir, 0, n_votes, movie="id")
    make_job(kind, warehouse, static_dir).run(landing_dir)

    write_hourly_votes(spark, landing_dir, n_votes, n_votes + 10)
    write_hourly_votes(spark, landing_dir, 20, 30, movie="id", rating="5.0")
    with rows_moved(spark) as row_counts:
        make_job(kind, warehouse, static_dir).run(landing_dir)
    assert 20 <= row_counts["read"] < n_votes / 10


@pytest.mark.usefixtures("one_batch_per_run")
def test_genre_is_reranked_when_all_top_candidates_drop_in_rating(
    spark, tmp_path, warehouse
):
    landing_dir = str(tmp_path / "landing")
    static_dir = write_tables(
        tmp_path, movies=[(n, n, "A (2000)", "War") for n in range(50)]
    )
    job = GenreLeaderboard(warehouse, read_staged_movies(spark, static_dir), n=1)
    batches = [(0, 50, 4, 0), (0, 5, 1, 5), (5, 30, 1, 30), (49, 50, 5, 49)]
    for start_id, end_id, rating, expected_top_id in batches:
        write_hourly_votes(spark, landing_dir, start_id, end_id, rating=rating)
        assert collect_sorted_rows(job.run(landing_dir), "place", "movie_id") == [
            (1, expected_top_id)
        ]

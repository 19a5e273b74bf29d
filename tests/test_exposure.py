"""Test replaying a search log in which many searches match the same movies."""

import re
from itertools import combinations

import pytest

from reelrank.searches.answers import answer_saved_searches
from reelrank.searches.duckdb_sql import MOVIE_EXPOSURE, SAVED_SEARCH_RESULTS
from reelrank.searches.log_reports import search_log_movie_exposure
from reelrank.session import ROWS_PER_TASK_KEY, session_settings, get_shuffle_partitions
from tests.comparing import assert_matches_sql, get_physical_plan, rows_moved
from tests.samples import at, write_tables

DAY = at("2024-01-01")
N_MOVIES = 1200
MOVIES = [
    (n, n, f"Film {n * 7 % 11} ({1990 + n % 30})", "Drama") for n in range(N_MOVIES)
]
RATINGS = [(1, n, 1.0 + n * n % 13 // 3, DAY, DAY) for n in range(N_MOVIES)]
YEAR_RANGE_SEARCHES = [
    (50, None, *years, "Drama") for years in combinations(range(1990, 2020), 2)
]


def write_searches(directory, searches, movies=MOVIES):
    """Write the searches as saved searches and as a search log with its first row duplicated."""
    log_rows = [(search_id, DAY, *search) for search_id, search in enumerate(searches)]
    saved_rows = [(search_id, *search) for search_id, search in enumerate(searches)]
    return write_tables(
        directory,
        movies=movies,
        ratings=RATINGS,
        search_log=log_rows + log_rows[:1],
        saved_searches=saved_rows,
    )


def test_movies_are_not_shuffled_once_per_year_range(spark, tmp_path):
    data_dir = write_searches(tmp_path, YEAR_RANGE_SEARCHES)
    exposure_df = search_log_movie_exposure(spark, data_dir)
    with rows_moved(spark) as row_counts:
        assert_matches_sql(exposure_df, data_dir, MOVIE_EXPOSURE)
    assert row_counts["shuffled"] < 50 * len(YEAR_RANGE_SEARCHES)


def test_skewed_genre_is_ranked_across_many_tasks(spark, tmp_path):
    data_dir = write_searches(tmp_path, YEAR_RANGE_SEARCHES)
    with session_settings(spark, {ROWS_PER_TASK_KEY: "40000"}):
        exposure_df = search_log_movie_exposure(spark, data_dir)
    n_tasks = re.search(
        r"partition_id\(task#\d+\), (\d+)\)", get_physical_plan(exposure_df)
    )[1]
    assert int(n_tasks) >= 2 * get_shuffle_partitions(spark)
    assert_matches_sql(exposure_df, data_dir, MOVIE_EXPOSURE)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (search_log_movie_exposure, MOVIE_EXPOSURE),
        (answer_saved_searches, SAVED_SEARCH_RESULTS),
    ],
    ids=["log", "saved"],
)
@pytest.mark.usefixtures("as_if_large")
def test_large_and_small_limits_with_ties_duplicates_and_nulls(
    spark, tmp_path, job, sql
):
    edge_case_movies = [
        (-1, 5, "Twin (1995)", "Drama|drama|Drama|War"),
        (-2, 8, None, "Drama"),
        (-3, 9, "No Genres (1995)", None),
        (-4, None, "No Id (1995)", "Drama"),
    ]
    searches = [
        (1001, None, None, None, "Drama|Drama"),
        (3, None, None, None, None),
        (1000, "", 1991, None, ""),
        (7, None, 1995, 1996, "drama||War"),
        (2, "Twin", None, 1995, None),
        (None, "1$", 2000, 2001, "Drama"),
        (0, None, None, None, None),
        (5, "(", None, None, None),
        (5, None, 2001, 2000, None),
    ]
    data_dir = write_searches(tmp_path, searches, MOVIES + edge_case_movies)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)

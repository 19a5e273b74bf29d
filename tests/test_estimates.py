"""Compare approximate results with the exact values."""

import bisect
import itertools
import random

import pytest

from reelrank.graph.duckdb_sql import SIMILAR_AUDIENCES
from reelrank.graph.similarity import approx_similar_audiences, find_similar_audiences
from reelrank.reports import duckdb_sql as sql
from reelrank.reports import estimates
from reelrank.session import ROWS_PER_TASK_KEY, session_settings
from tests.comparing import collect_sorted_rows, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, query):
    return sorted(tuple(row.values()) for row in run_sql(data_dir, query).to_pylist())


def test_raters_per_genre(spark, data_dir):
    assert collect_sorted_rows(estimates.approx_raters_per_genre(spark, data_dir)) == [
        (genre, period, pytest.approx(n_users, rel=0.05, abs=2))
        for genre, period, n_users in query_exact_rows(
            data_dir, sql.EXACT_RATERS_PER_GENRE
        )
    ]


def test_audience_overlap(spark, data_dir):
    assert collect_sorted_rows(
        estimates.approx_genre_audience_overlap(spark, data_dir)
    ) == [
        (genre_a, genre_b, pytest.approx(overlap, abs=0.05))
        for genre_a, genre_b, overlap in query_exact_rows(
            data_dir, sql.EXACT_AUDIENCE_OVERLAP
        )
    ]


@pytest.mark.parametrize(
    ("data", "large"), [("medium_dir", False), ("awkward_dir", True)]
)
def test_similar_audiences_have_full_precision_and_high_recall(
    spark, request, data, large
):
    if large:
        request.getfixturevalue("as_if_large")
    data_dir = request.getfixturevalue(data)
    actual = collect_sorted_rows(approx_similar_audiences(spark, data_dir))
    expected = query_exact_rows(data_dir, SIMILAR_AUDIENCES)
    assert actual == [pair for pair in expected if pair in actual]
    assert len(actual) >= 0.95 * len(expected) > 0


def test_recall_at_overlap_threshold_with_one_user_in_every_audience(spark):
    # Movies 2p and 2p + 1 have 13 voters each, of whom they share user 0 and five others.
    votes = [
        (user, movie)
        for movie in range(2000)
        for user in [
            0,
            *[100 * (movie // 2) + 7 * (movie % 2) + n for n in range(1, 13)],
        ]
    ]
    votes_df = spark.createDataFrame(votes, "user_id BIGINT, movie_id BIGINT")
    pairs = collect_sorted_rows(
        find_similar_audiences(votes_df, min_overlap=0.3, min_voters=10)
    )
    assert set(pairs) <= {(movie, movie + 1, 6, 0.3) for movie in range(0, 2000, 2)}
    assert len(set(pairs)) == len(pairs) >= 950


@pytest.mark.parametrize("rows_per_task", [1_000_000, 100_000_000])
def test_recall_for_small_audiences_with_two_users_in_every_audience(
    spark, rows_per_task
):
    # Movies 2p and 2p + 1 have 10 and 11 voters, of whom they share users -1, -2 and three others.
    votes = [
        (user, movie)
        for movie in range(8000)
        for user in [
            -1,
            -2,
            *[100 * (movie // 2) + n for n in (range(8), range(5, 14))[movie % 2]],
        ]
    ]
    votes_df = spark.createDataFrame(votes, "user_id BIGINT, movie_id BIGINT")
    with session_settings(spark, {ROWS_PER_TASK_KEY: str(rows_per_task)}):
        assert (
            find_similar_audiences(votes_df, min_overlap=0.3, min_voters=10).count()
            >= 0.98 * 4000
        )


def test_exact_pairs_match_brute_force_with_five_heavy_users(spark):
    rng = random.Random(5)
    audiences = [
        {user for user in range(5) if rng.random() < 0.9}
        | set(rng.sample(range(5, 200), rng.randint(4, 16)))
        for _ in range(400)
    ]
    votes = [(user, movie) for movie, users in enumerate(audiences) for user in users]
    votes_df = spark.createDataFrame(votes, "user_id BIGINT, movie_id BIGINT")
    with session_settings(spark, {ROWS_PER_TASK_KEY: "2000"}):
        pairs_df = find_similar_audiences(
            votes_df, min_overlap=0.3, min_voters=10, exact=True
        )
    assert collect_sorted_rows(pairs_df.drop("overlap")) == [
        (a, b, len(users_a & users_b))
        for (a, users_a), (b, users_b) in itertools.combinations(
            enumerate(audiences), 2
        )
        if min(len(users_a), len(users_b)) >= 10
        and 10 * len(users_a & users_b) >= 3 * len(users_a | users_b)
    ]


def test_rating_quantiles(spark, data_dir):
    ratings = dict(query_exact_rows(data_dir, sql.SORTED_RATINGS_PER_GENRE))
    quantiles = collect_sorted_rows(
        estimates.approx_genre_rating_quantiles(spark, data_dir)
    )
    assert len(quantiles) == len(ratings) * len(estimates.PERCENTILES)
    for genre, percentile, n_movies, rating in quantiles:
        min_rank = bisect.bisect_left(ratings[genre], rating) + 1
        max_rank = bisect.bisect_right(ratings[genre], rating)
        tolerance = 1 + 0.005 * n_movies
        assert n_movies == len(ratings[genre]) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= n_movies * percentile / 100 <= max_rank + tolerance
        )

"""Tests for reports, using small synthetic datasets and hand-computed expected results."""

import math
from datetime import date

import pytest
from pytest import approx

from reelrank.reports import (
    audiences,
    audit,
    backtest,
    deliveries,
    genres,
    rankings,
    voting,
)
from reelrank.searches import log_reports
from tests.comparing import collect_sorted_rows
from tests.samples import at, write_tables

DAY = at("2023-01-10")


def vote(user_id, movie_id, rating, day="2023-01-10", **offset):
    return user_id, movie_id, rating, at(day, **offset), at(day, **offset)


@pytest.fixture(scope="module")
def films(tmp_path_factory):
    """Write sample tables where only movies 1-4 enter the catalog, rated 4.0, 4.0, 2.0 and 5.0."""
    movies = [
        (1, "Alpha (1999)", "War|war|Drama"),
        (2, "Beta (2000)", "War"),
        (3, "Gamma (1990)", "War|Drama"),
        (4, "Delta (1990)", "Drama"),
        (5, "Unrated", "(no genres listed)"),
        (6, f"{'x' * 198} (1990)", "War"),
        (7, "Undated", "(no genres listed)"),
        (8, "A (1990)", "(No Genres Listed) "),
        (9, "A (1990)", "| |"),
        (10, "A (1990)", "g" * 61),
    ]
    ratings = [
        vote(1, 1, 5.0, "2023-01-31", hours=23, minutes=59),
        vote(1, 1, 3.0, "2023-02-01"),
        vote(2, 2, 4.0, "2023-12-01"),
        vote(2, 3, 2.0, "2024-01-01"),
        vote(None, 4, 5.0),
        *[vote(None, movie_id, 1.0) for movie_id in range(6, 11)],
        *[vote(user_id, 99, 3.0) for user_id in (1, 1, None)],
    ]
    searches = [
        (1, DAY, 2, None, None, None, "War|war"),
        (1, DAY, 2, None, None, None, "War|war"),
        (2, DAY, 0, None, None, None, None),
        (3, DAY, 1, "(", None, None, None),
        (4, DAY, None, "a$", 1990, 1990, None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("films"),
        movies=[(movie[0], *movie) for movie in movies],
        ratings=ratings,
        movie_changes=[(1, 99, "delete", None, None, DAY, DAY)],
        search_log=searches,
    )


def test_genre_standing_ranks_ties_equally_and_deduplicates_genres(spark, films):
    assert collect_sorted_rows(
        rankings.genre_standing(spark, films).filter("genre_key = 'WAR'")
    ) == [
        ("WAR", 1, 4.0, 1, 2, 1.0, approx(10 / 3)),
        ("WAR", 2, 4.0, 1, 2, 1.0, approx(10 / 3)),
        ("WAR", 3, 2.0, 3, 1, approx(1 / 3), approx(10 / 3)),
    ]


def test_top_per_genre_decade_ranks_movie_with_duplicate_genre_twice(spark, films):
    top_movies_df = rankings.top_per_genre_decade(spark, films).filter(
        "genre_key = 'WAR'"
    )
    assert collect_sorted_rows(top_movies_df, "decade", "place", "movie_id") == [
        (1990, 1, 1),
        (1990, 2, 1),
        (1990, 3, 3),
        (2000, 1, 2),
    ]


def test_weighted_and_current_vote_rankings_break_tie(spark, films):
    prior = 10 * 33 / 13
    weighted_df = rankings.weighted_top_n_per_genre(spark, films).filter(
        "genre_key = 'WAR'"
    )
    assert collect_sorted_rows(weighted_df, "place", "movie_id", "score") == [
        (1, 1, approx((8 + prior) / 12, abs=1e-5)),
        (2, 2, approx((4 + prior) / 11, abs=1e-5)),
        (3, 3, approx((2 + prior) / 11, abs=1e-5)),
    ]
    current_df = rankings.current_vote_top_n(spark, films).filter("genre_key = 'WAR'")
    assert collect_sorted_rows(current_df, "place", "movie_id", "rating") == [
        (1, 2, 4),
        (2, 1, 3),
        (3, 3, 2),
    ]


def test_monthly_trend_reports_zero_previous_votes_after_gap(spark, films):
    assert collect_sorted_rows(
        genres.genre_monthly_trend(spark, films).filter("genre_key = 'WAR'")
    ) == [
        ("WAR", date(2023, 1, 1), 1, 5.0, 0, 5.0),
        ("WAR", date(2023, 2, 1), 1, 3.0, 1, 4.0),
        ("WAR", date(2023, 12, 1), 1, 4.0, 0, 4.0),
        ("WAR", date(2024, 1, 1), 1, 2.0, 1, 3.0),
    ]


def test_genre_pair_affinity(spark, films):
    pairs_df = genres.genre_pair_affinity(spark, films)
    assert collect_sorted_rows(pairs_df) == [
        ("DRAMA", "WAR", 2, approx(2 * 4 / 9), 3.0)
    ]


def test_audit_reports_first_drop_reason_and_orphan_votes(spark, films):
    reasons = [
        "unrated",
        "year_cut_off",
        "no_year",
        "no_genres_listed",
        "empty_genres",
        "too_wide",
    ]
    dropped_df = audit.catalog_drop_reasons(spark, films)
    assert collect_sorted_rows(dropped_df, "movie_id", "reason") == list(
        enumerate(reasons, start=5)
    )
    orphans_df = audit.orphan_votes(spark, films).drop("first_received_at")
    assert collect_sorted_rows(orphans_df) == [(99, 3, 1, 3.0, False)]


def test_user_profiles_and_recommendations_deduplicate_movies(spark, films):
    assert collect_sorted_rows(audiences.user_genre_profiles(spark, films)) == [
        (1, "DRAMA", 1, 3.0, 1.0, 3.0),
        (1, "WAR", 1, 3.0, 1.0, 3.0),
        (2, "DRAMA", 1, 2.0, 0.5, 3.0),
        (2, "WAR", 2, 3.0, 1.0, 3.0),
    ]
    assert collect_sorted_rows(audiences.unseen_top_for_users(spark, films)) == [
        (1, 1, "DRAMA", 4, 5.0),
        (1, 2, "DRAMA", 3, 2.0),
        (2, 1, "WAR", 1, 4.0),
    ]


def test_search_log_reports_count_repeated_genres_but_deduplicate_requests(
    spark, films
):
    assert collect_sorted_rows(log_reports.search_log_hit_counts(spark, films)) == [
        (1, "ok", 8, 4),
        (2, "empty", 7, 0),
        (3, "invalid", 0, 0),
        (4, "ok", 3, 3),
    ]
    exposure_df = log_reports.search_log_movie_exposure(spark, films)
    assert collect_sorted_rows(exposure_df) == [
        (1, 2, 0),
        (2, 2, 2),
        (3, 2, 1),
        (4, 1, 1),
    ]


def test_exactly_168_hours_is_not_late_and_duplicates_count_in_arrival_month(
    spark, tmp_path
):
    rated_at = at("2023-01-24", hours=23)
    ratings = [
        (1, 1, 4.0, rated_at, at("2023-01-31", hours=23)),
        (1, 1, 4.0, rated_at, at("2023-02-01")),
        (2, 1, 4.25, rated_at, at("2023-01-31", hours=23, microseconds=1)),
        *[(None, None, math.nan, None, DAY)] * 2,
    ]
    profile_df = deliveries.profile_rating_deliveries(
        spark, write_tables(tmp_path, ratings=ratings)
    )
    assert collect_sorted_rows(profile_df) == [
        (date(2023, 1, 1), 4, 2, 2, 2, 2, 1, 1, 1),
        (date(2023, 2, 1), 1, 0, 0, 0, 0, 0, 1, 1),
    ]


def test_vote_bursts_and_distribution_at_boundary_values(spark, tmp_path):
    ratings = [vote(1, 3, rating) for rating in (1.0, 1.0, 2.0, 4.0, 5.0, 5.0)]
    for movie_id, n_prior in ((1, 60), (2, 61)):
        ratings += [vote(1, movie_id, 2.0, days=-30)] * n_prior + [
            vote(1, movie_id, 5.0)
        ] * 10
        ratings += [vote(1, movie_id, 1.0, days=-30, microseconds=-1)]
    data_dir = write_tables(tmp_path, ratings=ratings)
    bursts_df = voting.vote_bursts(spark, data_dir).filter("mean_rating = 5")
    assert collect_sorted_rows(bursts_df) == [(1, date(2023, 1, 10), 10, 60, 5.0, 2.0)]
    stats_df = voting.movie_vote_distribution(spark, data_dir).filter("movie_id = 3")
    assert collect_sorted_rows(stats_df) == [
        (3, 6, 3.0, approx(math.sqrt(18 / 5)), 3.0, 5.0, 3, 3)
    ]


def test_backtest_ranks_on_training_votes_and_evaluates_on_holdout(spark, tmp_path):
    train_votes = [vote(1, 1, 5.0), vote(1, 1, 3.0, days=1), vote(None, 2, 1.0)]
    holdout_votes = [
        vote(*fields, "2024-01-01")
        for fields in ((1, 1, 1.0), (2, 1, 2.0), (1, 3, 5.0))
    ]
    movies = [(n, n, "A (2000)", "War|War") for n in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path, movies=movies, ratings=train_votes + holdout_votes
    )
    assert collect_sorted_rows(backtest.backtest_ranking_rules(spark, data_dir)) == [
        ("current", "WAR", 1, 1, 1.5, 1.5),
        ("plain", "WAR", 2, 1, 1.5, 2.5),
        ("weighted", "WAR", 2, 1, 1.5, approx(38 / 12 - 1.5, abs=1e-5)),
    ]

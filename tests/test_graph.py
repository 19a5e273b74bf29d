"""Check graph jobs with no SQL equivalent against closed-form solutions or synthetic data."""

import random

import numpy as np
import pytest
from reelrank.graph.duckdb_sql import SIMILAR_MOVIES
from reelrank.graph.duplicates import duplicate_listing_groups, duplicate_listings
from reelrank.graph.rings import detect_vote_rings, vote_ring_members
from reelrank.graph.scores import debiased_movie_scores, genre_audience_walk
from reelrank.graph.similarity import similar_movies_by_votes
from reelrank.plans.duckdb_sql import WITH_CATALOG
from tests.comparing import assert_matches_sql, collect_sorted_rows, run_sql
from tests.samples import at, add_dirty_votes, write_tables


def vote(user, movie, rating, day):
    timestamp = at("2023-01-01", days=day)
    return user, movie, rating, timestamp, timestamp


@pytest.mark.parametrize("large", [False, True])
def test_debiased_scores_match_closed_form_solution(spark, awkward_dir, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    votes = run_sql(awkward_dir, f"{WITH_CATALOG} SELECT * FROM current_votes")
    user, movie, rating = (
        votes[name].to_numpy() for name in ("user_id", "movie_id", "rating")
    )
    movie_ids, n_votes = np.unique(movie, return_counts=True)
    design_matrix = (
        np.hstack([movie[:, None] == movie_ids, user[:, None] == np.unique(user)]) * 1.0
    )
    normal_matrix = design_matrix.T @ design_matrix + 10 * np.eye(
        design_matrix.shape[1]
    )
    scores = rating.mean() + np.linalg.solve(
        normal_matrix, design_matrix.T @ (rating - rating.mean())
    )
    assert collect_sorted_rows(debiased_movie_scores(spark, awkward_dir)) == [
        (movie_id, count, pytest.approx(score, abs=1e-7))
        for movie_id, count, score in zip(movie_ids, n_votes, scores)
    ]


def test_random_walk_without_seeds_is_empty(spark, small_dir):
    assert genre_audience_walk(spark, small_dir, "Cooking").isEmpty()


def test_heavily_duplicated_title_yields_distinct_pairs_and_one_group(spark, tmp_path):
    titles = ["Same (2000)"] * 1100 + ["Samey (2000)"] * 3
    data_dir = write_tables(
        tmp_path, movies=[(n, n, title, "") for n, title in enumerate(titles)]
    )
    pairs_df = duplicate_listings(spark, data_dir)
    assert pairs_df.count() == pairs_df.distinct().count() == 1103 * 1102 // 2
    assert pairs_df.filter("distance = 1").count() == 3300
    groups_df = duplicate_listing_groups(spark, data_dir)
    assert collect_sorted_rows(groups_df) == [
        (n, 0, 1103, 0, None) for n in range(1103)
    ]


def test_detects_injected_vote_rings_without_false_positives(
    spark, tmp_path, out, warehouse
):
    rng = random.Random(4)
    background_votes = [
        vote(
            user, movie, rng.choice([0.5, 2.0, 3.0, 3.0, 4.0, 5.0]), rng.randrange(300)
        )
        for user in range(100)
        for movie in rng.sample(range(40), 12)
    ]
    fans = range(3000, 5000)
    fan_votes = [
        vote(user, movie, 5.0, user % 300) for user in fans for movie in (50, 51)
    ]
    organic_spike = [vote(user, 52, 5.0, 77) for user in range(40)]
    first_ring = range(1000, 1020)
    second_ring = range(2000, 2010)
    ring_votes = [
        vote(user, movie, 5.0, 10 * movie) for user in first_ring for movie in (1, 2, 3)
    ]
    ring_votes += [
        vote(user, movie, 0.5, 200 + movie) for user in second_ring for movie in (4, 5)
    ]
    coincidental_votes = [vote(999, 1, 5.0, 10)]
    data_dir = write_tables(
        tmp_path,
        movies=[(movie, movie, f"Film {movie} (2000)", "Drama") for movie in range(60)],
        ratings=add_dirty_votes(
            background_votes
            + fan_votes
            + organic_spike
            + ring_votes
            + coincidental_votes
        ),
    )

    ranking_df = detect_vote_rings(spark, data_dir, out)
    members = collect_sorted_rows(
        warehouse.table("reports/ring_members").read(), "user_id", "ring_id"
    )
    assert [user for user, _ in members] == [*first_ring, *second_ring]
    assert len({ring for _, ring in members}) == 2
    assert len({(user // 1000, ring) for user, ring in members}) == 2
    affected_df = ranking_df.filter("n_ring_votes > 0").selectExpr(
        "movie_id", "rating < rating_with_rings"
    )
    assert collect_sorted_rows(affected_df) == [
        (1, True),
        (2, True),
        (3, True),
        (4, False),
        (5, False),
    ]


def test_detects_vote_rings_at_any_hour_of_day(spark, tmp_path):
    background_votes = [vote(-day, 1000 + day, 5.0, day) for day in range(1, 100)]
    ring_votes = [
        vote(
            10 * hour + n,
            10 * hour + movie,
            5.0,
            9 * movie + (60 * hour + 5 * n - 18) / 1440,
        )
        for hour in range(24)
        for movie in (1, 2, 3)
        for n in range(8)
    ]
    members_df = vote_ring_members(
        spark, write_tables(tmp_path, ratings=background_votes + ring_votes)
    )
    assert collect_sorted_rows(members_df, "user_id", "n_pushed_up") == sorted(
        {(row[0], 3) for row in ring_votes}
    )
    assert members_df.select("ring_id").distinct().count() == 24


@pytest.mark.usefixtures("as_if_large")
def test_similar_movies_with_heavy_users_nulls_and_duplicate_votes(spark, tmp_path):
    dense_votes = [
        vote(user, n, 1.0 + user * n % 5, 0) for user in (-1, 0, 1) for n in range(15)
    ]
    sparse_votes = [
        vote(user, n, 2.0, 0) for user in range(2, 9) for n in (user, user + 1)
    ]
    dirty_votes = [
        vote(None, 1, 5.0, 0),
        vote(1, None, 5.0, 0),
        vote(1, 1, None, 1),
        vote(0, 2, 4.0, 1),
    ]
    zero_norm_votes = [vote(user, 20, 0.0, 0) for user in range(3)]
    data_dir = write_tables(
        tmp_path, ratings=2 * dense_votes + sparse_votes + dirty_votes + zero_norm_votes
    )
    assert_matches_sql(
        similar_movies_by_votes(spark, data_dir), data_dir, SIMILAR_MOVIES
    )

"""Tests for shuffle volume, driver result size and task size when lookups are too large to broadcast."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from reelrank.graph.offsets import fit_bias_model
from reelrank.graph.scores import personalized_pagerank, compute_reputation_scores
from reelrank.graph.similarity import find_similar_audiences, find_similar_movies
from reelrank.learning.missing_genres import predict_genres
from reelrank.learning.segments import compute_genre_shares
from reelrank.learning.unrated import fit_rating_model
from reelrank.learning.user_ratings import predict_held_out_ratings
from reelrank.reports.audiences import recommend_unseen, build_genre_profiles
from reelrank.session import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY, session_settings
from reelrank.streaming.charts import MostVotedCharts
from tests.comparing import rows_moved, collect_sorted_rows
from tests.samples import at, write_tables

N_USERS, N_MOVIES, N_VOTES = 1000, 1000, 30_000
TASK_ROWS = 2000


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with session_settings(spark, {ROWS_PER_TASK_KEY: str(TASK_ROWS)}):
        yield


@pytest.fixture
def no_broadcasts(spark):
    with session_settings(spark, {BROADCAST_BYTES_KEY: "0"}):
        yield


@pytest.fixture(scope="module")
def votes(spark):
    """Return votes in five disjoint clusters; each user rates 30 of their cluster's 200 movies."""
    rng = random.Random(1)
    rows = [
        (user, movie, rng.randint(1, 10) / 2)
        for user in range(N_USERS)
        for movie in rng.sample(range(user % 5, N_MOVIES, 5), N_VOTES // N_USERS)
    ]
    return spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE")


def test_exact_audience_similarity_does_not_shuffle_votes_per_tile(spark, votes):
    with rows_moved(spark) as metrics:
        find_similar_audiences(votes.drop("rating"), 0.3, 10, exact=True).collect()
    assert metrics["shuffled"] < 3 * N_VOTES


def test_similar_movies_match_brute_force_without_per_tile_shuffle(spark, votes):
    with rows_moved(spark) as metrics:
        actual = collect_sorted_rows(
            find_similar_movies(votes, n=1, min_common=9), "movie_id", "other_movie_id"
        )
    ratings = np.zeros((N_MOVIES, N_USERS))
    for user, movie, rating in votes.collect():
        ratings[movie, user] = rating
    unit_vectors = ratings / np.linalg.norm(ratings, axis=1, keepdims=True)
    is_candidate = (np.sign(ratings) @ np.sign(ratings).T >= 9) & ~np.eye(
        N_MOVIES, dtype=bool
    )
    similarities = np.round(unit_vectors @ unit_vectors.T, 6) * is_candidate
    assert actual == [
        (movie, row.argmax()) for movie, row in enumerate(similarities) if row.any()
    ]
    assert metrics["shuffled"] < 3 * N_VOTES


def test_similar_movie_candidates_do_not_scale_with_block_count(spark, votes):
    with rows_moved(spark) as metrics:
        assert find_similar_movies(votes, n=10, min_common=3).count() == 10 * N_MOVIES
    assert metrics["written"] < N_VOTES + 41 * N_MOVIES


@pytest.mark.usefixtures("no_broadcasts")
def test_similar_movies_shuffle_votes_once_without_broadcasts(spark, votes):
    with rows_moved(spark) as metrics:
        assert find_similar_movies(votes, n=1, min_common=3).count() == N_MOVIES
    assert metrics["shuffled"] < 2 * N_VOTES


@pytest.mark.parametrize(("n_dense_votes", "scans"), [(0, 2), (N_MOVIES, 3)])
def test_similar_movies_count_users_and_movies_in_one_scan(
    spark, votes, n_dense_votes, scans
):
    dense_votes_df = spark.range(n_dense_votes).selectExpr("-1L", "id", "3D")
    with rows_moved(spark) as metrics:
        assert (
            find_similar_movies(votes.union(dense_votes_df), n=1, min_common=3).count()
            == N_MOVIES
        )
    assert metrics["read"] < (scans + 0.5) * N_VOTES


def test_similar_movies_clean_up_intermediate_shuffle_files(spark, votes):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for root in disk_manager.localDirsString()
            for file in Path(root).rglob("shuffle*.data")
        }

    files_before = list_shuffle_files()
    similar_df = find_similar_movies(votes.distinct(), n=1, min_common=3)
    assert list_shuffle_files() <= files_before
    assert similar_df.count() == N_MOVIES


@pytest.mark.usefixtures("no_broadcasts")
def test_audience_candidates_are_shuffled_without_full_signatures(spark, votes):
    with rows_moved(spark) as metrics:
        find_similar_audiences(votes.drop("rating"), 0.3, 10).collect()
    assert metrics["shuffle_bytes"] < 150 * N_VOTES


@pytest.mark.usefixtures("no_broadcasts")
def test_bias_model_does_not_shuffle_votes_per_iteration(spark, votes):
    with rows_moved(spark) as metrics:
        assert fit_bias_model(votes).movies.count() == N_MOVIES
    assert metrics["shuffled"] < N_VOTES / 3


@pytest.mark.usefixtures("no_broadcasts")
def test_held_out_prediction_has_bounded_shuffle_volume(spark, votes, tmp_path):
    timestamp = at("2023-01-01")
    data_dir = write_tables(
        tmp_path, ratings=[(*row, timestamp, timestamp) for row in votes.collect()]
    )
    with rows_moved(spark) as metrics:
        assert predict_held_out_ratings(spark, data_dir).count() == N_USERS
    assert metrics["shuffled"] < 3 * N_VOTES


def test_rating_model_matches_ridge_solution_and_is_collected_once(spark, out):
    rng = random.Random(2)
    rows = [
        (
            movie,
            [f"word{rng.randrange(size)}" for size in (5, 50, 10**6, 10**7)],
            rng.random(),
        )
        for movie in range(N_MOVIES)
    ]
    training_df = spark.createDataFrame(
        rows, "movie_id BIGINT, terms ARRAY<STRING>, rating DOUBLE"
    )
    with rows_moved(spark) as metrics:
        model = fit_rating_model(training_df)
    assert metrics["result_bytes"] < 1_000_000

    model.save(out)
    scored_rows = PipelineModel.load(out).transform(training_df).collect()
    features = np.array([row.features.toArray() for row in scored_rows])
    features = features[:, features.any(axis=0)]
    features = features - features.mean(axis=0)
    ratings = np.array([row.rating for row in scored_rows])
    weights = np.linalg.solve(
        features.T @ features + 30 * np.eye(features.shape[1]), features.T @ ratings
    )
    expected = ratings.mean() + features @ weights
    assert [row.prediction for row in scored_rows] == pytest.approx(expected, abs=1e-5)


@pytest.fixture(scope="module")
def movies(spark):
    """Return movies that each have three of 60 genres."""
    return spark.range(N_MOVIES).selectExpr(
        "id AS movie_id",
        "string(id) AS title",
        "2000S AS year",
        "float(3) AS rating",
        "transform(array(0, 20, 40), first -> string(first + id DIV 50)) AS genre_keys",
    )


def test_genre_shares_have_bounded_task_size(spark, votes, movies):
    with rows_moved(spark) as metrics:
        users = compute_genre_shares(votes.drop("rating"), movies).collect()
    assert [user.n_movies for user in users] == [N_VOTES // N_USERS] * N_USERS
    assert metrics["most_shuffled"] < 2 * TASK_ROWS


def test_genre_profiles_have_bounded_task_size(spark, votes, movies):
    with rows_moved(spark) as metrics:
        profiles = build_genre_profiles(votes, movies).collect()
    assert sum(profile.n_movies for profile in profiles) == 3 * N_VOTES
    assert metrics["most_shuffled"] < 2 * TASK_ROWS


def test_recommendations_have_bounded_task_size(spark, votes, movies):
    unseen_df = movies.withColumns(
        {"movie_id": -1 - movies.movie_id, "rating": movies.rating + 1}
    )
    movies = movies.union(unseen_df).union(
        unseen_df.withColumn("movie_id", unseen_df.movie_id - N_MOVIES)
    )
    with rows_moved(spark) as metrics:
        assert (
            len(recommend_unseen(movies, votes.drop("rating"), 3).collect())
            == 3 * N_USERS
        )
    assert metrics["most_shuffled"] < N_VOTES / 2


@pytest.mark.usefixtures("no_broadcasts")
def test_reputation_scores_do_not_shuffle_votes_per_iteration(spark, votes):
    with rows_moved(spark) as metrics:
        assert compute_reputation_scores(votes).count() == N_MOVIES
    assert metrics["shuffled"] < N_VOTES / 3


@pytest.mark.usefixtures("no_broadcasts")
def test_pagerank_does_not_shuffle_votes_per_iteration(spark, votes):
    with rows_moved(spark) as metrics:
        scores = personalized_pagerank(
            votes.drop("rating"), spark.range(3).toDF("movie_id")
        ).collect()
    assert sum(row.score for row in scores) == pytest.approx(1)
    assert metrics["shuffled"] < N_VOTES / 3


def test_genre_prediction_has_bounded_task_size(spark):
    model_df = spark.range(30).selectExpr(
        "'word' AS term",
        "string(id) AS label",
        "0.1D AS prior",
        "double(id) AS evidence",
    )
    rows = [(movie, ["word"]) for movie in range(N_MOVIES)]
    terms_df = spark.createDataFrame(rows, "movie_id BIGINT, terms ARRAY<STRING>")
    with rows_moved(spark) as metrics:
        predictions = collect_sorted_rows(predict_genres(model_df, terms_df))
    assert predictions == [(movie, "29") for movie in range(N_MOVIES)]
    assert metrics["most_shuffled"] < 2 * TASK_ROWS


def test_chart_updates_have_bounded_task_size(spark, warehouse):
    job = MostVotedCharts(warehouse, n=1)
    batch_df = spark.range(N_VOTES).selectExpr(
        "4 AS monday_no", "id AS movie_id", "3D AS rating"
    )
    job.write_batch(batch_df, "batch0")
    with rows_moved(spark) as metrics:
        job.write_batch(batch_df.filter("movie_id = 77"), "batch1")
    assert collect_sorted_rows(job.read(), "movie_id", "n_votes") == [(77, 2)] * 4
    assert metrics["most_shuffled"] < N_VOTES / 2

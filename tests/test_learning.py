"""Evaluate models against their baselines on held-out data and check for data leakage."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from reelrank.learning.missing_genres import suggest_missing_genres
from reelrank.learning.recommendations import recommend_movies
from reelrank.learning.segments import assign_segments, cluster_user_tastes
from reelrank.learning.unrated import predict_unrated_movies
from reelrank.learning.user_ratings import predict_held_out_ratings
from reelrank.plans.duckdb_sql import (
    WITH_CATALOG,
    dated,
    collation_key_sql,
    genre_tokens_sql,
)
from reelrank.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, collect_sorted_rows, run_sql
from tests.samples import at, add_dirty_votes, write_tables

WITH_SPLIT = f"""{WITH_CATALOG},
    held_out AS (
        SELECT * FROM current_votes
        QUALIFY count(*) OVER (PARTITION BY user_id) >= 5
            AND row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC) = 1),
    training AS (SELECT * FROM current_votes ANTI JOIN held_out USING (user_id, movie_id))"""


def read_metrics(spark, out, model):
    return Warehouse(spark, out).table(f"models/{model}/metrics").read().first()


def frame(data_dir, query):
    return run_sql(data_dir, f"{WITH_SPLIT} {query}").to_pandas()


def build_reference_scorer(training, entries):
    """Return a function that scores every movie for a user, given the movies they have seen."""
    popularity = training.movie_id.value_counts(normalize=True)
    has_genre = (
        pd.crosstab(entries.movie_id, entries.genre_key)
        .loc[popularity.index]
        .to_numpy()
    )
    genre_weights = has_genre / has_genre.sum(axis=1, keepdims=True)
    genre_prior = popularity.to_numpy() @ genre_weights

    def score_movies(seen):
        lift = (
            genre_weights[popularity.index.isin(seen)].sum(axis=0) / genre_prior + 10
        ) / (len(seen) + 10)
        return popularity * (has_genre * lift).max(axis=1).clip(min=1)

    return score_movies


def test_predicted_ratings_beat_movie_mean_baseline(spark, medium_dir, out):
    scored_df = predict_held_out_ratings(spark, medium_dir, out)
    baseline_sql = f"""{WITH_SPLIT}
        SELECT user_id, movie_id, rating AS actual,
               coalesce(mean, (SELECT avg(rating) FROM training)) AS baseline
        FROM held_out
        LEFT JOIN (SELECT movie_id, avg(rating) AS mean FROM training GROUP BY 1)
            USING (movie_id)"""
    assert_matches_sql(scored_df.drop("predicted"), medium_dir, baseline_sql)
    rows = scored_df.toPandas()
    metrics = read_metrics(spark, out, "user_ratings")
    assert rows.predicted.between(0.5, 5).all()
    assert metrics.model_rmse == pytest.approx(
        ((rows.predicted - rows.actual) ** 2).mean() ** 0.5
    )
    assert metrics.model_rmse < 0.97 * metrics.baseline_rmse


@pytest.mark.parametrize(
    ("data", "large"), [("medium_dir", False), ("awkward_dir", True)]
)
def test_recommendations_are_top_scoring_unseen_movies(
    spark, request, out, data, large
):
    if large:
        request.getfixturevalue("as_if_large")
    data_dir = request.getfixturevalue(data)
    recs = recommend_movies(spark, data_dir, out).toPandas()
    recs = recs.sort_values("place").groupby("user_id")
    training = frame(
        data_dir, "SELECT * FROM training SEMI JOIN catalog USING (movie_id)"
    )
    seen_by_user = training.groupby("user_id").movie_id.agg(set)
    popular_movies = (
        training.groupby("movie_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    held_out = frame(data_dir, "SELECT user_id, movie_id FROM held_out")
    assert recs.ngroups == len(held_out)

    score_movies = build_reference_scorer(
        training, frame(data_dir, "SELECT movie_id, genre_key FROM entries")
    )
    hits = baseline_hits = 0
    for user, held_out_movie in held_out.itertuples(index=False):
        user_recs, seen = recs.get_group(user), seen_by_user.get(user, set())
        candidates = [movie for movie in popular_movies if movie not in seen]
        assert list(user_recs.place) == list(range(1, min(10, len(candidates)) + 1))
        assert user_recs.movie_id.is_unique and set(user_recs.movie_id) <= set(
            candidates
        )
        assert user_recs.score.is_monotonic_decreasing
        expected_scores = score_movies(seen)
        np.testing.assert_allclose(user_recs.score, expected_scores[user_recs.movie_id])
        np.testing.assert_allclose(
            user_recs.score, expected_scores[candidates].nlargest(10)
        )
        hits += held_out_movie in set(user_recs.movie_id)
        baseline_hits += held_out_movie in candidates[:10]
    assert tuple(read_metrics(spark, out, "recommendations")) == (
        len(held_out),
        hits,
        baseline_hits,
    )
    assert hits >= 0.8 * baseline_hits


def test_held_out_votes_do_not_leak_into_training(spark, tmp_path):
    def write_dataset(name, held_out_movie, held_out_rating):
        rng, day = random.Random(5), at("2024-01-01")
        ratings = [
            (user, movie, rng.randint(1, 5), day, day)
            for user in range(20)
            for movie in rng.sample(range(30), 6)
        ]
        ratings += [
            (user, held_out_movie, held_out_rating, at("2024-02-01"), day)
            for user in range(20)
        ]
        movies = [
            (movie, movie, "Film (2000)", "ABC"[movie % 3]) for movie in range(40)
        ]
        return write_tables(
            tmp_path / name, movies=movies, ratings=add_dirty_votes(ratings)
        )

    first_dir = write_dataset("first", 31, 0.5)
    second_dir = write_dataset("second", 32, 5.0)
    for job, columns in [
        (predict_held_out_ratings, ["user_id", "predicted"]),
        (recommend_movies, ["user_id", "place", "score"]),
    ]:
        before, after = (
            collect_sorted_rows(job(spark, data_dir), *columns)
            for data_dir in (first_dir, second_dir)
        )
        np.testing.assert_allclose(before, after)


def films(directory, mislabel_tests=False):
    """Write sample movies whose title predicts their genre and whose genre sets their rating."""
    templates = [
        ("Ghost", "Horror", 2.0),
        ("Wedding", "Comedy", 3.0),
        ("Letter", "Drama", 4.0),
    ]
    movies, ratings = [], []
    for movie in range(600):
        year = 1990 + movie % 20
        word = templates[movie % 3][0]
        _, genre, rating = templates[
            0 if mislabel_tests and year % 5 == 0 else movie % 3
        ]
        genres = "(no genres listed)" if movie < 3 else genre
        movies.append((movie, movie, f"The {word} ({year})", genres))
        if movie >= 6:
            ratings.append((1, movie, rating, None, at("2024-01-01")))
    return write_tables(directory, movies=movies, ratings=ratings)


def test_ratings_are_predicted_from_content_features(spark, tmp_path, out):
    scored_df = predict_unrated_movies(spark, films(tmp_path), out)
    unrated = dict(
        collect_sorted_rows(
            scored_df.where("role = 'unrated'"), "movie_id", "predicted"
        )
    )
    assert list(unrated) == list(range(6)) and unrated[3] < unrated[4] < unrated[5]
    metrics = read_metrics(spark, out, "unrated_movies")
    assert metrics.n_test == 118 and metrics.model_rmse < metrics.baseline_rmse / 2
    (model_path,) = (tmp_path / "out/models/unrated_movies/pipeline").iterdir()
    terms_df = spark.createDataFrame(
        [(["genre:HORROR"],), (["genre:DRAMA"],)], ["terms"]
    )
    horror, drama = PipelineModel.load(str(model_path)).transform(terms_df).collect()
    assert horror.prediction < drama.prediction


def test_predictions_depend_on_rare_terms_but_not_test_labels(spark, tmp_path):
    def get_predictions(test_rating):
        titles = [f"Word{n // 3} (2001)" for n in range(3000)] + ["Rare (2001)"] * 2
        titles += ["Rare (2000)", "Unseen (2000)"]
        ratings = [3.0] * 3000 + [5.0] * 2 + [test_rating] * 2
        data_dir = write_tables(
            tmp_path / str(test_rating),
            movies=[(n, n, title, "War") for n, title in enumerate(titles)],
            ratings=[
                (1, n, rating, None, at("2024-01-01"))
                for n, rating in enumerate(ratings)
            ],
        )
        scored_df = predict_unrated_movies(spark, data_dir)
        return [
            predicted
            for _, predicted in collect_sorted_rows(scored_df, "movie_id", "predicted")
        ]

    rare, unseen = get_predictions(0.5)
    assert rare > unseen + 0.05
    assert get_predictions(5.0) == pytest.approx([rare, unseen], abs=1e-6)


def test_genre_suggestions_use_only_training_titles(spark, tmp_path):
    suggestions_df = suggest_missing_genres(spark, films(tmp_path, mislabel_tests=True))
    assert collect_sorted_rows(suggestions_df) == [
        (
            movie,
            "missing" if movie < 3 else "test",
            ["HORROR", "COMEDY", "DRAMA"][movie % 3],
        )
        for movie in range(600)
        if movie < 3 or movie % 5 == 0
    ]


def test_content_models_score_every_eligible_movie_in_edge_case_data(
    spark, awkward_dir
):
    base_ctes = f"{WITH_CATALOG}, dated AS {dated('staged')}"
    scored_df = predict_unrated_movies(spark, awkward_dir).where(
        "predicted BETWEEN 0.5 AND 5"
    )
    roles_sql = f"""{base_ctes}
        SELECT movie_id, if(rating IS NULL, 'unrated', 'test') AS role, rating AS actual
        FROM dated LEFT JOIN means USING (movie_id) WHERE rating IS NULL OR year % 5 = 0"""
    assert_matches_sql(scored_df.drop("predicted"), awkward_dir, roles_sql)

    suggestions_df = (
        suggest_missing_genres(spark, awkward_dir).dropna().drop("suggested")
    )
    roles_sql = f"""{base_ctes},
        labelled AS (
            SELECT movie_id FROM (SELECT movie_id, {collation_key_sql("genre")} AS key FROM {genre_tokens_sql("dated")})
            WHERE key NOT IN ('', '(NO GENRES LISTED)') AND length(key) <= 60)
        SELECT movie_id, if(movie_id IN (FROM labelled), 'test', 'missing') AS role
        FROM dated WHERE role = 'missing' OR year % 5 = 0"""
    assert_matches_sql(suggestions_df, awkward_dir, roles_sql)


def test_content_models_beat_baselines_on_sample_data(spark, medium_dir, out):
    predict_unrated_movies(spark, medium_dir, out)
    suggest_missing_genres(spark, medium_dir, out)
    rating_metrics = read_metrics(spark, out, "unrated_movies")
    genre_metrics = read_metrics(spark, out, "missing_genres")
    assert rating_metrics.model_rmse < rating_metrics.baseline_rmse
    assert genre_metrics.model_accuracy > genre_metrics.baseline_accuracy


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_users_are_assigned_to_nearest_centroid(spark, request, out, warehouse, data):
    data_dir = request.getfixturevalue(data)
    members = cluster_user_tastes(spark, data_dir, out).toPandas()
    members = members.set_index("user_id").sort_index()
    rated_genres = frame(
        data_dir,
        "SELECT DISTINCT user_id, movie_id, genre_key FROM votes JOIN entries USING (movie_id)",
    )
    n_movies = (
        rated_genres.groupby("user_id")
        .movie_id.nunique()
        .loc[lambda counts: counts >= 5]
    )
    assert members.n_movies.to_dict() == n_movies.to_dict()

    genre_counts = (
        rated_genres.groupby(["user_id", "genre_key"]).size().unstack(fill_value=0)
    )
    profiles = genre_counts.loc[n_movies.index].div(n_movies, axis=0).to_numpy()
    labels = members.segment.to_numpy()
    centroids = np.stack([profiles[labels == label].mean(axis=0) for label in range(6)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        members.distance, distances[np.arange(len(labels)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() > 0.99
    sizes = collect_sorted_rows(
        warehouse.table("models/taste_segments").read(), "segment", "n_users"
    )
    assert sizes == list(enumerate(np.bincount(labels)))


@pytest.mark.parametrize("n_profiles", [1, 3, 6])
def test_rare_profiles_get_separate_segments(spark, n_profiles):
    value = F.when(F.col("id") < n_profiles - 1, F.pow(0.1, F.col("id"))).otherwise(0.0)
    members_df, _ = assign_segments(
        spark.range(500).withColumn("profile", F.array(value)), k=6
    )
    assert members_df.select("segment").distinct().count() == n_profiles
    assert members_df.select("profile", "segment").distinct().count() == n_profiles

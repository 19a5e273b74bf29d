"""Personalized recommendations of the movies that a user is likely to rate next.

A movie's score is its share of all votes, boosted by the user's highest *lift* among its genres.
Lift is the genre's share of the user's votes divided by its share of all users' votes. Each vote is
split equally among the movie's genres.

Lift scales all movies in a genre by the same factor. A user's top N over the full catalog is
therefore always drawn from the N most popular unseen movies, either overall or in a preferred
genre, so the results are exact without cross joining users with the catalog.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.learning.evaluation import split_leave_last_out, report
from reelrank.operators.ordered import Order, top_n
from reelrank.operators.skew import lookup_join
from reelrank.operators.unseen import get_top_unseen
from reelrank.plans.catalog import explode_genres, read_listable_movies, with_genres
from reelrank.plans.votes import current_votes, read_ratings
from reelrank.sources.warehouse import Warehouse
from reelrank.workspace import materialize_with_metrics, stored

_MODEL_PATH = "models/recommendations"
_USER_MOVIE_KEY = ["user_id", "movie_id"]
# Pseudo-count that smooths each user's genre distribution towards the global distribution.
_PRIOR_VOTES = 10.0


@dataclass(frozen=True)
class GenrePreferenceModel:
    """Recommender that combines global movie popularity with per-user genre lift.

    Attributes:
        movies: (movie_id, genre_keys, share), with the movie's share of all votes.
        tastes: (user_id, genre_key, lift), restricted to lifts above 1.
    """

    movies: DataFrame
    tastes: DataFrame

    @classmethod
    def fit(cls, votes: DataFrame, listable_movies: DataFrame) -> Self:
        """Fit the model on the (user_id, movie_id) votes for ``listable_movies``."""
        vote_counts = votes.groupBy("movie_id").count()
        movies = vote_counts.join(
            listable_movies.select("movie_id", "genre_keys"), "movie_id"
        )
        movies, (n_votes,) = materialize_with_metrics(movies, n_votes=F.sum("count"))
        movies = movies.withColumn("share", F.col("count") / (n_votes or 1)).drop(
            "count"
        )

        genre_weight = F.col("part")
        global_shares = _explode_weighted_genres(movies).groupBy("genre_key")
        global_shares = global_shares.agg(
            F.sum(genre_weight * F.col("share")).alias("usual_share")
        )
        by_user_genre = _explode_weighted_genres(with_genres(votes, movies)).groupBy(
            "user_id", "genre_key"
        )
        user_genre_stats = lookup_join(
            by_user_genre.agg(F.sum(genre_weight).alias("n_votes")),
            global_shares,
            ["genre_key"],
        )
        user_total = F.sum("n_votes").over(Window.partitionBy("user_id"))
        lift = (F.col("n_votes") / F.col("usual_share") + _PRIOR_VOTES) / (
            user_total + _PRIOR_VOTES
        )
        genre_lifts = user_genre_stats.select(
            "user_id", "genre_key", lift.alias("lift")
        )
        return cls(movies, genre_lifts.filter(F.col("lift") > 1))

    def saved(self, warehouse: Warehouse) -> Self:
        """Write both model tables and return a model backed by the stored copies."""
        movies = warehouse.publish(f"{_MODEL_PATH}/movies", self.movies)
        return type(self)(
            movies, warehouse.publish(f"{_MODEL_PATH}/tastes", self.tastes)
        )

    def popular_lists(self, users: DataFrame, seen: DataFrame, n: int) -> DataFrame:
        """Return each user's ``n`` most popular unseen movies as (user_id, movie_id, share)."""
        constant_key = {"genre_key": F.lit("")}
        entries = self.movies.select("movie_id", "share").withColumns(constant_key)
        top_unseen = get_top_unseen(
            entries, _popularity_order(), seen, users.withColumns(constant_key), n
        )
        return top_unseen.select(*_USER_MOVIE_KEY, "share")

    def personal_lists(self, popular: DataFrame, seen: DataFrame, n: int) -> DataFrame:
        """Return each user's top ``n`` recommendations as (user_id, place, movie_id, score).

        ``popular`` is the materialized output of ``popular_lists``.
        """
        thresholds = popular.groupBy("user_id").agg(F.min("share").alias("to_beat"))
        preferred_genres = self.tastes.join(thresholds, "user_id")
        top_unseen = get_top_unseen(
            explode_genres(self.movies), _popularity_order(), seen, preferred_genres, n
        )
        score = F.col("share") * F.col("lift")
        boosted = top_unseen.filter(score >= F.col("to_beat")).select(
            *_USER_MOVIE_KEY, score.alias("score")
        )
        candidates = boosted.union(popular).repartition("user_id")
        scored = candidates.groupBy(*_USER_MOVIE_KEY).agg(F.max("score").alias("score"))
        ranked = top_n(scored, ["user_id"], [F.desc("score"), "movie_id"], n)
        return ranked.select("user_id", "place", "movie_id", "score")


def _explode_weighted_genres(df: DataFrame) -> DataFrame:
    return explode_genres(df.withColumn("part", 1 / F.size("genre_keys")))


def _popularity_order() -> Order:
    return [F.desc("share"), "movie_id"]


def recommend_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = 10
) -> DataFrame:
    """Recommend ``n`` unseen catalog movies to each user with five or more votes.

    Each such user's latest vote is held out, and a *hit* is a recommendation list that contains
    that movie. Hits are compared with a popularity baseline that recommends each user's most voted
    unseen movies.

    Writes ``lists``, ``metrics``, ``movies`` and ``tastes`` in ``models/recommendations``.
    Returns (user_id, place, movie_id, score).
    """
    warehouse = Warehouse(spark, output_dir)
    training, held_out = split_leave_last_out(
        current_votes(read_ratings(spark, data_dir))
    )
    seen = training.select(*_USER_MOVIE_KEY)
    model = GenrePreferenceModel.fit(seen, read_listable_movies(spark, data_dir)).saved(
        warehouse
    )
    popular = stored(model.popular_lists(held_out.select("user_id"), seen, n))
    recommendations = warehouse.publish(
        f"{_MODEL_PATH}/lists", model.personal_lists(popular, seen, n)
    )

    outcomes = held_out.join(recommendations, _USER_MOVIE_KEY, "left").join(
        popular, _USER_MOVIE_KEY, "left"
    )
    metrics = outcomes.agg(
        F.count("*").alias("n_users"),
        F.count("score").alias("model_hits"),
        F.count("share").alias("baseline_hits"),
    )
    report(warehouse, _MODEL_PATH, metrics)
    return recommendations

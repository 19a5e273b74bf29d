"""User-level reports: genre profiles, recommendations and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.dates import month_index, utc_month
from reelrank.operators.ordered import top_n
from reelrank.operators.unseen import get_top_unseen
from reelrank.plans.catalog import (
    explode_genres,
    rank_order,
    read_catalog_movies,
    read_listable_movies,
    with_genres_by_user,
)
from reelrank.plans.votes import (
    current_votes,
    is_complete_vote,
    get_rated_pairs,
    read_ratings,
)
from reelrank.workspace import checkpointed, stored


def recommend_unseen(movies: DataFrame, rated_pairs: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` movies in their most-rated genre, excluding ``rated_pairs``."""
    movies = checkpointed(movies)
    rated_pairs = stored(rated_pairs)
    genre_counts = (
        explode_genres(with_genres_by_user(rated_pairs, movies))
        .groupBy("user_id", "genre_key")
        .count()
    )
    top_genres = top_n(genre_counts, ["user_id"], [F.desc("count"), "genre_key"], 1)
    user_genres = top_genres.select("user_id", "genre_key")
    recommendations = get_top_unseen(
        explode_genres(movies), rank_order(), rated_pairs, user_genres, n
    )
    return recommendations.select(
        "user_id", F.col("pick").alias("place"), "genre_key", "movie_id", "rating"
    )


def build_genre_profiles(votes: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate each user's ``votes`` for listable ``movies``, per genre and overall."""
    votes = stored(votes.select("user_id", "movie_id", "rating"))
    genre_votes = with_genres_by_user(votes, movies).select(
        "user_id", "rating", F.posexplode("genre_keys").alias("position", "genre_key")
    )
    # To avoid double counting in user totals, count a vote only under its movie's first genre.
    first_genre_rating = F.when(F.col("position") == 0, F.col("rating"))
    genre_stats = genre_votes.groupBy("user_id", "genre_key").agg(
        F.count("*").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
        F.count(first_genre_rating).alias("n_once"),
        F.sum(first_genre_rating).alias("sum_once"),
    )
    user_window = Window.partitionBy("user_id")
    user_vote_count = F.sum("n_once").over(user_window)
    return genre_stats.select(
        "user_id",
        "genre_key",
        "n_movies",
        "mean_rating",
        (F.col("n_movies") / user_vote_count).alias("share"),
        (F.sum("sum_once").over(user_window) / user_vote_count).alias("user_mean"),
    )


def compute_cohort_activity(ratings: DataFrame) -> DataFrame:
    """Count monthly active users per cohort, defined by the month of a user's first vote."""
    votes = ratings.filter(is_complete_vote())
    user_months = votes.select(
        "user_id", utc_month("rated_at").alias("month")
    ).distinct()
    with_cohort = user_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("user_id"))
    )
    months_later = (month_index("month") - month_index("cohort")).alias("months_later")
    counts = with_cohort.groupBy("cohort", months_later).agg(
        F.count("*").alias("n_users")
    )
    cohort_size = F.max("n_users").over(Window.partitionBy("cohort"))
    return counts.withColumn("share", F.col("n_users") / cohort_size)


def unseen_top_for_users(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Recommend to each user the top movies they have not rated in their most-rated genre.

    That is the genre in which they rated the most distinct movies, with ties broken by genre key.

    Returns (user_id, place, genre_key, movie_id, rating).
    """
    rated_pairs = get_rated_pairs(read_ratings(spark, data_dir))
    return recommend_unseen(read_catalog_movies(spark, data_dir), rated_pairs, n)


def user_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's vote count and mean rating per genre, for use in personalization.

    Only current votes for catalog movies count. ``share`` is the fraction of the user's movies that
    have the genre, so a user's shares can sum to more than 1. ``user_mean`` is their overall mean
    rating, a baseline for ``mean_rating``.

    Returns (user_id, genre_key, n_movies, mean_rating, share, user_mean).
    """
    votes = current_votes(read_ratings(spark, data_dir))
    return build_genre_profiles(votes, read_listable_movies(spark, data_dir))


def voter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report voter retention by monthly cohort, since rankings depend on a supply of new votes.

    A user's ``cohort`` is the UTC month of their first vote. ``share`` is the fraction of the
    cohort that voted at offset ``months_later``; months with no active users are omitted.

    Returns (cohort, months_later, n_users, share).
    """
    return compute_cohort_activity(read_ratings(spark, data_dir))

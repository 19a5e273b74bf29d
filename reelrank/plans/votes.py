"""Vote predicates and aggregations shared by every job that reads ratings.

Most jobs, including the catalog's mean ratings, count every *vote*, even re-sent and revised ones.
User-level jobs count *current votes*, which are deduplicated to one per user and movie.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.dates import WEEK_MICROS, timestamp_literal, micros_between
from reelrank.functions.ratings import MIN_LIKED_RATING, is_finite, to_stored_rating
from reelrank.operators.keyed import last_per_key
from reelrank.sources.inputs import read_input

# Default cutoff for jobs that compare a historical snapshot with the current state.
EARLIER_SNAPSHOT = datetime(2024, 1, 1, tzinfo=UTC)


def is_vote() -> Column:
    """Check whether a ratings row is a vote: it has a movie id and a finite rating."""
    return F.col("movie_id").isNotNull() & is_finite("rating")


def is_vote_with_user() -> Column:
    """Check whether a row is a vote with a non-null ``user_id``."""
    return is_vote() & F.col("user_id").isNotNull()


def is_complete_vote() -> Column:
    """Check whether a row is a vote with non-null ``user_id`` and ``rated_at``."""
    return is_vote_with_user() & F.col("rated_at").isNotNull()


def is_late() -> Column:
    """Check whether a row was received more than a week after ``rated_at``."""
    return micros_between("rated_at", "received_at") > WEEK_MICROS


def received_before(cutoff: datetime) -> Column:
    """Check whether a row was received strictly before ``cutoff``."""
    return F.col("received_at") < timestamp_literal(cutoff)


def current_votes(ratings: DataFrame) -> DataFrame:
    """Return the latest complete vote per user and movie, breaking ties by highest rating."""
    complete_votes = ratings.filter(is_complete_vote()).select(
        "user_id", "movie_id", "rated_at", "rating"
    )
    return last_per_key(complete_votes, ["user_id", "movie_id"], ["rated_at", "rating"])


def get_current_likes(ratings: DataFrame) -> DataFrame:
    """Return the (user_id, movie_id) pairs whose current vote is at least ``MIN_LIKED_RATING``."""
    return (
        current_votes(ratings)
        .filter(F.col("rating") >= MIN_LIKED_RATING)
        .select("user_id", "movie_id")
    )


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct (user_id, movie_id) pairs with a vote, regardless of time or rating."""
    return ratings.filter(is_vote_with_user()).select("user_id", "movie_id").distinct()


def compute_vote_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``n_votes`` and ``rating_sum`` per key. Unlike means, totals are additive."""
    return (
        ratings.filter(is_vote())
        .groupBy(*keys)
        .agg(F.count("*").alias("n_votes"), F.sum("rating").alias("rating_sum"))
    )


def merge_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum partial ``n_votes`` and ``rating_sum`` totals per key."""
    return totals.groupBy(*keys).agg(
        F.sum("n_votes").alias("n_votes"), F.sum("rating_sum").alias("rating_sum")
    )


def mean_of_totals() -> Column:
    """Return the unrounded mean of a totals row, or null if it has no votes."""
    return F.try_divide("rating_sum", "n_votes")


def compute_movie_scores(totals: DataFrame) -> DataFrame:
    """Convert movie totals to (movie_id, n_votes, rating), with the mean at storage precision."""
    return totals.select(
        "movie_id", "n_votes", to_stored_rating(mean_of_totals()).alias("rating")
    )


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full ratings table, including rows that are not valid votes."""
    return read_input(spark, data_dir, "ratings")

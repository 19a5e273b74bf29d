"""Per-movie vote reports: rating distribution statistics and vote burst detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.dates import utc_day
from reelrank.functions.ratings import MAX_DISLIKED_RATING, MIN_LIKED_RATING
from reelrank.operators.ordered import group_sum, running_sum, scan_groups
from reelrank.plans.votes import (
    is_vote,
    mean_of_totals,
    read_ratings,
    compute_vote_totals,
)


def compute_vote_statistics(ratings: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation, exact median and mode of each movie's votes.

    All statistics come from a per-movie histogram, so raw votes are never collected in one task.
    """
    rating, count = F.col("rating"), F.col("count")
    histogram = scan_groups(
        ratings.filter(is_vote()).groupBy("movie_id", "rating").count(),
        ["movie_id"],
        ["rating"],
        at_or_below=running_sum(count),
        n_votes=group_sum(count),
        rating_sum=group_sum(rating * count),
    )
    n_votes = F.col("n_votes")
    doubled_rank = 2 * F.col("at_or_below")
    deviation = rating - mean_of_totals()
    median_low = F.min(F.when(doubled_rank >= n_votes, rating))
    median_high = F.min(F.when(doubled_rank > n_votes, rating))
    return histogram.groupBy("movie_id", "n_votes").agg(
        F.first(mean_of_totals()).alias("mean_rating"),
        F.sqrt(F.try_divide(F.sum(count * deviation * deviation), n_votes - 1)).alias(
            "stddev"
        ),
        ((median_low + median_high) / 2).alias("median"),
        F.max(F.struct(count, rating))["rating"].alias("commonest"),
        F.sum(F.when(rating <= MAX_DISLIKED_RATING, count).otherwise(0)).alias("n_low"),
        F.sum(F.when(rating >= MIN_LIKED_RATING, count).otherwise(0)).alias("n_high"),
    )


def detect_vote_bursts(
    ratings: DataFrame, min_votes: int, factor: int, prior_days: int
) -> DataFrame:
    """Return the days when a movie got at least ``factor`` times its trailing daily average votes.

    Votes are pre-aggregated by day, so the window holds one row per day even for a hot key.
    """
    dated_ratings = ratings.filter(F.col("rated_at").isNotNull())
    daily_totals = compute_vote_totals(
        dated_ratings, "movie_id", utc_day("rated_at").alias("day")
    )
    prior_window = (
        Window.partitionBy("movie_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-prior_days, -1)
    )
    prior_votes = F.sum("n_votes").over(prior_window)
    daily_stats = daily_totals.select(
        "movie_id",
        "day",
        "n_votes",
        F.zeroifnull(prior_votes).alias("prior_votes"),
        mean_of_totals().alias("mean_rating"),
        (F.sum("rating_sum").over(prior_window) / prior_votes).alias("prior_mean"),
    )
    is_burst = F.col("n_votes") * prior_days >= F.col("prior_votes") * factor
    return daily_stats.filter((F.col("n_votes") >= min_votes) & is_burst)


def movie_vote_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each movie's vote distribution, to distinguish consensus from polarized ratings.

    ``n_low`` counts votes of at most 2 and ``n_high`` those of at least 4. ``commonest`` is the
    mode, with ties broken in favor of the higher rating.

    Returns (movie_id, n_votes, mean_rating, stddev, median, commonest, n_low, n_high).
    """
    return compute_vote_statistics(read_ratings(spark, data_dir))


def vote_bursts(
    spark: SparkSession,
    data_dir: str,
    min_votes: int = 10,
    factor: int = 5,
    prior_days: int = 30,
) -> DataFrame:
    """Flag days on which a movie got far more votes than usual, a sign of rank manipulation.

    Such a UTC day has at least ``min_votes``, and at least ``factor`` times the movie's daily
    average over the ``prior_days`` before it.

    Returns (movie_id, day, n_votes, prior_votes, mean_rating, prior_mean).
    """
    return detect_vote_bursts(
        read_ratings(spark, data_dir), min_votes, factor, prior_days
    )

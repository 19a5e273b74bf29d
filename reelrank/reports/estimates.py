"""Approximate reports using fixed-size sketches, built per task and merged with minimal shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.dates import utc_year
from reelrank.functions.ratings import MIN_LIKED_RATING
from reelrank.operators.ordered import with_row_number
from reelrank.plans.catalog import (
    explode_genres,
    read_catalog_movies,
    read_listable_movies,
    with_genres,
)
from reelrank.plans.votes import is_vote_with_user, is_vote, read_ratings
from reelrank.sources.warehouse import Warehouse
from reelrank.workspace import checkpointed

PERCENTILES = (10, 25, 50, 75, 90, 99)

# A size of 2**14 keeps the standard error below 1% for both HyperLogLog and theta sketches.
_SKETCH_LOG_SIZE = 14
# The relative rank error of approximate percentiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def build_yearly_audience_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of users who rated listable ``movies``, per genre and year."""
    return (
        explode_genres(with_genres(ratings.filter(is_vote_with_user()), movies))
        .groupBy("genre_key", utc_year("received_at").alias("year"))
        .agg(F.hll_sketch_agg("user_id", _SKETCH_LOG_SIZE).alias("sketch"))
    )


def estimate_audience_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct user count per genre by merging the given yearly sketches."""
    distinct_users = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.groupBy("genre_key").agg(distinct_users.alias("n_users"))


def estimate_rating_quantiles(
    movies: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate the given rating ``percentiles`` of catalog ``movies`` for each genre."""
    fractions = [percentile / 100 for percentile in percentiles]
    genre_stats = (
        explode_genres(movies)
        .groupBy("genre_key")
        .agg(
            F.count("*").alias("n_movies"),
            F.percentile_approx("rating", fractions, _QUANTILE_ACCURACY).alias(
                "ratings"
            ),
        )
    )
    percentile_ratings = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "ratings")
    )
    quantiles = genre_stats.select("*", percentile_ratings.alias("percent", "rating"))
    return quantiles.select("genre_key", "percent", "n_movies", "rating")


def find_heavy_hitters(ratings: DataFrame, inverse_support: int) -> DataFrame:
    """Return the movies that receive at least ``1 / inverse_support`` of all votes.

    A frequent-items pass yields at most ``2 * inverse_support`` candidates, with no false
    negatives. A second pass counts only those candidates, which gives exact counts without
    shuffling a row for every movie.
    """
    votes = ratings.filter(is_vote()).select("movie_id")
    frequent_items = votes.freqItems(["movie_id"], 1 / (2 * inverse_support))
    candidates = frequent_items.select(
        F.explode("movie_id_freqItems").alias("candidate")
    )
    flagged_votes = votes.join(
        F.broadcast(candidates), F.col("movie_id") == F.col("candidate"), "left"
    )
    counts = checkpointed(
        flagged_votes.groupBy("candidate").count().toDF("movie_id", "n_votes")
    )
    counts = counts.withColumn("total_votes", counts.select(F.sum("n_votes")).scalar())
    is_heavy_hitter = F.col("n_votes") * inverse_support >= F.col("total_votes")
    return counts.filter(F.col("movie_id").isNotNull() & is_heavy_hitter)


def estimate_fan_overlaps(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of fans for each genre pair in the listable ``movies``.

    Each genre's fans are aggregated into one theta sketch. Only the sketches are paired, so a user
    who likes many genres costs one update per genre rather than one per pair.
    """
    likes = ratings.filter(is_vote_with_user() & (F.col("rating") >= MIN_LIKED_RATING))
    sketches = (
        explode_genres(with_genres(likes, movies))
        .groupBy("genre_key")
        .agg(F.theta_sketch_agg("user_id", _SKETCH_LOG_SIZE).alias("fans"))
    )
    indexed_sketches = with_row_number(sketches, ["genre_key"])
    preceding_indices = F.explode(F.sequence(F.lit(1), F.col("no_b") - 1))
    pairs = (
        indexed_sketches.toDF("no_b", "genre_b", "fans_b")
        .filter(F.col("no_b") > 1)
        .withColumn("no_a", preceding_indices)
        .join(indexed_sketches.toDF("no_a", "genre_a", "fans_a"), "no_a")
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("fans_a", "fans_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("fans_a", "fans_b", _SKETCH_LOG_SIZE + 1)
    )
    return pairs.select(
        "genre_a",
        "genre_b",
        F.least(intersection_size / union_size, F.lit(1.0)).alias("overlap"),
    )


def approx_raters_per_genre(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct users who rate each genre, per UTC year of arrival and overall.

    The yearly sketches are persisted so that ``estimate_audience_sizes`` can later merge any range
    of years without rescanning the votes.

    Writes ``reports/audience_sketches``.
    Returns (genre_key, period, n_users), where the period is a year or ``all``.
    """
    ratings = read_ratings(spark, data_dir)
    movies = read_listable_movies(spark, data_dir)
    sketches = build_yearly_audience_sketches(ratings, movies)
    sketches = Warehouse(spark, output_dir).publish(
        "reports/audience_sketches", sketches
    )
    yearly_estimates = sketches.select(
        "genre_key",
        F.col("year").cast("string").alias("period"),
        F.hll_sketch_estimate("sketch").alias("n_users"),
    )
    return yearly_estimates.unionByName(
        estimate_audience_sizes(sketches).withColumn("period", F.lit("all"))
    )


def approx_genre_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the movies' mean ratings within each genre.

    Returns (genre_key, percent, n_movies, rating) for percentiles 10, 25, 50, 75, 90 and 99.
    """
    return estimate_rating_quantiles(read_catalog_movies(spark, data_dir))


def approx_most_voted_movies(
    spark: SparkSession, data_dir: str, inverse_support: int = 500
) -> DataFrame:
    """Find movies with a large share of all votes, without computing a count for every movie.

    Returns (movie_id, n_votes, total_votes) where the share is at least ``1 / inverse_support``.
    """
    return find_heavy_hitters(read_ratings(spark, data_dir), inverse_support)


def approx_genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fan overlap of each genre pair, to identify genres to recommend together.

    A fan of a genre is a user who rated one of its movies 4 or higher. ``overlap`` is the Jaccard
    similarity: the number of fans of both genres divided by the number of fans of either.

    Returns (genre_a, genre_b, overlap).
    """
    return estimate_fan_overlaps(
        read_ratings(spark, data_dir), read_listable_movies(spark, data_dir)
    )

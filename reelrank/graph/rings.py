"""Detect voting rings: groups of accounts that coordinate to push movie ratings up or down.

A *burst* (identified by ``push_id``) is a 24-hour window in which a movie gets more votes at one
end of the rating scale than its own history can explain. A single burst is not evidence of abuse,
since news can cause one too. A ring is a group of accounts that repeatedly co-occur in bursts on
different movies.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.dates import HOUR_MICROS, period_index
from reelrank.functions.ratings import MAX_RATING, MIN_RATING, to_stored_rating
from reelrank.operators.components import connected_components
from reelrank.operators.cooccurrence import (
    to_matrix_entries,
    compute_audience_overlaps,
    compute_item_stats,
)
from reelrank.operators.ordered import with_row_number, with_group_row_number
from reelrank.operators.skew import lookup_join
from reelrank.plans.catalog import explode_genres, rank_order, read_listable_movies
from reelrank.plans.votes import current_votes, is_vote, read_ratings
from reelrank.sources.warehouse import Warehouse
from reelrank.workspace import checkpointed, stored

_MOVIE_DIRECTION_KEY = ["movie_id", "direction"]
_BURST_WINDOW_HOURS = 24


def find_vote_bursts(
    votes: DataFrame, min_accounts: int, min_surprise: float
) -> DataFrame:
    """Return each (movie_id, direction, hour) of extreme votes in a burst, with its ``push_id``.

    A 24-hour window starts at every hour with an extreme vote, and the movie's votes outside the
    window give the baseline daily rate. The surprise score is the exponent of the Chernoff bound
    on a Poisson variable with that rate reaching the window's count. Overlapping anomalous windows
    are merged into one burst.
    """
    movie_window = Window.partitionBy(*_MOVIE_DIRECTION_KEY)
    hour = F.col("hour")
    count = F.col("in_window")
    time_window = movie_window.orderBy(hour)
    rate = F.col("rate")
    n_days = votes.select(
        F.count_distinct(F.floor(hour / _BURST_WINDOW_HOURS))
    ).scalar()
    surprise = count * F.log(count / rate) - (count - rate)
    anomaly_start = F.when(
        (count >= min_accounts) & (count > rate) & (surprise >= min_surprise), hour
    )
    is_covered = (
        F.max(anomaly_start)
        .over(time_window.rangeBetween(1 - _BURST_WINDOW_HOURS, -1))
        .isNotNull()
    )
    burst_start = F.max(F.when(~F.col("is_covered"), hour)).over(time_window)
    burst_hours = checkpointed(
        votes.groupBy(*_MOVIE_DIRECTION_KEY, hour)
        .count()
        .withColumn(
            "in_window",
            F.sum("count").over(time_window.rangeBetween(0, _BURST_WINDOW_HOURS - 1)),
        )
        .withColumn("rate", (F.sum("count").over(movie_window) - count + 1) / n_days)
        .withColumn("is_covered", is_covered)
        .filter(F.col("is_covered") | anomaly_start.isNotNull())
        .select(*_MOVIE_DIRECTION_KEY, hour, burst_start.alias("start"))
    )
    burst_key = [*_MOVIE_DIRECTION_KEY, "start"]
    return burst_hours.join(
        with_row_number(
            burst_hours.select(*burst_key).distinct(), burst_key, "push_id"
        ),
        burst_key,
    ).drop("start")


def find_rings(
    ratings: DataFrame, min_accounts: int = 5, min_surprise: float = 12.0
) -> DataFrame:
    """Return ring members as (ring_id, user_id), with counts of movies they pushed up and down.

    Two bursts belong to the same ring if they share at least ``min_accounts`` accounts and at least
    a third of each burst's accounts. A member must appear in two or more of the ring's bursts,
    which excludes accounts that voted in one by coincidence.
    """
    rating = F.col("rating")
    direction = F.when(rating >= MAX_RATING, 1).when(rating <= MIN_RATING, -1)
    # Filter before deduplicating: an extreme vote affects the catalog mean even if the user later
    # cast a milder one.
    votes = current_votes(ratings.filter(direction.isNotNull())).select(
        "user_id",
        "movie_id",
        period_index("rated_at", HOUR_MICROS).alias("hour"),
        direction.alias("direction"),
    )
    extreme_votes = stored(votes)
    bursts = find_vote_bursts(extreme_votes, min_accounts, min_surprise)
    burst_votes = lookup_join(extreme_votes, bursts, [*_MOVIE_DIRECTION_KEY, "hour"])
    burst_votes = stored(burst_votes.select("user_id", "push_id", "direction"))

    entries = to_matrix_entries(burst_votes, "push_id")
    min_common = F.greatest(F.ceil(F.col("audience") / 3), F.lit(min_accounts))
    edges = compute_audience_overlaps(
        entries, compute_item_stats(entries).withColumn("min_common", min_common)
    )
    rings = connected_components(edges.select("item_a", "item_b")).toDF(
        "push_id", "ring_id"
    )
    return (
        lookup_join(burst_votes, rings, ["push_id"])
        .groupBy("ring_id", "user_id")
        .agg(
            F.count_if(F.col("direction") > 0).alias("n_pushed_up"),
            F.count_if(F.col("direction") < 0).alias("n_pushed_down"),
        )
        .filter(F.col("n_pushed_up") + F.col("n_pushed_down") > 1)
    )


def rank_excluding_accounts(
    accounts: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Rank all listable ``movies`` within each genre, excluding votes from ``accounts``."""
    flagged_users = accounts.select("user_id", F.lit(True).alias("in_ring")).distinct()
    non_ring_rating = F.when(F.col("in_ring").isNull(), F.col("rating"))
    scores = (
        lookup_join(ratings.filter(is_vote()), flagged_users, ["user_id"], "left")
        .groupBy("movie_id")
        .agg(
            F.count(non_ring_rating).alias("n_votes"),
            to_stored_rating(F.avg(non_ring_rating)).alias("rating"),
            F.count("in_ring").alias("n_ring_votes"),
            to_stored_rating(F.avg("rating")).alias("rating_with_rings"),
        )
        .filter(F.col("n_votes") > 0)
    )
    entries = explode_genres(movies.join(scores, "movie_id"))
    ranked = with_group_row_number(entries, ["genre_key"], rank_order(), "place")
    return ranked.select(
        "genre_key", "place", "movie_id", "title", "year", *scores.columns[1:]
    )


def vote_ring_members(
    spark: SparkSession, data_dir: str, min_accounts: int = 5
) -> DataFrame:
    """List the accounts in each voting ring for moderator review.

    Returns (ring_id, user_id, n_pushed_up, n_pushed_down), counting the ring's bursts in which the
    account voted.
    """
    return find_rings(read_ratings(spark, data_dir), min_accounts)


def detect_vote_rings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_accounts: int = 5,
) -> DataFrame:
    """Detect voting rings and rank movies with their votes excluded.

    A ring has at least ``min_accounts`` accounts that gave several movies the highest or lowest
    rating within a day of each other. Each genre's full ranking excludes all votes from ring
    members, and the mean including those votes is reported for comparison. Movies rated only by
    ring members are dropped.

    Writes ``reports/ring_members``.
    Returns (genre_key, place, movie_id, title, year, n_votes, rating, n_ring_votes,
    rating_with_rings).
    """
    members = vote_ring_members(spark, data_dir, min_accounts)
    members = Warehouse(spark, output_dir).publish("reports/ring_members", members)
    movies = read_listable_movies(spark, data_dir)
    return rank_excluding_accounts(members, movies, read_ratings(spark, data_dir))

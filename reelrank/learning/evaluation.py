"""Train/test splits and metric reporting for model evaluation."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.skew import lookup_join
from reelrank.sources.warehouse import Warehouse
from reelrank.workspace import checkpointed, stored

log = logging.getLogger(__name__)

MIN_REGULAR_USER_VOTES = 5


def split_leave_last_out(votes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split current votes into a training set and a holdout of each regular user's latest vote."""
    votes = stored(votes)
    latest_vote = F.max(F.struct("rated_at", "movie_id", "rating"))
    held_out = checkpointed(
        votes.groupBy("user_id")
        .agg(latest_vote.alias("last"), F.count("*").alias("n_votes"))
        .filter(F.col("n_votes") >= MIN_REGULAR_USER_VOTES)
        .select("user_id", "last.movie_id", "last.rating")
    )
    held_out_movies = held_out.select(
        "user_id", F.col("movie_id").alias("last_movie_id")
    )
    training = lookup_join(votes, held_out_movies, ["user_id"], "left").filter(
        ~F.col("movie_id").eqNullSafe(F.col("last_movie_id"))
    )
    return training.select("user_id", "movie_id", "rating"), held_out


def is_test_year() -> Column:
    """Return a predicate that holds out every fifth release year.

    Splitting by year keeps all listings of the same movie in the same split.
    """
    return F.col("year") % 5 == 0


def rmse(predicted: Column | float, actual: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(F.avg(F.pow(actual - predicted, 2)))


def report(warehouse: Warehouse, model_path: str, metrics: DataFrame) -> None:
    """Write a single-row metrics table under ``model_path`` and log it."""
    log.info(
        "%s: %s",
        model_path,
        warehouse.publish(f"{model_path}/metrics", metrics).first().asDict(),
    )

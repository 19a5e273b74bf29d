"""Staging tables for deduplicated movie records and per-movie mean ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.text import truncate_text
from reelrank.operators.keyed import first_per_key
from reelrank.plans.votes import (
    is_vote,
    compute_movie_scores,
    read_ratings,
    compute_vote_totals,
)
from reelrank.sources.inputs import read_input
from reelrank.sources.schemas import STAGED_TEXT_WIDTH
from reelrank.sources.warehouse import Warehouse


def normalize_text_columns(records: DataFrame) -> DataFrame:
    """Truncate ``title`` and ``genres`` to the staging width; nulls become empty strings."""
    return records.withColumns(
        {name: truncate_text(name, STAGED_TEXT_WIDTH) for name in ("title", "genres")}
    )


def staged_movies(
    records: DataFrame, order_by: Sequence[str] = ("line_no",)
) -> DataFrame:
    """The first record of each movie id by ``order``, as (movie_id, title, genres)."""
    valid_records = records.filter(F.col("movie_id").isNotNull())
    normalized = normalize_text_columns(
        valid_records.select("movie_id", "title", "genres", *order_by)
    )
    return first_per_key(normalized, ["movie_id"], order_by).drop(*order_by)


def staged_means(ratings: DataFrame) -> DataFrame:
    """Compute each movie's mean rating at storage precision, as (movie_id, rating).

    Map-side partial aggregation means even the most-voted movie shuffles only one row per task.
    """
    return compute_movie_scores(compute_vote_totals(ratings, "movie_id")).drop(
        "n_votes"
    )


def read_staged_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the staged movies from ``data_dir`` without writing them."""
    return staged_movies(read_input(spark, data_dir, "movies"))


def read_staged_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the staged mean ratings from ``data_dir`` without writing them."""
    return staged_means(read_ratings(spark, data_dir))


def stage_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated movies to staging, so downstream steps can rely on unique ids.

    The first record per id in the movies file is kept, even if a later one is more complete. Text
    is truncated to 200 characters and nulls become empty strings; whitespace and case are kept.

    Writes ``staging/movies`` and ``quarantine/movies_without_id``.
    Returns (movie_id, title, genres).
    """
    warehouse = Warehouse(spark, output_dir)
    records = read_input(spark, data_dir, "movies")
    warehouse.set_aside("movies_without_id", records.filter(F.col("movie_id").isNull()))
    warehouse.movies.replace(staged_movies(records))
    return warehouse.movies.read()


def stage_rating_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write each movie's mean rating to staging, so searches do not have to scan the votes.

    All votes have equal weight, including duplicate and out-of-range ones. Rows missing a movie id
    or a finite rating are quarantined; if ``strict``, any such row fails the job before any write.

    Writes ``staging/mean_ratings`` and ``quarantine/not_votes``.
    Returns (movie_id, rating), with the mean at five decimal places.
    """
    warehouse = Warehouse(spark, output_dir)
    ratings = read_ratings(spark, data_dir)
    warehouse.set_aside("not_votes", ratings.filter(~is_vote()), strict)
    warehouse.means.replace(staged_means(ratings))
    return warehouse.means.read()

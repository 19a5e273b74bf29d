"""Inspection jobs for the steps from raw input to staging, and from staging to the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import shown_rating, to_stored_rating
from reelrank.functions.text import (
    split_genres,
    extract_release_year,
    strip_year_suffix,
)
from reelrank.operators.keyed import first_per_key
from reelrank.plans.catalog import (
    genre_rows,
    lists_genres,
    read_catalog,
    split_year,
    with_ids,
)
from reelrank.plans.staging import (
    normalize_text_columns,
    read_staged_means,
    read_staged_movies,
)
from reelrank.plans.votes import mean_of_totals, read_ratings, compute_vote_totals
from reelrank.sources.inputs import read_input


def conformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every movie record with its text columns normalized to the staging schema."""
    return normalize_text_columns(read_input(spark, data_dir, "movies"))


def first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record for each movie id, before text truncation."""
    records = read_input(spark, data_dir, "movies").filter(
        F.col("movie_id").isNotNull()
    )
    return first_per_key(records, ["movie_id"], ["line_no"])


def unrounded_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's vote count and unrounded mean rating."""
    totals = compute_vote_totals(read_ratings(spark, data_dir), "movie_id")
    return totals.select("movie_id", "n_votes", mean_of_totals().alias("mean_rating"))


def means_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unrounded mean rating alongside its stored value."""
    means = unrounded_means(spark, data_dir)
    return means.withColumn("rating", to_stored_rating(F.col("mean_rating")))


def means_as_shown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored mean rating alongside the value displayed in search results."""
    means = read_staged_means(spark, data_dir)
    return means.withColumn("shown_rating", shown_rating(F.col("rating")))


def rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged movies that have a mean rating."""
    return read_staged_movies(spark, data_dir).join(
        read_staged_means(spark, data_dir), "movie_id"
    )


def bare_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged title without its year suffix."""
    movies = read_staged_movies(spark, data_dir)
    return movies.select("movie_id", strip_year_suffix("title").alias("title"))


def title_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged title with its parsed release year, or null if it has none."""
    movies = read_staged_movies(spark, data_dir)
    return movies.select(
        "movie_id", "title", extract_release_year("title").alias("year")
    )


def dated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated movies that have a release year."""
    return split_year(rated_movies(spark, data_dir))


def movies_with_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated movies with a release year, excluding the "no genres" placeholder."""
    return dated_movies(spark, data_dir).filter(lists_genres())


def genre_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each staged genre list with zero-based positions, including blank entries."""
    entries = F.posexplode(split_genres("genres")).alias("position", "genre")
    return read_staged_movies(spark, data_dir).select("movie_id", entries)


def all_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per eligible movie and genre list entry, including blank entries."""
    movies = movies_with_genres(spark, data_dir)
    return movies.withColumn("genre", F.explode(split_genres("genres"))).drop("genres")


def named_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank genre rows, before the genre length check."""
    return genre_rows(rated_movies(spark, data_dir))


def catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key that would be assigned to each catalog row."""
    return with_ids(read_catalog(spark, data_dir)).select("id", "movie_id", "genre")

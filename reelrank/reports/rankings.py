"""Rankings that use different groupings or scores from the standard search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.dates import DAY_MICROS, decade_of
from reelrank.functions.ratings import quantize_score, to_stored_rating
from reelrank.functions.text import fold
from reelrank.operators.ordered import (
    group_sum,
    with_row_number,
    running_sum,
    scan_groups,
    top_n,
)
from reelrank.operators.skew import lookup_join
from reelrank.plans.catalog import (
    explode_genres,
    rank_order,
    read_catalog,
    read_catalog_movies,
    read_listable_movies,
)
from reelrank.plans.votes import (
    current_votes,
    is_vote,
    compute_movie_scores,
    read_ratings,
    compute_vote_totals,
)
from reelrank.workspace import checkpointed


def rank_within_genres(
    movies: DataFrame, scores: DataFrame, score_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` listable ``movies`` per genre, ranked by ``score_col`` of ``scores``."""
    movie_genres = explode_genres(movies.join(scores, "movie_id"))
    top_movies = top_n(movie_genres, ["genre_key"], rank_order(score_col), n)
    return top_movies.select(
        "genre_key", "place", "movie_id", "title", "year", "n_votes", score_col
    )


def filter_by_genres(
    movies: DataFrame, required_genres: str, excluded_genres: str = ""
) -> DataFrame:
    """Keep catalog ``movies`` with all required and no excluded genres (both ``|``-delimited)."""
    for genres, is_required in ((required_genres, True), (excluded_genres, False)):
        for genre in filter(None, genres.split("|")):
            movies = movies.filter(
                F.array_contains("genre_keys", fold(F.lit(genre))) == is_required
            )
    return movies


def get_top_movies(
    movies: DataFrame, ratings: DataFrame, n: int, min_votes: int
) -> DataFrame:
    """Return the top ``n`` listable ``movies`` with at least ``min_votes``, ranked in ``place``."""
    scores = compute_movie_scores(compute_vote_totals(ratings, "movie_id")).filter(
        F.col("n_votes") >= min_votes
    )
    top_movies = movies.join(scores, "movie_id").orderBy(*rank_order()).limit(n)
    return with_row_number(top_movies, rank_order(), "place").select(
        F.col("place").cast("int"),
        "movie_id",
        "title",
        "year",
        "rating",
        "n_votes",
        F.array_join("genre_keys", "|").alias("genre_keys"),
    )


def get_top_per_decade(catalog: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` catalog rows per genre and decade."""
    catalog_with_decade = catalog.withColumn("decade", decade_of(F.col("year")))
    top_movies = top_n(catalog_with_decade, ["genre_key", "decade"], rank_order(), n)
    return top_movies.select(
        "genre_key", "decade", "place", "movie_id", "title", "year", "rating"
    )


def compute_genre_standings(movies: DataFrame) -> DataFrame:
    """Compute the rank and cumulative distribution of catalog ``movies`` within each genre.

    Ranks are computed on each genre's rating histogram and joined back to the movies, which avoids
    sorting all the movies in a genre.
    """
    movie_genres = checkpointed(
        explode_genres(movies).select("genre_key", "movie_id", "rating")
    )
    tie_count = F.col("n_tied")
    histogram = scan_groups(
        movie_genres.groupBy("genre_key", "rating").agg(F.count("*").alias("n_tied")),
        ["genre_key"],
        ["rating"],
        at_or_below=running_sum(tie_count),
        n_movies=group_sum(tie_count),
        rating_sum=group_sum(F.col("rating").cast("double") * tie_count),
    )
    rank_lookup = histogram.select(
        "genre_key",
        "rating",
        (F.col("n_movies") - F.col("at_or_below") + 1).alias("place"),
        tie_count,
        (F.col("at_or_below") / F.col("n_movies")).alias("share_at_or_below"),
        (F.col("rating_sum") / F.col("n_movies")).alias("genre_mean"),
    )
    ranked = lookup_join(movie_genres, rank_lookup, ["genre_key", "rating"])
    return ranked.select(
        *movie_genres.columns, "place", tie_count, "share_at_or_below", "genre_mean"
    )


def compute_damped_scores(ratings: DataFrame, prior_votes: int) -> DataFrame:
    """Score each movie by its Bayesian average, adding ``prior_votes`` votes at the global mean."""
    totals = checkpointed(compute_vote_totals(ratings, "movie_id"))
    global_mean = totals.select(F.sum("rating_sum") / F.sum("n_votes")).scalar()
    damped_mean = (F.col("rating_sum") + prior_votes * global_mean) / (
        F.col("n_votes") + prior_votes
    )
    return totals.select(
        "movie_id", "n_votes", to_stored_rating(damped_mean).alias("score")
    )


def get_trending_movies(
    movies: DataFrame, ratings: DataFrame, n: int, half_life_days: float
) -> DataFrame:
    """Return the top ``n`` listable ``movies`` per genre by time-decayed vote count (``heat``)."""
    votes = ratings.filter(is_vote())
    latest_received_micros = votes.select(F.unix_micros(F.max("received_at"))).scalar()
    age_days = (latest_received_micros - F.unix_micros("received_at")) / DAY_MICROS
    trend_scores = (
        votes.withColumn("weight", F.pow(0.5, age_days / half_life_days))
        .groupBy("movie_id")
        .agg(F.count("*").alias("n_votes"), F.sum("weight").alias("heat"))
    )
    movie_genres = explode_genres(movies.join(trend_scores, "movie_id"))
    top_movies = top_n(
        movie_genres, ["genre_key"], [quantize_score("heat").desc(), "movie_id"], n
    )
    return top_movies.select("genre_key", "place", "movie_id", "n_votes", "heat")


def search_all_listed_genres(
    spark: SparkSession,
    data_dir: str,
    required_genres: str = "Drama|Comedy",
    excluded_genres: str = "Romance",
) -> DataFrame:
    """Rank the movies that have all ``required_genres`` and none of the ``excluded_genres``.

    Unlike the standard search, which lists each genre separately, this matches genre combinations.

    Returns (row_no, movie_id, title, year, rating).
    """
    movies = filter_by_genres(
        read_catalog_movies(spark, data_dir), required_genres, excluded_genres
    )
    return with_row_number(
        movies.select("movie_id", "title", "year", "rating"), rank_order()
    )


def best_movies_overall(
    spark: SparkSession, data_dir: str, n: int = 100, min_votes: int = 10
) -> DataFrame:
    """List the top ``n`` distinct movies across all genres with at least ``min_votes`` votes.

    Returns (place, movie_id, title, year, rating, n_votes, genre_keys).
    """
    movies = read_listable_movies(spark, data_dir)
    return get_top_movies(movies, read_ratings(spark, data_dir), n, min_votes)


def top_per_genre_decade(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """List the top ``n`` movies per genre and decade, equivalent to one search per decade.

    Returns (genre_key, decade, place, movie_id, title, year, rating).
    """
    return get_top_per_decade(read_catalog(spark, data_dir), n)


def genre_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every movie's rank within each of its genres, for the movie detail page.

    Ranking is by rating alone, so ``n_tied`` movies may share a ``place``. ``share_at_or_below`` is
    the fraction of the genre's movies with an equal or lower rating.

    Returns (genre_key, movie_id, rating, place, n_tied, share_at_or_below, genre_mean).
    """
    return compute_genre_standings(read_catalog_movies(spark, data_dir))


def weighted_top_n_per_genre(
    spark: SparkSession, data_dir: str, n: int = 10, prior_votes: int = 10
) -> DataFrame:
    """Rank each genre's movies by Bayesian average, so that a single perfect vote cannot dominate.

    Every movie is scored as if it had ``prior_votes`` additional votes at the global mean rating.

    Returns (genre_key, place, movie_id, title, year, n_votes, score).
    """
    scores = compute_damped_scores(read_ratings(spark, data_dir), prior_votes)
    return rank_within_genres(read_listable_movies(spark, data_dir), scores, "score", n)


def current_vote_top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Rank each genre's movies after deduplicating votes by user and movie.

    Only a user's latest vote on a movie is kept. Votes without a user or timestamp are excluded.

    Returns (genre_key, place, movie_id, title, year, n_votes, rating).
    """
    scores = compute_movie_scores(
        compute_vote_totals(current_votes(read_ratings(spark, data_dir)), "movie_id")
    )
    return rank_within_genres(
        read_listable_movies(spark, data_dir), scores, "rating", n
    )


def trending_per_genre(
    spark: SparkSession, data_dir: str, n: int = 10, half_life_days: float = 30.0
) -> DataFrame:
    """List each genre's top movies by recent vote activity, regardless of rating.

    Vote weights decay exponentially: the latest vote overall has weight 1, and the weight halves
    for every ``half_life_days`` earlier that a vote was received. A movie's ``heat`` is the sum of
    its vote weights.

    Returns (genre_key, place, movie_id, n_votes, heat).
    """
    movies = read_listable_movies(spark, data_dir)
    return get_trending_movies(movies, read_ratings(spark, data_dir), n, half_life_days)

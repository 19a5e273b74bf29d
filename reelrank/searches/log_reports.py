"""Search log reports: hit counts, movie exposure, empty-result causes and genre demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.text import fold, split_genres
from reelrank.operators.skew import lookup_join
from reelrank.plans.catalog import explode_genres, read_catalog, read_catalog_movies
from reelrank.searches.matching import (
    SEARCH_PARAM_COLUMNS,
    BLOCK_FILTER_KEYS,
    PATTERN_GENRE_YEAR_KEYS,
    count_block_matches,
    is_truncated,
    has_invalid_pattern,
    get_top_matches,
    normalize_searches,
    match_patterns,
    group_catalog_by_movie,
)
from reelrank.sources.inputs import read_input
from reelrank.workspace import checkpointed, stored


def deduplicate_requests(search_log: DataFrame) -> DataFrame:
    """Deduplicate and normalize the logged requests."""
    return checkpointed(normalize_searches(search_log.drop("requested_at").distinct()))


def count_hits(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each normalized request's result size, using only counts of its ``matches``."""
    blocks = count_block_matches(
        requests.select(*SEARCH_PARAM_COLUMNS).distinct(), matches
    )
    search_counts = blocks.groupBy(*SEARCH_PARAM_COLUMNS).agg(
        F.sum("n_matches").alias("n_matches"),
        F.sum(F.least("n_matches", "top_n")).alias("n_rows"),
    )
    request_counts = lookup_join(
        requests, search_counts, SEARCH_PARAM_COLUMNS, "left"
    ).fillna(0, ["n_matches", "n_rows"])
    status = (
        F.when(has_invalid_pattern(), "invalid")
        .when(F.col("n_rows") == 0, "empty")
        .otherwise("ok")
    )
    return request_counts.select(
        "request_id", status.alias("status"), "n_matches", "n_rows"
    )


def compute_movie_exposure(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Count how often each movie appears, and ranks first, in the results of normalized requests.

    Identical blocks are evaluated once and weighted by their request count.
    """
    matches = stored(matches)
    searches = (
        requests.filter(F.col("top_n") > 0).groupBy(*SEARCH_PARAM_COLUMNS).count()
    )
    blocks = checkpointed(
        count_block_matches(searches, matches).drop("genres", "block_no")
    )
    return (
        _exposure_from_full_blocks(blocks, matches)
        .unionByName(_exposure_by_rank(blocks, matches))
        .groupBy("movie_id")
        .agg(F.sum("n_shown").alias("n_shown"), F.sum("n_first").alias("n_first"))
    )


def _exposure_from_full_blocks(blocks: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute exposure from untruncated blocks without materializing their large result sets.

    Request counts are summed per pattern, genre and year, then joined to the matches.
    """
    block_years = blocks.filter(~is_truncated()).withColumn("year", F.explode("years"))
    weights = block_years.groupBy(*PATTERN_GENRE_YEAR_KEYS).agg(
        F.sum("count").alias("n_shown")
    )
    weighted_matches = lookup_join(matches, weights, PATTERN_GENRE_YEAR_KEYS)
    return weighted_matches.select("movie_id", "n_shown", F.lit(0).alias("n_first"))


def _exposure_by_rank(blocks: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute exposure from the top N rows of truncated blocks and the first row of the others."""
    rank, n_requests = F.col("place"), F.col("count")
    limited_blocks = blocks.withColumns(
        {
            "top_n": F.when(is_truncated(), F.col("top_n")).otherwise(1),
            "n_shown": F.when(is_truncated(), n_requests).otherwise(0),
        }
    )
    weights = limited_blocks.groupBy(*BLOCK_FILTER_KEYS, "top_n").agg(
        F.sum("n_shown").alias("n_shown"), F.sum(n_requests).alias("count")
    )
    weighted_matches = lookup_join(
        get_top_matches(limited_blocks, matches), weights, BLOCK_FILTER_KEYS
    )
    n_first = F.when(rank == 1, n_requests).otherwise(0).alias("n_first")
    return weighted_matches.filter(rank <= F.col("top_n")).select(
        "movie_id", "n_shown", n_first
    )


def diagnose_empty_requests(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the normalized requests with no results in ``movies``, each with its ``cause``.

    Each distinct search is evaluated with cumulative filters: genres, then the pattern, then the
    year range. The first step with no matches determines the cause.
    """
    step = F.col("step")
    last_passed_step = F.col("passed")
    searches = (
        requests.filter(~has_invalid_pattern()).select(*SEARCH_PARAM_COLUMNS).distinct()
    )
    searches = searches.withColumn("asked", F.struct(*SEARCH_PARAM_COLUMNS))
    search_steps = searches.withColumn("step", F.explode(F.lit([1, 2, 3])))
    relaxed_params = {
        "title_regex": F.when(step >= 2, F.col("pattern")),
        "year_from": F.when(step == 3, F.col("year_from")),
        "year_to": F.when(step == 3, F.col("year_to")),
    }
    relaxed_searches = checkpointed(
        normalize_searches(search_steps.withColumns(relaxed_params))
    )
    blocks = count_block_matches(
        relaxed_searches, match_patterns(movies, relaxed_searches)
    )
    step_results = (
        blocks.groupBy("asked")
        .agg(F.max(step).alias("passed"))
        .select("asked.*", last_passed_step)
    )
    cause = (
        F.when(has_invalid_pattern(), "invalid_pattern")
        .when(F.col("top_n") == 0, "no_hits_wanted")
        .when(last_passed_step.isNull(), "unknown_genres")
        .when(last_passed_step == 1, "no_such_title")
        .when(last_passed_step == 2, "not_in_years")
    )
    diagnosed_requests = lookup_join(
        requests, step_results, SEARCH_PARAM_COLUMNS, "left"
    )
    return diagnosed_requests.select("request_id", cause.alias("cause")).dropna(
        subset="cause"
    )


def count_requests_and_movies_by_genre(
    search_log: DataFrame, movies: DataFrame
) -> DataFrame:
    """Count logged requests and catalog ``movies`` for each genre that appears in either."""
    requests = search_log.select("request_id", "requested_at", "genres").distinct()
    genre_keys = F.array_distinct(F.transform(split_genres("genres"), fold))
    demand = (
        explode_genres(
            requests.withColumn("genre_keys", F.array_remove(genre_keys, ""))
        )
        .groupBy("genre_key")
        .agg(
            F.count("*").alias("n_requests"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
    supply = (
        explode_genres(movies).groupBy("genre_key").agg(F.count("*").alias("n_movies"))
    )
    genre_counts = demand.join(supply, "genre_key", "full").fillna(
        0, ["n_requests", "n_movies"]
    )
    return genre_counts.select(
        "genre_key", "n_requests", "n_movies", "last_requested_at"
    )


def _read_requests_and_matches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    requests = deduplicate_requests(read_input(spark, data_dir, "search_log"))
    return requests, match_patterns(
        group_catalog_by_movie(read_catalog(spark, data_dir)), requests
    )


def search_log_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the search log and report the result size and status of each request.

    ``n_rows`` is the number of rows returned, and ``n_matches`` the number before the limit.
    ``status`` is ``invalid`` for a pattern that does not compile, otherwise ``empty`` or ``ok``.

    Returns (request_id, status, n_matches, n_rows).
    """
    return count_hits(*_read_requests_and_matches(spark, data_dir))


def search_log_movie_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the search log and count how often each movie is shown to users.

    ``n_shown`` counts a movie's rows across all results, and ``n_first`` the genre blocks in which
    it ranks first. Duplicate log entries for a request count once.

    Returns (movie_id, n_shown, n_first) for movies shown at least once.
    """
    return compute_movie_exposure(*_read_requests_and_matches(spark, data_dir))


def explain_empty_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cause of each logged search with no results, so users can be told what to try.

    ``cause`` is the first that applies of ``invalid_pattern``, ``no_hits_wanted`` (N is below 1),
    ``unknown_genres``, ``no_such_title`` (in those genres) and ``not_in_years``.

    Returns (request_id, cause).
    """
    requests = deduplicate_requests(read_input(spark, data_dir, "search_log"))
    return diagnose_empty_requests(
        requests, group_catalog_by_movie(read_catalog(spark, data_dir))
    )


def genre_demand_and_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the genres that users request with those available in the catalog.

    A genre with no movies, or with no requests, is listed with a count of 0.

    Returns (genre_key, n_requests, n_movies, last_requested_at).
    """
    search_log = read_input(spark, data_dir, "search_log")
    return count_requests_and_movies_by_genre(
        search_log, read_catalog_movies(spark, data_dir)
    )

"""Inspection jobs for the search steps: filtering, genre list parsing, ranking and top-N limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.ordered import with_row_number, top_n
from reelrank.plans.catalog import catalog_order, read_catalog, row_order
from reelrank.plans.search import (
    Search,
    get_distinct_genres,
    get_first_matches,
    explode_genre_blocks,
    filter_catalog,
    search,
    get_search_hits,
    join_genre_blocks,
)
from reelrank.sources.inputs import read_input

ALL_FILTERS_SEARCH = Search(
    n=10, pattern="war", year_from=1990, year_to=2015, genres="Drama|Comedy"
)
SINGLE_GENRE_SEARCH = Search(n=10, pattern="war", year_from=1990, genres="Drama")


def released_since(spark: SparkSession, data_dir: str, year: int = 1990) -> DataFrame:
    """Return the catalog rows for movies released in or after ``year``."""
    return filter_catalog(read_catalog(spark, data_dir), Search(year_from=year))


def released_until(spark: SparkSession, data_dir: str, year: int = 1995) -> DataFrame:
    """Return the catalog rows for movies released in or before ``year``."""
    return filter_catalog(read_catalog(spark, data_dir), Search(year_to=year))


def titles_matching(
    spark: SparkSession, data_dir: str, pattern: str = "war"
) -> DataFrame:
    """Return the catalog rows whose title contains a case-sensitive match for ``pattern``."""
    return filter_catalog(read_catalog(spark, data_dir), Search(pattern=pattern))


def rows_of_genre(
    spark: SparkSession, data_dir: str, genre: str = "drama"
) -> DataFrame:
    """Return the catalog rows for ``genre``, matching on the normalized genre key."""
    return filter_catalog(read_catalog(spark, data_dir), Search(genres=genre))


def filtered_rows(
    spark: SparkSession, data_dir: str, query: Search = ALL_FILTERS_SEARCH
) -> DataFrame:
    """Return the catalog rows that pass all search filters, before the top-N limit is applied."""
    return filter_catalog(read_catalog(spark, data_dir), query)


def parsed_genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered genre blocks for each logged request that has a genre list."""
    requests = (
        read_input(spark, data_dir, "search_log")
        .select("request_id", "genres")
        .distinct()
    )
    return explode_genre_blocks(requests.filter(F.col("genres") != ""))


def rows_per_block(
    spark: SparkSession, data_dir: str, genres: str = "War|drama|War"
) -> DataFrame:
    """Return the catalog rows joined to each matching entry of a genre list."""
    return join_genre_blocks(rows_of_genre(spark, data_dir, genres), genres)


def catalog_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct genres in the catalog."""
    return get_distinct_genres(read_catalog(spark, data_dir))


def ordered_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's genres, numbered in the order used by a search with no genre list."""
    return with_row_number(catalog_genres(spark, data_dir), ["genre_key"]).drop(
        "genre_key"
    )


def sorted_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full catalog with row numbers ordered by genre, then by rank."""
    return with_row_number(read_catalog(spark, data_dir), catalog_order())


def places_in_genre(
    spark: SparkSession, data_dir: str, n: int | None = None
) -> DataFrame:
    """Return each catalog row with its rank within its genre."""
    return top_n(read_catalog(spark, data_dir), ["genre_key"], row_order(), n)


def genre_leaders(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the top ``n`` rows per genre, with the stored rather than the display rating."""
    return places_in_genre(spark, data_dir, n)


def ordered_blocks(
    spark: SparkSession, data_dir: str, genres: str = "drama|War|Action"
) -> DataFrame:
    """Return three hits per requested genre, with blocks sorted by name in code point order."""
    hits = get_search_hits(read_catalog(spark, data_dir), Search(n=3, genres=genres))
    return hits.select("row_no", "block_no", "requested", "movie_id")


def repeated_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three hits per requested genre, where a genre listed twice produces two blocks."""
    return ordered_blocks(spark, data_dir, "Drama|Comedy|Drama")


def full_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a search with no arguments, returning the full catalog in its user-facing columns."""
    return search(read_catalog(spark, data_dir))


def films_of_one_genre(
    spark: SparkSession, data_dir: str, query: Search = SINGLE_GENRE_SEARCH
) -> DataFrame:
    """Run the single-genre search, which also returns each hit's movie id."""
    return get_first_matches(read_catalog(spark, data_dir), query)


def filtered_search(
    spark: SparkSession, data_dir: str, query: Search = ALL_FILTERS_SEARCH
) -> DataFrame:
    """Run a search that sets every argument."""
    return search(read_catalog(spark, data_dir), query)

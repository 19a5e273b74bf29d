"""Catalog search for the top-rated movies in each genre."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.errors import InvalidPatternError
from reelrank.functions.ratings import shown_rating
from reelrank.functions.text import fold, split_genres, is_valid_pattern
from reelrank.operators.ordered import with_row_number, top_n
from reelrank.plans.catalog import (
    catalog_order,
    cluster_catalog,
    rank_order,
    read_catalog,
    row_order,
)
from reelrank.sources.export import CsvExport
from reelrank.sources.routines import MAX_HEAP_SIZE
from reelrank.sources.warehouse import Warehouse

RESULT_COLUMNS = ("row_no", "genre", "title", "year", "rating")
FILM_COLUMNS = ("row_no", "movie_id", "title", "genre", "year", "rating")


@dataclass(frozen=True)
class Search:
    """Search criteria. Unset fields apply no filter.

    Attributes:
        n: Maximum hits per genre, applied after filtering. Values below 1 return no rows.
        pattern: A Java regular expression, matched case-sensitively anywhere in the title.
        year_from: The earliest release year, inclusive.
        year_to: The latest release year, inclusive.
        genres: Pipe-delimited genre names. Matching ignores case, accents and trailing spaces.
    """

    n: int | None = None
    pattern: str | None = None
    year_from: int | None = None
    year_to: int | None = None
    genres: str | None = None


def validate_pattern(spark: SparkSession, pattern: str | None) -> None:
    """Fail fast with ``InvalidPatternError`` on an invalid regex, before any title is matched."""
    if pattern is None:
        return
    if not _single_row_df(spark, is_valid_pattern(F.lit(pattern))).first()[0]:
        raise InvalidPatternError(f"not a valid title pattern: {pattern!r}")


def filter_catalog(catalog: DataFrame, query: Search) -> DataFrame:
    """Apply the search filters. Year and genre predicates are pushed down to the table scan."""
    validate_pattern(catalog.sparkSession, query.pattern)
    if query.genres:
        genre_keys = [
            fold(F.lit(name)) for name in sorted(set(query.genres.split("|")))
        ]
        catalog = catalog.filter(F.col("genre_key").isin(genre_keys))
    if query.year_from is not None:
        catalog = catalog.filter(F.col("year") >= query.year_from)
    if query.year_to is not None:
        catalog = catalog.filter(F.col("year") <= query.year_to)
    if query.pattern is not None:
        catalog = catalog.filter(F.col("title").rlike(query.pattern))
    return catalog


def explode_genre_blocks(requests: DataFrame) -> DataFrame:
    """Explode ``genres`` into one row per listed name, numbered in code point order."""
    other_cols = requests.drop("genres").columns
    exploded_genres = F.posexplode(F.sort_array(split_genres("genres"))).alias(
        "position", "requested"
    )
    return requests.select(*other_cols, exploded_genres).select(
        *other_cols,
        (F.col("position") + 1).alias("block_no"),
        "requested",
        fold("requested").alias("genre_key"),
    )


def join_genre_blocks(catalog: DataFrame, genres: str) -> DataFrame:
    """Join catalog rows to each matching entry of a genre list on ``genre_key``."""
    request = _single_row_df(catalog.sparkSession, F.lit(genres).alias("genres"))
    return catalog.join(F.broadcast(explode_genre_blocks(request)), "genre_key")


def get_search_hits(catalog: DataFrame, query: Search = Search()) -> DataFrame:
    """Return ``search`` hits with all catalog columns, plus block columns if genres are given."""
    hits = filter_catalog(catalog, query)
    if query.n is not None:
        hits = top_n(hits, ["genre_key"], row_order(), query.n).drop("place")
    sort_cols = catalog_order()
    if query.genres:
        # Join blocks after the top-N limit, so a genre listed twice returns its N rows twice.
        hits = join_genre_blocks(hits, query.genres)
        sort_cols = ["block_no", *row_order()]
    return _with_display_rating(with_row_number(hits, sort_cols))


def search(catalog: DataFrame, query: Search = Search()) -> DataFrame:
    """The best matches of each genre, in order, as (row_no, genre, title, year, rating).

    Movies are ranked by their stored rating; it is rounded to one decimal only for showing.
    """
    return get_search_hits(catalog, query).select(*RESULT_COLUMNS)


def get_first_matches(catalog: DataFrame, query: Search = Search()) -> DataFrame:
    """Return the first N matches in catalog order, with the limit applied across all genres."""
    hits = filter_catalog(catalog, query)
    if query.n is not None and query.n <= MAX_HEAP_SIZE:
        hits = hits.orderBy(*catalog_order()).limit(max(query.n, 0))
    hits = with_row_number(hits, catalog_order())
    if query.n is not None:
        hits = hits.filter(F.col("row_no") <= query.n)
    return _with_display_rating(hits).select(*FILM_COLUMNS)


def get_distinct_genres(catalog: DataFrame) -> DataFrame:
    """Return each distinct ``genre_key`` with the spelling that sorts first."""
    return catalog.groupBy("genre_key").agg(F.min("genre").alias("genre"))


def _single_row_df(spark: SparkSession, value: Column) -> DataFrame:
    """Wrap a constant in a one-row DataFrame that Spark evaluates at plan time, without a job."""
    return spark.sql("VALUES (0)").select(value)


def _with_display_rating(hits: DataFrame) -> DataFrame:
    return hits.withColumn("rating", shown_rating(F.col("rating")))


def search_top_n_per_genre(
    spark: SparkSession, data_dir: str, query: Search = Search(n=3)
) -> DataFrame:
    """List the top-rated movies per genre, computed directly from the raw tables.

    Movies are ranked by stored mean rating, then newest first, then by title. A movie appears
    under each of its genres. The query may also filter by title pattern, years and genres.

    Returns (row_no, genre, title, year, rating), with the rating rounded to one decimal.
    """
    return search(read_catalog(spark, data_dir), query)


def search_with_filters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    query: Search = Search(
        n=10, pattern="war", year_from=1990, genres="Drama|Children"
    ),
) -> DataFrame:
    """Search the persisted serving table, using the genre and year filters to prune the scan.

    Filters apply before the limit. An invalid pattern fails the job before any data is processed.

    Writes ``serving/catalog`` if it does not yet exist in ``output_dir``.
    Returns (row_no, genre, title, year, rating).
    """
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.catalog.exists():
        validate_pattern(spark, query.pattern)
        warehouse.catalog.replace(cluster_catalog(read_catalog(spark, data_dir)))
    return search(warehouse.catalog.read(), query)


def search_repeated_genres(
    spark: SparkSession,
    data_dir: str,
    n: int = 2,
    genres: str = "drama|War|Drama|War| Comedy|Melodrame|Cooking|",
) -> DataFrame:
    """Search with a raw user-supplied genre list, tagging each hit with the entry it matched.

    Entries are sorted by code point and each produces a block of hits. A duplicate entry repeats
    its block; an unmatched entry produces no rows but still consumes a block number.

    Returns (row_no, block_no, requested, genre, title, year, rating).
    """
    if not genres:
        raise ValueError("a genre list is needed")
    hits = get_search_hits(read_catalog(spark, data_dir), Search(n=n, genres=genres))
    return hits.select(
        "row_no", "block_no", "requested", "genre", "title", "year", "rating"
    )


def first_n_overall(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the first ``n`` rows of the sorted catalog as a preview of the full ranking.

    These are the top movies of the genres that sort first, not the top movies overall.

    Returns (row_no, movie_id, title, genre, year, rating).
    """
    return get_first_matches(read_catalog(spark, data_dir), Search(n=n))


def export_ranking_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full ranking as CSV for consumers outside Spark.

    Concatenated in filename order, the files contain one header, then ``genre,"title",year,rating``
    for every catalog row, sorted by genre and rank. A new export replaces the previous one, which
    is retained in ``exports/ranking.earlier``.

    Writes ``exports/ranking``.
    Returns (row_no, line), as read back from the files.
    """
    catalog = read_catalog(spark, data_dir).withColumn("stored", F.col("rating"))
    export = CsvExport(spark, Warehouse(spark, output_dir).path("exports/ranking"))
    export.write(
        _with_display_rating(catalog), ["genre_key", *rank_order("stored"), "genre"]
    )
    return export.read()

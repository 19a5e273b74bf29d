"""Build the catalog (serving table), with one row per rated movie and genre entry.

A staged movie is included if it has a mean rating, its title ends in a year and its genre list is
not the no-genres placeholder. Each non-blank genre entry, including duplicates, produces a row,
unless the title or genre exceeds the serving table's column width.

Searches read these *catalog rows*. Jobs that count a movie once per genre read the same data as
*catalog movies*: one row per movie, with an array of its distinct ``genre_keys``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.text import (
    NO_GENRES,
    fold,
    split_genres,
    is_blank,
    extract_release_year,
    strip_year_suffix,
)
from reelrank.operators.ordered import with_row_number
from reelrank.operators.skew import lookup_join, repartition_with_salt
from reelrank.plans.staging import read_staged_means, read_staged_movies
from reelrank.session import rows_per_task
from reelrank.sources.schemas import (
    SERVING_SCHEMA,
    SERVING_GENRE_WIDTH,
    SERVING_TITLE_WIDTH,
)
from reelrank.sources.tables import FolderTable
from reelrank.sources.warehouse import Warehouse


def rank_order(score_col: str = "rating") -> list[Column]:
    """Return the ranking order: stored score and year descending, then title and id ascending."""
    return [F.desc(score_col), F.desc("year"), fold("title"), F.col("movie_id")]


def rank_key(score_col: str = "rating") -> Column:
    """Return ``rank_order`` as a struct for comparison and aggregation. The minimum ranks first."""
    return F.struct(
        (-F.col(score_col)).alias("by_score"),
        (-F.col("year")).alias("by_year"),
        fold("title").alias("by_title"),
        F.col("movie_id").alias("by_id"),
    )


def row_order() -> list[Column]:
    """Return ``rank_order`` with a tiebreaker for movies that have multiple rows in one genre."""
    return [*rank_order(), F.col("genre")]


def catalog_order() -> list[Column]:
    """Return the sort order of the full catalog: by genre key, then by rank."""
    return [F.col("genre_key"), *row_order()]


def split_year(movies: DataFrame) -> DataFrame:
    """Extract the title's year suffix into a ``year`` column, dropping movies without one."""
    with_year = movies.withColumns(
        {"year": extract_release_year("title"), "title": strip_year_suffix("title")}
    )
    return with_year.filter(F.col("year").isNotNull())


def lists_genres() -> Column:
    """Return a predicate that is false when the entire genre list is the no-genres placeholder."""
    return fold("genres") != NO_GENRES


def genre_entries() -> Column:
    """Return the non-blank genre entries without normalizing or deduplicating them."""
    return F.filter(split_genres("genres"), lambda token: ~is_blank(token))


def fits_serving_schema(
    title: Column | str = "title", genre: Column | str = "genre"
) -> Column:
    """Check that the title and genre fit the serving table's column widths."""
    return (F.length(title) <= SERVING_TITLE_WIDTH) & (
        F.length(genre) <= SERVING_GENRE_WIDTH
    )


def genre_rows(movies: DataFrame) -> DataFrame:
    """Explode staged movies by genre without checking widths. Extra columns are passed through."""
    valid_movies = split_year(movies).filter(lists_genres())
    rows = valid_movies.withColumn("genre", F.explode(split_genres("genres"))).filter(
        ~is_blank("genre")
    )
    return rows.withColumn("genre_key", fold("genre")).drop("genres")


def catalog_rows(
    movies: DataFrame, scores: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build catalog rows for the staged ``movies`` that have a match in ``scores``.

    ``scores`` is usually the staged means, but all its columns are passed through, so a catalog can
    be built on any per-movie metric. The ``movies`` columns listed in ``keep`` are also retained.
    Genres are exploded after the join.
    """
    rows = genre_rows(movies.join(scores, "movie_id")).filter(fits_serving_schema())
    metric_cols = scores.drop("movie_id").columns
    return rows.select(
        "movie_id", "title", "year", "genre", "genre_key", *metric_cols, *keep
    )


def get_oversized_rows(movies: DataFrame, means: DataFrame) -> DataFrame:
    """Return the rows that ``catalog_rows`` drops for exceeding a column width."""
    oversized_candidates = movies.filter(~fits_serving_schema(genre="genres"))
    return genre_rows(oversized_candidates.join(means, "movie_id")).filter(
        ~fits_serving_schema()
    )


def cluster_catalog(catalog: DataFrame) -> DataFrame:
    """Sort by genre and year so that searches can skip most data using Parquet statistics.

    Genres are free text and heavily skewed, so range partitioning works better than one directory
    per genre.
    """
    return catalog.orderBy("genre_key", "year", "movie_id")


def get_listable_movies(movies: DataFrame) -> DataFrame:
    """Return the staged movies that are eligible for the catalog once they have a vote.

    Returns (movie_id, title, year, genre_keys). Joining the result to the mean ratings gives the
    catalog movies without exploding and regrouping the genres.
    """

    def is_valid_genre(genre: Column) -> Column:
        return ~is_blank(genre) & fits_serving_schema(genre=genre)

    tokens = split_genres("genres")
    genre_keys = F.transform(F.filter(tokens, is_valid_genre), fold)
    listable = split_year(movies).filter(
        lists_genres() & F.exists(tokens, is_valid_genre)
    )
    return listable.withColumn(
        "genre_keys", F.sort_array(F.array_distinct(genre_keys))
    ).drop("genres")


def catalog_movies(catalog: DataFrame) -> DataFrame:
    """Aggregate catalog rows, such as a stored serving table, into one row per movie."""
    genre_keys = F.sort_array(F.collect_set("genre_key")).alias("genre_keys")
    return catalog.groupBy("movie_id", "title", "year", "rating").agg(genre_keys)


def explode_genres(movies: DataFrame) -> DataFrame:
    """Explode ``genre_keys`` into one row per ``genre_key``."""
    return movies.withColumn("genre_key", F.explode("genre_keys")).drop("genre_keys")


def with_genres(votes: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``genre_keys`` to each vote, dropping votes with no match in the listable ``movies``."""
    return lookup_join(votes, movies.select("movie_id", "genre_keys"), ["movie_id"])


def with_genres_by_user(votes: DataFrame, movies: DataFrame) -> DataFrame:
    """Apply ``with_genres`` to materialized votes and repartition them by user.

    Intended for aggregations by user and genre, which have nearly as many groups as votes. Map-side
    aggregation would save little and would hold all the groups of a file split in memory. The
    repartition is skipped if the votes fit in a single task.
    """
    joined = with_genres(votes, movies)
    if votes.count() <= rows_per_task(votes.sparkSession):
        return joined
    return repartition_with_salt(joined, ["user_id"], sized_like=votes)


def write_serving(
    warehouse: Warehouse, append: bool = False, strict: bool = False
) -> None:
    """Build the warehouse's serving table from its two staging tables.

    Oversized rows are quarantined or, if ``strict``, fail the job before anything is written.
    ``append`` is not idempotent: it ignores existing rows, so a rerun writes duplicates.
    """
    if not (warehouse.movies.exists() and warehouse.means.exists()):
        raise FileNotFoundError(
            f"movies and ratings must first be staged in {warehouse.folder}"
        )
    movies = warehouse.movies.read()
    means = warehouse.means.read()
    warehouse.set_aside("too_wide", get_oversized_rows(movies, means), strict)
    write = warehouse.catalog.append if append else warehouse.catalog.replace
    write(cluster_catalog(catalog_rows(movies, means)))


def populate_warehouse(
    warehouse: Warehouse, movies: DataFrame, means: DataFrame, append: bool = False
) -> None:
    """Overwrite both staging tables and build the serving table from them."""
    warehouse.movies.replace(movies)
    warehouse.means.replace(means)
    write_serving(warehouse, append)


def with_ids(catalog: DataFrame, offset: int = 0) -> DataFrame:
    """Assign consecutive ids in catalog order, starting at ``offset + 1``."""
    return with_row_number(catalog, catalog_order(), "id").withColumn(
        "id", F.col("id") + offset
    )


def append_with_ids(catalog: DataFrame, serving_table: FolderTable) -> None:
    """Append catalog rows with ids that continue from the table's maximum id."""
    max_id = serving_table.read().agg(F.max("id")).first()[0]
    serving_table.append(with_ids(catalog, max_id or 0))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog rows for ``data_dir`` as a single lazy plan, without writing anything."""
    return catalog_rows(
        read_staged_movies(spark, data_dir), read_staged_means(spark, data_dir)
    )


def read_listable_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged movies from ``data_dir`` and apply ``get_listable_movies``."""
    return get_listable_movies(read_staged_movies(spark, data_dir))


def read_catalog_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog movies from ``data_dir`` as (movie_id, title, year, genre_keys, rating)."""
    means = read_staged_means(spark, data_dir)
    return read_listable_movies(spark, data_dir).join(means, "movie_id")


def build_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    append: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Stage the movies and ratings and build the serving table used by searches.

    Joins movies to their mean rating, extracts the year from the title and explodes the genres.
    Movies without a vote, a year or a genre are dropped. With ``append``, rows are appended to the
    existing table. If ``strict``, a row that exceeds a column width fails the job before anything
    is written.

    Writes both staging tables, ``serving/catalog`` and ``quarantine/too_wide``.
    Returns (movie_id, title, year, genre, genre_key, rating).
    """
    warehouse = Warehouse(spark, output_dir)
    movies = read_staged_movies(spark, data_dir)
    means = read_staged_means(spark, data_dir)
    if strict:
        warehouse.set_aside("too_wide", get_oversized_rows(movies, means), strict)
    populate_warehouse(warehouse, movies, means, append)
    return warehouse.catalog.read()


def catalog_surrogate_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalog with consecutive surrogate ids, so sorting by ``id`` gives the ranking.

    A rerun appends rows with ids that continue from the current maximum.

    Writes ``serving/numbered_catalog``.
    Returns (id, movie_id, title, year, genre, rating).
    """
    warehouse = Warehouse(spark, output_dir)
    serving_table = warehouse.table(
        "serving/numbered_catalog", f"id BIGINT, {SERVING_SCHEMA}"
    )
    append_with_ids(read_catalog(spark, data_dir), serving_table)
    return serving_table.read().drop("genre_key")

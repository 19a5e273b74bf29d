"""Search and genre listing exposed as Spark SQL table functions."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.plans.catalog import populate_warehouse, read_catalog
from reelrank.plans.staging import read_staged_means, read_staged_movies
from reelrank.sources.routines import define_routines
from reelrank.sources.tables import FolderTable
from reelrank.sources.warehouse import Warehouse
from reelrank.workspace import iter_row_batches, new_scratch_path

_HITS_SCHEMA = (
    "genre_key STRING, place BIGINT, movie_id BIGINT, title STRING, genre STRING, year SMALLINT, "
    "rating DOUBLE"
)
_CALLS_PER_STATEMENT = 64


def register_routines(catalog: DataFrame) -> None:
    """Register session-scoped ``rated_films`` and ``all_genres`` functions over ``catalog``.

    ``Warehouse.register`` creates the persistent versions for a warehouse.
    """
    catalog.createOrReplaceTempView("reelrank_catalog")
    define_routines(catalog.sparkSession, "reelrank_catalog")


def rated_films_of_genre(
    spark: SparkSession,
    data_dir: str,
    n: int | None = 10,
    pattern: str | None = "war",
    year_from: int | None = 1990,
    year_to: int | None = 1995,
    genre: str | None = "Drama",
) -> DataFrame:
    """Search one genre using the ``rated_films`` SQL table function.

    A null argument disables its filter. An inverted year range or unknown genre returns no rows.

    Returns (row_no, movie_id, title, genre, year, rating), highest rated first.
    """
    register_routines(read_catalog(spark, data_dir))
    return spark.sql(
        "SELECT * FROM rated_films(:n, :pattern, :first, :last, :genre) ORDER BY row_no",
        args={
            "n": n,
            "pattern": pattern,
            "first": year_from,
            "last": year_to,
            "genre": genre,
        },
    )


def list_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the searchable genres using the ``all_genres`` SQL table function.

    Spellings that differ only in case, accents or trailing spaces are deduplicated to the one that
    sorts first. Genres that appear only on dropped movies are excluded.

    Returns (row_no, genre_key, genre), in the same order as a search with no genre filter.
    """
    register_routines(read_catalog(spark, data_dir))
    return spark.sql("SELECT * FROM all_genres() ORDER BY row_no")


def sql_search_after_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int | None = 3,
    pattern: str | None = "war",
) -> DataFrame:
    """Rebuild a warehouse, then search each genre through SQL from a new session.

    The rebuild persists ``all_genres`` and ``rated_films`` in the serving database. With no setup
    other than ``USE``, the new session calls ``all_genres``, then ``rated_films`` once per genre.

    Writes both staging tables, ``serving/catalog`` and ``quarantine/too_wide``.
    Returns (genre_key, place, movie_id, title, genre, year, rating).
    """
    warehouse = Warehouse(spark, output_dir)
    movies = read_staged_movies(spark, data_dir)
    means = read_staged_means(spark, data_dir)
    populate_warehouse(warehouse, movies, means)
    warehouse.register()

    client_session = spark.newSession()
    client_session.sql(f"USE {warehouse.name}_serving")
    query_template = """SELECT :key{0} AS genre_key, row_no AS place, *
              FROM rated_films(:n, :pattern, NULL, NULL, :name{0})"""
    hits = FolderTable(spark, new_scratch_path(spark, "hits"), _HITS_SCHEMA)
    for batch in iter_row_batches(
        client_session.sql("SELECT * FROM all_genres()"), _CALLS_PER_STATEMENT
    ):
        params = {"n": n, "pattern": pattern}
        for row_no, key, name in batch:
            params |= {f"key{row_no}": key, f"name{row_no}": name}
        union_query = " UNION ALL ".join(
            query_template.format(genre.row_no) for genre in batch
        )
        hits.append(client_session.sql(union_query, params))
    return hits.read()

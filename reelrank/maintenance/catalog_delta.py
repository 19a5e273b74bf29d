"""Incremental refresh of the serving table that rewrites only the changed movies."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.text import fold
from reelrank.maintenance.changes import apply_movie_changes
from reelrank.plans.catalog import catalog_rows, cluster_catalog
from reelrank.plans.staging import read_staged_movies, staged_means
from reelrank.plans.votes import EARLIER_SNAPSHOT, read_ratings, received_before
from reelrank.sources.inputs import read_input
from reelrank.sources.warehouse import Warehouse
from reelrank.workspace import checkpointed


def find_changed_movies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the movies whose rows differ between two catalogs, as (movie_id, old, new).

    Each side is a struct of title, year, rating and genres, or null if the catalog lacks the movie.
    """
    joined = _group_by_movie(old, "old").join(
        _group_by_movie(new, "new"), "movie_id", "full"
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new")))


def classify_changes(changed_movies: DataFrame) -> DataFrame:
    """Classify changes as inserts, deletes or updates, per movie and exact genre spelling."""
    genres = F.array_distinct(
        F.flatten(F.array_compact(F.array("old.genres", "new.genres")))
    )
    movie_genres = changed_movies.withColumn("genre", F.explode(genres))
    before = _values_for_genre("old")
    after = _values_for_genre("new")
    action = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    latest = F.coalesce(after, before)
    return movie_genres.filter(~before.eqNullSafe(after)).select(
        "movie_id",
        "genre",
        action.alias("action"),
        latest["title"].alias("title"),
        latest["year"].alias("year"),
        before["rating"].alias("old_rating"),
        after["rating"].alias("new_rating"),
    )


def refresh_serving(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Sync the serving table with ``catalog``, and publish and return the change report."""
    changed_movies = checkpointed(
        find_changed_movies(warehouse.catalog.read(), catalog)
    )
    report = warehouse.publish(
        "reports/catalog_changes", classify_changes(changed_movies)
    )
    updates = changed_movies.select("movie_id", "new.*").withColumn(
        "genre", F.explode_outer("genres")
    )
    is_removed = F.col("genre").isNull()
    warehouse.catalog.upsert(
        updates.withColumn("genre_key", fold("genre")), removed=is_removed
    )
    return report


def _group_by_movie(catalog: DataFrame, side: str) -> DataFrame:
    """Aggregate to one struct per movie. The genre list's length limit bounds each group's size."""
    genres = F.sort_array(F.collect_list("genre")).alias("genres")
    values = [F.max(name).alias(name) for name in ("title", "year", "rating")]
    return catalog.groupBy("movie_id").agg(F.struct(*values, genres).alias(side))


def _values_for_genre(side: str) -> Column:
    values = F.struct(f"{side}.title", f"{side}.year", f"{side}.rating")
    return F.when(F.array_contains(f"{side}.genres", F.col("genre")), values)


def refresh_catalog_delta(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot: datetime = EARLIER_SNAPSHOT,
) -> DataFrame:
    """Refresh the serving table with all votes and movie changes, and report what changed.

    Only rows of changed movies are written. If ``output_dir`` has no serving table yet, it is
    initialized from the movies file and the votes received before ``snapshot``.

    Writes ``serving/catalog`` and ``reports/catalog_changes``.
    Returns (movie_id, genre, action, title, year, old_rating, new_rating), where the action is
    ``insert``, ``delete`` or ``update``.
    """
    warehouse = Warehouse(spark, output_dir)
    movies = read_staged_movies(spark, data_dir)
    ratings = read_ratings(spark, data_dir)
    if not warehouse.catalog.exists():
        snapshot_means = staged_means(ratings.filter(received_before(snapshot)))
        warehouse.catalog.replace(cluster_catalog(catalog_rows(movies, snapshot_means)))
    updated_movies = apply_movie_changes(
        movies, read_input(spark, data_dir, "movie_changes")
    )
    return refresh_serving(
        warehouse, catalog_rows(updated_movies, staged_means(ratings))
    )

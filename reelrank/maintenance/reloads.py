"""Insert-only loads into populated staging tables. Existing rows are never modified."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.maintenance.changes import CHANGE_ORDER, is_delete
from reelrank.plans.staging import read_staged_movies, staged_means, staged_movies
from reelrank.plans.votes import EARLIER_SNAPSHOT, read_ratings, received_before
from reelrank.sources.inputs import read_input
from reelrank.sources.warehouse import StagingTable, Warehouse
from reelrank.workspace import checkpointed


def apply_loads(table: StagingTable, *loads: DataFrame) -> DataFrame:
    """Apply the loads in order and return the table with the ``load_no`` that inserted each row."""
    for load_no, df in enumerate(loads, start=1):
        table.insert_missing(df.withColumn("load_no", F.lit(load_no)), "movie_id")
    return table.read_with_loads()


def get_movies_from_changes(changes: DataFrame) -> DataFrame:
    """Stage the change feed like a movies file, keeping the first non-delete record per ID."""
    return staged_movies(changes.filter(~is_delete()), CHANGE_ORDER)


def reload_movies_keep_existing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the movies file, then insert the new movies from a second load.

    The second load comes from the change feed. It never updates or deletes a staged movie, so
    reloading it is a no-op.

    Writes ``staging/movies``.
    Returns (movie_id, title, genres, load_no).
    """
    initial_load = read_staged_movies(spark, data_dir)
    incremental_load = get_movies_from_changes(
        read_input(spark, data_dir, "movie_changes")
    )
    return apply_loads(
        Warehouse(spark, output_dir).movies, initial_load, incremental_load
    )


def reload_ratings_keep_existing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot: datetime = EARLIER_SNAPSHOT,
) -> DataFrame:
    """Load mean ratings as of ``snapshot``, then current ones, to show staleness without a reset.

    The second load only inserts movies that had no mean. A stored mean is ``stale`` if it differs
    from the mean of the current votes.

    Writes ``staging/mean_ratings``.
    Returns (movie_id, rating, load_no, stale).
    """
    ratings = read_ratings(spark, data_dir)
    snapshot_means = staged_means(ratings.filter(received_before(snapshot)))
    current_means = checkpointed(staged_means(ratings))
    stored_means = apply_loads(
        Warehouse(spark, output_dir).means, snapshot_means, current_means
    )
    joined = stored_means.join(
        current_means.withColumnRenamed("rating", "offered"), "movie_id", "left"
    )
    return joined.withColumn("stale", F.col("rating") != F.col("offered")).drop(
        "offered"
    )

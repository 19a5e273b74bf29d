"""Change data capture (CDC) for movies. Changes are ordered by event time, not arrival time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.keyed import last_per_key
from reelrank.operators.ordered import lead, lag, running_sum, scan_groups
from reelrank.plans.staging import normalize_text_columns, read_staged_movies
from reelrank.sources.inputs import read_input
from reelrank.sources.tables import KeyedTable
from reelrank.sources.warehouse import Warehouse
from reelrank.workspace import checkpointed

CHANGE_ORDER = ("changed_at", "change_id")

EVENT_SCHEMA = (
    "movie_id BIGINT, changed_at TIMESTAMP, change_id BIGINT, deleted BOOLEAN, "
    "title STRING, genres STRING"
)


def is_delete() -> Column:
    """Match deletes. Every other change type is treated as a full-record upsert."""
    return F.col("change_type") == "delete"


def to_change_events(changes: DataFrame) -> DataFrame:
    """Convert changes with a non-null movie ID to events holding the movie's resulting state."""
    valid_changes = normalize_text_columns(
        changes.filter(F.col("movie_id").isNotNull())
    )
    return valid_changes.select(
        "movie_id", *CHANGE_ORDER, is_delete().alias("deleted"), "title", "genres"
    )


def add_baseline_events(movies: DataFrame, events: DataFrame) -> DataFrame:
    """Add the staged movies as events with a null timestamp, which sort before every change."""
    return events.unionByName(
        movies.withColumn("deleted", F.lit(False)), allowMissingColumns=True
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event for each movie."""
    return last_per_key(events, ["movie_id"], CHANGE_ORDER)


def drop_deleted(events: DataFrame) -> DataFrame:
    """Filter out delete events and select the staged movie columns."""
    return events.filter(~F.col("deleted")).select("movie_id", "title", "genres")


def apply_movie_changes(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the staged movies with all changes applied, without writing anything."""
    return drop_deleted(
        get_latest_events(add_baseline_events(movies, to_change_events(changes)))
    )


def last_changes(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding the latest event for each changed movie, including tombstones."""
    return warehouse.keyed_table("staging/last_changes", EVENT_SCHEMA, ["movie_id"])


def merge_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Merge changes into the staged movies in one atomic write of only the affected movies.

    The merge is idempotent and order-independent: incoming changes are compared with
    ``last_changes``, so an older change cannot overwrite a newer one or restore a deleted movie.
    If the merge is interrupted between its two upserts, rerun it to recover.
    """
    warehouse.set_aside(
        "changes_without_id", changes.filter(F.col("movie_id").isNull())
    )
    state_table = last_changes(warehouse)
    incoming_events = checkpointed(get_latest_events(to_change_events(changes)))
    existing_events = state_table.read(only=incoming_events.select("movie_id"))
    latest_events = checkpointed(
        get_latest_events(incoming_events.unionByName(existing_events))
    )
    state_table.upsert(latest_events)
    warehouse.movies.upsert(latest_events, removed=F.col("deleted"))


def build_version_history(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per movie version and its validity interval.

    Each movie's events are compared and numbered in slices, so a heavily skewed key is spread
    across tasks.
    """
    events = add_baseline_events(movies, to_change_events(changes).distinct())
    empty_state = F.array().cast("array<string>")
    state = F.when(F.col("deleted"), empty_state).otherwise(F.array("title", "genres"))
    with_previous_state = scan_groups(
        events, ["movie_id"], CHANGE_ORDER, before=lag(state)
    )
    versions = scan_groups(
        with_previous_state.filter(state != F.coalesce("before", empty_state)).drop(
            "before"
        ),
        ["movie_id"],
        CHANGE_ORDER,
        version_no=running_sum((~F.col("deleted")).cast("int")),
        next_event=lead(F.struct("changed_at")),
    )
    return versions.filter(~F.col("deleted")).select(
        "movie_id",
        F.col("version_no").cast("int"),
        "title",
        "genres",
        F.col("changed_at").alias("valid_from"),
        F.col("next_event.changed_at").alias("valid_to"),
    )


def merge_movie_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge the feed of inserts, updates and deletes into the staged movies.

    The latest change per movie wins, ordered by ``changed_at``, then ``change_id``. If
    ``output_dir`` has no staged movies yet, the movies file is staged first. The job is idempotent.

    Writes ``staging/movies``, ``staging/last_changes`` and ``quarantine/changes_without_id``.
    Returns (movie_id, title, genres, last_change_id), with a null change ID for unedited movies.
    """
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.movies.exists():
        warehouse.movies.replace(read_staged_movies(spark, data_dir))
    merge_changes(warehouse, read_input(spark, data_dir, "movie_changes"))
    change_id = F.col("change_id").alias("last_change_id")
    last_change_ids = last_changes(warehouse).read().select("movie_id", change_id)
    return warehouse.movies.read().join(last_change_ids, "movie_id", "left")


def movie_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the version history of each movie's title and genres for point-in-time queries.

    No-op changes create no version, and a delete closes the current version without opening one.
    ``valid_from`` is null for the movies file's record, and ``valid_to`` for the current version.

    Writes ``reports/movie_history``.
    Returns (movie_id, version_no, title, genres, valid_from, valid_to).
    """
    changes = read_input(spark, data_dir, "movie_changes")
    history = build_version_history(read_staged_movies(spark, data_dir), changes)
    return Warehouse(spark, output_dir).publish("reports/movie_history", history)

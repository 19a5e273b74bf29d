"""Streaming jobs on the movie change feed: a live serving table and first-week votes per listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.dates import WEEK_MICROS, period_index
from reelrank.maintenance.changes import (
    EVENT_SCHEMA,
    to_change_events,
    get_latest_events,
    drop_deleted,
)
from reelrank.operators.ordered import running_sum, scan_groups
from reelrank.operators.skew import lookup_join
from reelrank.plans.catalog import catalog_rows, cluster_catalog
from reelrank.plans.staging import read_staged_means, read_staged_movies
from reelrank.plans.votes import (
    merge_totals,
    is_vote,
    mean_of_totals,
    compute_vote_totals,
)
from reelrank.sources.inputs import SCHEMAS
from reelrank.sources.warehouse import Warehouse
from reelrank.streaming.periods import TimeRanges
from reelrank.streaming.runner import StreamJob
from reelrank.workspace import checkpointed

_LISTING_KEYS = ["change_id", "movie_id", "changed_at"]
_LISTING_TOTALS_SCHEMA = "change_id BIGINT, movie_id BIGINT, changed_at TIMESTAMP, n_votes BIGINT, rating_sum DOUBLE"


class LiveCatalog(StreamJob):
    """Keep the warehouse's serving table in sync with the movie change feed.

    On the first run the table is initialized from the staged ``movies`` and ``means``. Streaming
    state holds the latest change per movie, including deletes, so an older change that arrives
    late has no effect. Each batch writes only the rows of the movies it contains.

    The latest changes are also persisted to a table. If another job rebuilds the serving table,
    they are all replayed on the next start or batch.
    """

    name = "live_catalog"
    inputs = ("movie_changes",)
    keeps_state = True

    def __init__(self, warehouse: Warehouse, movies: DataFrame, means: DataFrame):
        super().__init__(warehouse)
        self.means = warehouse.means
        self.catalog = warehouse.catalog
        self.without_id = self.table("changes_without_id", SCHEMAS["movie_changes"])
        self.decided = self.keyed_table("deciding_changes", EVENT_SCHEMA, ["movie_id"])
        self.means.replace(means, self.name)
        self.catalog.replace(
            cluster_catalog(catalog_rows(movies, self.means.read())), self.name
        )
        self._restore_edits()

    def transform(self, changes: DataFrame) -> DataFrame:
        has_id = F.col("movie_id").isNotNull()
        return get_latest_events(changes.filter(has_id)).unionByName(
            changes.filter(~has_id)
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self.without_id.append(batch.filter(F.col("movie_id").isNull()), label)
        self._restore_edits()
        self.decided.upsert(to_change_events(batch), label)
        self._apply(to_change_events(batch), label)

    def read(self) -> DataFrame:
        return self.catalog.read()

    def _restore_edits(self) -> None:
        """Replay the stored changes once onto each full snapshot of the table after the first."""
        base_version = self.catalog.live_versions()[0]
        label = f"{self.name}-over-{base_version.number}"
        if base_version.label != self.name and not self.catalog.versions(label):
            self._apply(self.decided.read(), label)

    def _apply(self, events: DataFrame, label: str) -> None:
        changed_ids = events.select("movie_id")
        means = self.means.read(only=changed_ids)
        updates = changed_ids.join(
            catalog_rows(drop_deleted(events), means), "movie_id", "left"
        )
        self.catalog.upsert(updates, label, removed=F.col("genre").isNull())


def aggregate_first_week_votes(
    listings: DataFrame, votes: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Aggregate the votes that match each listing on ``join_keys`` within its first 168 hours.

    Time is bucketed into fixed weeks, so a listing's first week spans the end of one bucket and the
    start of the next. Both parts are running totals: the first is accumulated backwards from the
    end of its bucket, the second forwards. Votes are therefore sorted once and never joined to
    individual listings, however many listings a movie has.
    """
    direction = F.explode(F.array(F.lit(False), F.lit(True))).alias("forwards")
    is_forward = F.col("forwards")
    keys = [*join_keys, "week", "forwards"]
    markers = listings.select("*", direction).withColumn(
        "week", period_index("changed_at", WEEK_MICROS) + is_forward.cast("int")
    )
    bucketed = votes.select(
        "*", direction, period_index("rated_at", WEEK_MICROS).alias("week")
    )
    matched = lookup_join(bucketed, markers.select(*keys).distinct(), keys, "left_semi")
    events = compute_vote_totals(matched, *keys, "rated_at").unionByName(
        markers, allowMissingColumns=True
    )

    # The interval is half-open: a vote at the listing time counts, one exactly a week later does not.
    is_marker = F.col("change_id").isNotNull()
    week_offset = F.pmod(
        F.unix_micros(F.coalesce("changed_at", "rated_at")), F.lit(WEEK_MICROS)
    )
    sort_key = 2 * week_offset + (~is_marker).cast("int")
    running_totals = scan_groups(
        events.fillna(0, ["n_votes", "rating_sum"]),
        keys,
        [F.when(is_forward, sort_key).otherwise(-sort_key), "change_id"],
        votes_so_far=running_sum(F.col("n_votes")),
        sum_so_far=running_sum(F.col("rating_sum")),
    )
    partial_totals = running_totals.filter(is_marker).select(
        *_LISTING_KEYS, "votes_so_far", "sum_so_far"
    )
    return merge_totals(
        partial_totals.toDF(*_LISTING_KEYS, "n_votes", "rating_sum"), *_LISTING_KEYS
    )


class FirstWeekVotes(StreamJob):
    """Aggregate each new listing's first-week votes from the change feed and the ratings stream.

    Either side can be arbitrarily late, so a stream-stream join would keep every vote in state.
    Votes are written to a table instead. The vote and listing tables are both sorted by time, so a
    batch reads only the affected weeks, and within them only the listings of its own movies.
    """

    name = "first_week_votes"
    inputs = ("movie_changes", "ratings")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.figures = self.keyed_table(
            "first_weeks", _LISTING_TOTALS_SCHEMA, ["movie_id", "change_id"]
        )
        self.votes = self.table(
            "votes", "movie_id BIGINT, rated_at TIMESTAMP, rating DOUBLE"
        )
        self.figures.sorted_by, self.votes.sorted_by = "changed_at", "rated_at"

    def transform(self, changes: DataFrame, ratings: DataFrame) -> DataFrame:
        is_listing = (F.col("change_type") == "insert") & F.col("movie_id").isNotNull()
        votes = ratings.filter(is_vote() & F.col("rated_at").isNotNull())
        return votes.select("movie_id", "rated_at", "rating").unionByName(
            changes.filter(is_listing).select(*_LISTING_KEYS), allowMissingColumns=True
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        is_listing = F.col("change_id").isNotNull()
        new_votes = batch.filter(~is_listing).select("movie_id", "rated_at", "rating")
        self.votes.append(new_votes, label)

        existing = self._listings_near(batch)
        incoming = batch.filter(is_listing).select(*_LISTING_KEYS).distinct()
        new_listings = checkpointed(
            incoming.join(existing.select("change_id"), "change_id", "left_anti")
        )
        in_first_weeks = TimeRanges(new_listings, "changed_at").meet(
            "rated_at", "rated_at", after=WEEK_MICROS
        )
        vote_history = self.votes.read().filter(in_first_weeks)

        # Match new listings against all stored votes, and existing ones against this batch only.
        deltas = aggregate_first_week_votes(
            _union_with_new_flag(new_listings, existing.select(*_LISTING_KEYS)),
            _union_with_new_flag(vote_history, new_votes),
            ["movie_id", "is_new"],
        )
        existing_totals = existing.select(
            "change_id", F.struct("n_votes", "rating_sum").alias("held")
        )
        joined = deltas.join(existing_totals, "change_id", "left")
        changed = joined.filter(F.col("held").isNull() | (F.col("n_votes") > 0))
        updated_totals = {
            name: F.col(name) + F.zeroifnull(f"held.{name}")
            for name in ("n_votes", "rating_sum")
        }
        self.figures.upsert(changed.withColumns(updated_totals), label)

    def read(self) -> DataFrame:
        mean = mean_of_totals().alias("mean_rating")
        return self.figures.read().select("change_id", "movie_id", "n_votes", mean)

    def _listings_near(self, batch: DataFrame) -> DataFrame:
        """Read the stored listings that the batch may duplicate or add first-week votes to."""
        if not self.figures.exists():
            return self.figures.read()
        time_ranges = TimeRanges(
            batch.select(F.coalesce("rated_at", "changed_at").alias("at")), "at"
        )
        in_range = time_ranges.meet("changed_at", "changed_at", before=WEEK_MICROS)
        return checkpointed(
            self.figures.read(batch.select("movie_id").distinct(), in_range)
        )


def _union_with_new_flag(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    flagged = new_df.withColumn("is_new", F.lit(True))
    return flagged.unionByName(existing_df.withColumn("is_new", F.lit(False)))


def stream_movie_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply movie changes to the serving table as they arrive, so searches see them immediately.

    The latest change per movie by ``changed_at`` wins, regardless of arrival order. A change can
    add a movie to the catalog, update its genre rows, or remove it.

    Writes ``serving/catalog``, ``staging/mean_ratings``, and ``changes_without_id`` in
    ``streams/live_catalog``.
    Returns (movie_id, title, year, genre, genre_key, rating).
    """
    movies = read_staged_movies(spark, data_dir)
    means = read_staged_means(spark, data_dir)
    return LiveCatalog(Warehouse(spark, output_dir), movies, means).run(data_dir, every)


def stream_first_week_votes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match new listings with incoming votes to report each one's first-week vote count and mean.

    A listing is an ``insert`` in the change feed. Votes cast within 168 hours from the listing time
    count, regardless of arrival order or lateness.

    Writes ``first_weeks`` and ``votes`` in ``streams/first_week_votes``.
    Returns (change_id, movie_id, n_votes, mean_rating).
    """
    return FirstWeekVotes(Warehouse(spark, output_dir)).run(data_dir, every)

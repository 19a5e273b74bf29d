"""Streaming jobs that ingest votes and incrementally update each movie's mean rating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.dates import utc_month
from reelrank.functions.ratings import to_stored_rating
from reelrank.operators.skew import prefilter_by_keys
from reelrank.plans.votes import merge_totals, is_complete_vote, mean_of_totals
from reelrank.sources.csv_files import rating_totals
from reelrank.sources.inputs import SCHEMAS
from reelrank.sources.tables import KeyedTable
from reelrank.sources.warehouse import Warehouse
from reelrank.streaming.runner import StreamJob
from reelrank.workspace import materialize_with_metrics

_MEANS_SCHEMA = "movie_id BIGINT, n_votes BIGINT, rating_sum DOUBLE, rating FLOAT"
# An IN list up to this size is pushed down to the scan of the means, which skips nearly all rows.
_MAX_IN_LIST_MOVIES = 500
_VOTE_DEDUP_KEYS = ["user_id", "movie_id", "rated_at", "rating"]
_VOTES_SCHEMA = "user_id BIGINT, movie_id BIGINT, rated_at TIMESTAMP, rating DOUBLE"


class RatingFileMeans(StreamJob):
    """Maintain mean ratings from CSV lines, read via ``stream_lines`` or streamed from a table."""

    name = "rating_files"
    inputs = ("rating_lines",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.means = self.keyed_table("means", _MEANS_SCHEMA, ["movie_id"])
        self.bad_lines = self.table(
            "bad_lines", f"{SCHEMAS['rating_lines']}, reason STRING"
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        totals = rating_totals(batch)
        is_invalid = F.col("reason").isNotNull()
        self.bad_lines.append(totals.filter(is_invalid), label)
        _apply_mean_deltas(
            self.means, merge_totals(totals.filter(~is_invalid), "movie_id"), label
        )

    def read(self) -> DataFrame:
        return self.means.read().drop("rating_sum")


class DeduplicatedVotes(StreamJob):
    """Maintain a deduplicated table of complete votes, however late a duplicate arrives.

    Batches are deduplicated against the table itself, since streaming state would be a second copy
    of all votes. A batch is compared only with the months in which its votes were cast, and a small
    batch is broadcast to avoid shuffling those months.
    """

    name = "clean_votes"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.votes = self.table("votes", f"{_VOTES_SCHEMA}, month DATE")
        self.incomplete = self.table("incomplete_rows", SCHEMAS["ratings"])

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self.incomplete.append(batch.filter(~is_complete_vote()), label)
        month = utc_month("rated_at")
        incoming = batch.filter(is_complete_vote()).select(*_VOTE_DEDUP_KEYS)
        votes = incoming.withColumn("is_new", F.lit(True))
        if self.votes.exists():
            months = incoming.select(F.unix_date(month)).distinct().collect()
            in_months = F.col("month").isin(
                [F.date_from_unix_date(F.lit(epoch_day)) for (epoch_day,) in months]
            )
            existing = prefilter_by_keys(
                self.votes.read().filter(in_months).select(*_VOTE_DEDUP_KEYS), incoming
            )
            votes = votes.unionByName(existing.withColumn("is_new", F.lit(False)))
        new_votes = (
            votes.groupBy(*_VOTE_DEDUP_KEYS)
            .agg(F.bool_and("is_new").alias("is_new"))
            .filter("is_new")
        )
        self.votes.append(
            new_votes.withColumn("month", month).sortWithinPartitions("month"), label
        )

    def read(self) -> DataFrame:
        return self.votes.read()


class CurrentVoteMeans(StreamJob):
    """Maintain mean ratings in which a user's latest vote on a movie supersedes earlier ones.

    Only each batch's net delta per movie is applied to the means. Streaming state has a fixed size
    per user and movie: the latest vote and the initial vote. Neither an initial vote nor its first
    revision therefore needs a table lookup. Further revisions look up the previous rating among the
    revisions written since the initial vote, which are a small fraction of all votes.
    """

    name = "current_vote_means"
    keeps_state = True

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.means = self.keyed_table("means", _MEANS_SCHEMA, ["movie_id"])
        self.revisions = self.table(
            "revisions", f"{_VOTES_SCHEMA}, replaced DOUBLE, seen BIGINT"
        )

    def transform(self, ratings: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the batch timestamp and is stable across replays.
        batch_time = F.unix_micros(F.current_timestamp())
        votes = ratings.filter(is_complete_vote()).withColumns(
            {"seen": batch_time, "earliness": -batch_time}
        )
        vote_state = votes.groupBy("user_id", "movie_id").agg(
            F.max(F.struct("rated_at", "rating", "earliness")).alias("newest"),
            F.max(F.struct("earliness", "rated_at", "rating")).alias("opening"),
            F.max("seen").alias("seen"),
            F.count("*").alias("n_rows"),
        )
        return vote_state.filter(F.col("newest.earliness") == -F.col("seen"))

    def write_batch(self, batch: DataFrame, label: str) -> None:
        is_initial_vote = F.col("opening.earliness") == -F.col("seen")
        self.revisions.append(
            self._with_replaced(batch.filter(~is_initial_vote)), label
        )
        added = batch.filter(is_initial_vote).select(
            "movie_id", F.lit(1), "newest.rating"
        )
        revised = self.revisions.written_as(label).selectExpr(
            "movie_id", "0", "rating - replaced"
        )
        deltas = added.union(revised).toDF("movie_id", "n_votes", "rating_sum")
        _apply_mean_deltas(self.means, merge_totals(deltas, "movie_id"), label)

    def _with_replaced(self, revised: DataFrame) -> DataFrame:
        """Return each revised vote with its previous rating in the ``replaced`` column."""
        key_cols = ["user_id", "movie_id"]
        previous_rating = F.col("opening.rating")
        repeat_revisions = revised.filter(F.col("n_rows") > 2)
        earliest_seen = (
            self.revisions.exists()
            and repeat_revisions.agg(-F.max("opening.earliness")).first()[0]
        )
        if earliest_seen:
            history = self.revisions.read().filter(F.col("seen") > earliest_seen)
            history = prefilter_by_keys(history, repeat_revisions.select(*key_cols))
            latest = history.groupBy(*key_cols).agg(
                F.max_by("rating", "seen").alias("last")
            )
            revised = revised.join(latest, key_cols, "left")
            previous_rating = F.coalesce("last", previous_rating)
        return revised.select(
            *key_cols, "newest.*", previous_rating.alias("replaced"), "seen"
        )

    def read(self) -> DataFrame:
        return self.means.read().drop("rating_sum")


def _apply_mean_deltas(means: KeyedTable, deltas: DataFrame, label: str) -> None:
    """Add per-movie ``n_votes`` and ``rating_sum`` deltas, upserting only the affected movies."""
    totals, means.sorted_by = deltas, "movie_id"
    if means.exists():
        deltas, (n_movies,) = materialize_with_metrics(deltas, n_movies=F.count("*"))
        movie_ids = deltas.select("movie_id")
        if n_movies <= _MAX_IN_LIST_MOVIES:
            existing = means.read(
                where=F.col("movie_id").isin(
                    [movie_id for (movie_id,) in movie_ids.collect()]
                )
            )
        else:
            existing = means.read(only=movie_ids)
        totals = merge_totals(deltas.unionByName(existing.drop("rating")), "movie_id")
    means.upsert(totals.withColumn("rating", to_stored_rating(mean_of_totals())), label)


def stream_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each movie's mean rating as rating CSV files arrive in a landing folder.

    Unlike a batch load, this quarantines only the invalid lines rather than whole files. It reads
    the files delivered in the data folder; the ``watch`` command does the same for any folder.

    Writes ``means`` and ``bad_lines`` in ``streams/rating_files``.
    Returns (movie_id, n_votes, rating).
    """
    return RatingFileMeans(Warehouse(spark, output_dir)).run(data_dir)


def stream_dedup_votes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest incoming ratings into a deduplicated votes table.

    Rows with the same user, movie, time and rating are duplicates. Rows missing any of these are
    quarantined.

    Writes ``votes`` and ``incomplete_rows`` in ``streams/clean_votes``.
    Returns (user_id, movie_id, rated_at, rating, month).
    """
    return DeduplicatedVotes(Warehouse(spark, output_dir)).run(data_dir, every)


def stream_current_vote_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain live mean ratings with one vote per user and movie, so users can revise their votes.

    The latest vote by event time wins. An older vote that arrives late has no effect.

    Writes ``means`` and ``revisions`` in ``streams/current_vote_means``.
    Returns (movie_id, n_votes, rating).
    """
    return CurrentVoteMeans(Warehouse(spark, output_dir)).run(data_dir, every)

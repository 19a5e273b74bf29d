"""Sessionization of the ratings stream, with support for arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.dates import MINUTE_MICROS, micros_between, period_index
from reelrank.plans.votes import is_complete_vote, mean_of_totals
from reelrank.sources.warehouse import Warehouse
from reelrank.streaming.periods import TimeRanges
from reelrank.streaming.runner import StreamJob

_SESSIONS_SCHEMA = "user_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, n_votes BIGINT, rating_sum DOUBLE"


class RatingSessions(StreamJob):
    """Group each user's votes into sessions with at most ``gap_minutes`` between consecutive votes.

    Spark's session windows either drop late rows or rewrite all sessions in every batch. This job
    merges each batch with the nearby stored sessions and writes only those that change. A session
    that is merged into an earlier one is deleted. The table is sorted by time, so a batch reads
    only the data around its own event times.

    Votes are pre-aggregated into buckets of ``gap_minutes``, since a bucket cannot contain a session
    gap. This bounds the rows per user by time span rather than vote count, even for the most active
    users.
    """

    name = "rating_sessions"

    def __init__(self, warehouse: Warehouse, gap_minutes: int = 30):
        super().__init__(warehouse)
        self.sessions = self.keyed_table(
            "sessions", _SESSIONS_SCHEMA, ["user_id", "started_at"]
        )
        self.sessions.sorted_by = "started_at"
        self._gap = gap_minutes * MINUTE_MICROS

    def transform(self, ratings: DataFrame) -> DataFrame:
        return ratings.filter(is_complete_vote()).select(
            "user_id", "rated_at", "rating"
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        buckets = batch.groupBy(
            "user_id", period_index("rated_at", self._gap).alias("stretch")
        ).agg(
            F.min("rated_at").alias("started_at"),
            F.max("rated_at").alias("ended_at"),
            F.count("*").alias("n_votes"),
            F.sum("rating").alias("rating_sum"),
        )
        incoming = buckets.drop("stretch").withColumn("is_new", F.lit(True))
        existing = self._within_reach(batch).withColumn("is_new", F.lit(False))
        changes = self._merged(incoming.unionByName(existing))
        self.sessions.upsert(changes, label, removed=~F.col("opens"))

    def read(self) -> DataFrame:
        return (
            self.sessions.read()
            .withColumn("mean_rating", mean_of_totals())
            .drop("rating_sum")
        )

    def _within_reach(self, batch: DataFrame) -> DataFrame:
        """Read the batch's users' stored sessions near its event times. Sessions never shrink."""
        if not self.sessions.exists():
            return self.sessions.read()
        in_range = TimeRanges(batch, "rated_at").meet(
            "started_at", "ended_at", self._gap, self._gap
        )
        return self.sessions.read(
            only=batch.select("user_id").distinct(), where=in_range
        )

    def _merged(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals within the session gap and return the rows of the changed sessions.

        The first interval of a session is flagged ``opens`` and carries the session totals. The
        other rows returned are stored sessions that were merged into it.
        """
        user_window = Window.partitionBy("user_id").orderBy("started_at", "is_new")
        frame_start = Window.unboundedPreceding
        is_session_start = F.col("opens")
        previous_end = F.max("ended_at").over(user_window.rowsBetween(frame_start, -1))
        exceeds_gap = F.coalesce(
            micros_between(previous_end, "started_at") > self._gap, F.lit(True)
        )
        session_start = F.max(F.when(is_session_start, F.col("started_at"))).over(
            user_window.rowsBetween(frame_start, 0)
        )
        sessionized = intervals.withColumn("opens", exceeds_gap).withColumn(
            "opened_at", session_start
        )

        session_window = Window.partitionBy("user_id", "opened_at")
        merged = sessionized.withColumns(
            {
                "changed": F.bool_or("is_new").over(session_window),
                "ended_at": F.max("ended_at").over(session_window),
                "n_votes": F.sum("n_votes").over(session_window),
                "rating_sum": F.sum("rating_sum").over(session_window),
            }
        )
        return merged.filter(F.col("changed") & (is_session_start | ~F.col("is_new")))


def stream_rating_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Group each user's incoming votes into sessions, to help detect bulk rating.

    A gap of more than 30 minutes starts a new session. A late vote may extend a session or merge
    two. Sessions that are still open are included.

    Writes ``sessions`` in ``streams/rating_sessions``.
    Returns (user_id, started_at, ended_at, n_votes, mean_rating).
    """
    return RatingSessions(Warehouse(spark, output_dir)).run(data_dir, every)

"""Streaming leaderboards and vote counts computed from the ratings stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.dates import utc_day, utc_week
from reelrank.operators.ordered import top_n
from reelrank.operators.skew import Lookup, broadcast_if_small, repartition_with_salt
from reelrank.plans.catalog import (
    fits_serving_schema,
    genre_rows,
    get_listable_movies,
    explode_genres,
    rank_order,
)
from reelrank.plans.staging import read_staged_movies
from reelrank.plans.votes import (
    merge_totals,
    is_late,
    is_vote,
    mean_of_totals,
    compute_movie_scores,
    compute_vote_totals,
)
from reelrank.sources.inputs import SCHEMAS
from reelrank.sources.warehouse import Warehouse
from reelrank.streaming.runner import StreamJob
from reelrank.workspace import checkpointed, materialize_with_metrics, stored

_TOTALS_SCHEMA = "n_votes BIGINT, rating_sum DOUBLE"
_LEADERBOARD_SCHEMA = (
    "genre_key STRING, place INT, movie_id BIGINT, title STRING, year SMALLINT, n_votes BIGINT, "
    "rating FLOAT"
)
# Candidates retained per leaderboard position, as a buffer in case higher-ranked movies drop.
_CANDIDATES_PER_RANK = 20
_CHARTS_SCHEMA = (
    "window_start DATE, place INT, movie_id BIGINT, n_votes BIGINT, mean_rating DOUBLE"
)
_DAILY_VOTES_SCHEMA = f"genre_key STRING, day DATE, {_TOTALS_SCHEMA}, n_late BIGINT"


class GenreLeaderboard(StreamJob):
    """Maintain the top ``n`` staged ``movies`` per genre, based on all votes received.

    Streaming state holds a count and a sum per movie. Each batch ranks its updated movies against
    the genre's stored candidates (``contenders``). The candidate list ends with a cutoff row
    (``is_bar``) that no movie outside the list outranks. A genre is recomputed from all its movie
    totals only when fewer than ``n`` candidates remain above the cutoff. Historical votes are
    never rescanned.
    """

    name = "genre_leaderboard"
    keeps_state = True

    def __init__(self, warehouse: Warehouse, movies: DataFrame, n: int = 10):
        super().__init__(warehouse)
        self.n = n
        self.totals = self.keyed_table(
            "totals", f"movie_id BIGINT, {_TOTALS_SCHEMA}", ["movie_id"]
        )
        self.contenders = self.table(
            "contenders", f"{_LEADERBOARD_SCHEMA}, is_bar BOOLEAN"
        )
        self.leaderboard = self.table("leaderboard", _LEADERBOARD_SCHEMA)
        self._rows = stored(
            genre_rows(movies).filter(fits_serving_schema()).drop("genre")
        )

    def transform(self, ratings: DataFrame) -> DataFrame:
        return compute_vote_totals(ratings, "movie_id")

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self.totals.upsert(batch, label)
        existing = self.contenders.read().drop("place")
        updates = broadcast_if_small(batch)
        is_stale = (existing["movie_id"] == updates["movie_id"]) & ~existing["is_bar"]
        entries = existing.join(updates, is_stale, "left_anti")
        entries = entries.unionByName(_build_leaderboard_entries(self._rows, updates))
        needs_rebuild = F.col("is_bar") & (F.col("place") <= self.n)
        ranked, metrics = materialize_with_metrics(
            self._ranked(entries), short=F.some(needs_rebuild)
        )
        if metrics.short:
            genres = broadcast_if_small(
                ranked.filter(needs_rebuild).select("genre_key")
            )
            rebuilt = _build_leaderboard_entries(
                self._rows.join(genres, "genre_key"), self.totals.read()
            )
            ranked = ranked.join(genres, "genre_key", "left_anti").unionByName(
                self._ranked(rebuilt)
            )
        self.leaderboard.replace(ranked.filter(F.col("place") <= self.n), label)
        self.contenders.replace(ranked, label)

    def read(self) -> DataFrame:
        return self.leaderboard.read()

    def _ranked(self, entries: DataFrame) -> DataFrame:
        """Rank each genre's entries down to its cutoff, raising the cutoff if there are too many."""
        max_candidates = _CANDIDATES_PER_RANK * self.n
        place = F.col("place")
        ranked = top_n(
            entries,
            ["genre_key"],
            [*rank_order(), F.desc("is_bar")],
            max_candidates + 1,
        )
        cutoff_rank = F.min(F.when(F.col("is_bar"), place)).over(
            Window.partitionBy("genre_key")
        )
        ranked = ranked.withColumn(
            "bar_place", F.coalesce(cutoff_rank, F.lit(max_candidates + 1))
        )
        flagged = ranked.withColumn("is_bar", place == F.col("bar_place"))
        return flagged.filter(place <= F.col("bar_place")).drop("bar_place")


def _build_leaderboard_entries(movie_genres: DataFrame, totals: DataFrame) -> DataFrame:
    return movie_genres.join(compute_movie_scores(totals), "movie_id").withColumn(
        "is_bar", F.lit(False)
    )


class MostVotedCharts(StreamJob):
    """Maintain the ``n`` most voted movies per sliding window of ``weeks`` weeks, starting Mondays.

    Totals are stored per calendar week rather than per window, so a vote updates one total instead
    of four. Each batch recomputes only the windows that contain one of its weeks, and reads only
    the weeks in those windows.
    """

    name = "most_voted"

    def __init__(self, warehouse: Warehouse, n: int = 10, weeks: int = 4):
        super().__init__(warehouse)
        self.n = n
        self.weekly = self.table(
            "weekly_totals", f"monday_no INT, movie_id BIGINT, {_TOTALS_SCHEMA}"
        )
        self.charts = self.keyed_table("charts", _CHARTS_SCHEMA, ["window_start"])
        self._day_offsets = range(0, 7 * weeks, 7)

    def transform(self, ratings: DataFrame) -> DataFrame:
        monday_no = F.unix_date(utc_week("received_at")).alias("monday_no")
        return ratings.select(monday_no, "movie_id", "rating")

    def write_batch(self, batch: DataFrame, label: str) -> None:
        totals = compute_vote_totals(batch, "monday_no", "movie_id")
        self.weekly.append(totals.sortWithinPartitions("monday_no"), label)
        mondays = self.weekly.written_as(label).select("monday_no").distinct().collect()
        window_starts = {
            monday - offset for (monday,) in mondays for offset in self._day_offsets
        }
        self.charts.upsert(self._charts(window_starts), label)

    def read(self) -> DataFrame:
        return self.charts.read()

    def _charts(self, window_starts: set[int]) -> DataFrame:
        """Compute the charts for the given window starts, in days since the Unix epoch."""
        monday_no = F.col("monday_no")
        start_no = F.col("start_no")
        mondays = {
            start + offset for start in window_starts for offset in self._day_offsets
        }
        weekly_totals = self.weekly.read().filter(monday_no.isin(mondays))
        exploded_start = F.explode(
            F.array(*[monday_no - offset for offset in self._day_offsets])
        )

        def explode_windows(df: DataFrame) -> DataFrame:
            return df.withColumn("start_no", exploded_start).filter(
                start_no.isin(window_starts)
            )

        # Shuffle the weekly rows before exploding them, so each task aggregates only its own movies.
        by_movie = repartition_with_salt(
            weekly_totals, ["movie_id"], sized_like=explode_windows(weekly_totals)
        )
        totals = merge_totals(explode_windows(by_movie), start_no, "movie_id")
        top_movies = top_n(
            totals, ["start_no"], [F.desc("n_votes"), "movie_id"], self.n
        )
        return top_movies.withColumns(
            {
                "window_start": F.date_from_unix_date(start_no),
                "mean_rating": mean_of_totals(),
            }
        )


class DailyGenreVotes(StreamJob):
    """Aggregate votes by event date for each genre of the staged ``movies``.

    Lateness is computed per row rather than from a watermark, so it is independent of batch
    boundaries.
    """

    name = "daily_genre_votes"

    def __init__(self, warehouse: Warehouse, movies: DataFrame):
        super().__init__(warehouse)
        self.days = self.keyed_table("days", _DAILY_VOTES_SCHEMA, ["genre_key", "day"])
        self.late_votes = self.table("late_votes", SCHEMAS["ratings"])
        self._genres = Lookup(
            get_listable_movies(movies).select("movie_id", "genre_keys")
        )

    def transform(self, ratings: DataFrame) -> DataFrame:
        return ratings.filter(is_vote() & F.col("rated_at").isNotNull())

    def write_batch(self, batch: DataFrame, label: str) -> None:
        votes = self._genres.join(batch, ["movie_id"])
        self.late_votes.append(votes.filter(is_late()), label)
        genre_votes = explode_genres(
            votes.withColumns({"day": utc_day("rated_at"), "late": is_late()})
        )
        key_cols, late = self.days.key, F.col("late")
        deltas = checkpointed(
            genre_votes.groupBy(*key_cols).agg(
                F.count_if(~late).alias("n_votes"),
                F.sum(F.when(late, 0.0).otherwise(F.col("rating"))).alias("rating_sum"),
                F.count_if(late).alias("n_late"),
            )
        )
        existing = self.days.read(only=deltas.select(*key_cols))
        sums = [F.sum(name).alias(name) for name in ("n_votes", "rating_sum", "n_late")]
        self.days.upsert(
            deltas.unionByName(existing).groupBy(*key_cols).agg(*sums), label
        )

    def read(self) -> DataFrame:
        mean = mean_of_totals().alias("mean_rating")
        return self.days.read().select("genre_key", "day", "n_votes", mean, "n_late")


def stream_top_n_per_genre(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    n: int = 10,
) -> DataFrame:
    """Maintain a live leaderboard per genre, so that new votes count without a rebuild.

    The full leaderboard is published after every batch. It matches a search of a catalog built
    from all votes received so far.

    Writes ``leaderboard`` and ``totals`` in ``streams/genre_leaderboard``.
    Returns (genre_key, place, movie_id, title, year, n_votes, rating).
    """
    job = GenreLeaderboard(
        Warehouse(spark, output_dir), read_staged_movies(spark, data_dir), n
    )
    return job.run(data_dir, every)


def stream_most_voted_four_weeks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a weekly chart of the ten most voted movies over a four-week sliding window.

    Windows start every Monday in UTC, and each vote counts in the four windows that contain its
    arrival time. Windows that are still open are included.

    Writes ``charts`` and ``weekly_totals`` in ``streams/most_voted``.
    Returns (window_start, place, movie_id, n_votes, mean_rating).
    """
    return MostVotedCharts(Warehouse(spark, output_dir)).run(data_dir, every)


def stream_daily_genre_votes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count and average incoming votes per genre and UTC event date.

    A vote that arrives over a week late is counted only in ``n_late`` and written to a side table,
    so a day's count and mean are final after a week.

    Writes ``days`` and ``late_votes`` in ``streams/daily_genre_votes``.
    Returns (genre_key, day, n_votes, mean_rating, n_late).
    """
    job = DailyGenreVotes(
        Warehouse(spark, output_dir), read_staged_movies(spark, data_dir)
    )
    return job.run(data_dir, every)

"""Point-in-time catalog reports, reconstructed from vote and movie change timestamps."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.dates import utc_month
from reelrank.functions.ratings import to_stored_rating
from reelrank.maintenance.changes import (
    CHANGE_ORDER,
    add_baseline_events,
    to_change_events,
    apply_movie_changes,
)
from reelrank.operators.ordered import as_of_join, with_group_row_number, top_n
from reelrank.operators.skew import broadcast_if_small, lookup_join
from reelrank.plans.catalog import (
    catalog_rows,
    fits_serving_schema,
    genre_rows,
    get_listable_movies,
    explode_genres,
    rank_order,
    read_listable_movies,
)
from reelrank.plans.search import Search, search
from reelrank.plans.staging import read_staged_movies, staged_means
from reelrank.plans.votes import (
    EARLIER_SNAPSHOT,
    merge_totals,
    is_vote,
    mean_of_totals,
    read_ratings,
    received_before,
    compute_vote_totals,
)
from reelrank.sources.inputs import read_input
from reelrank.sources.tables import KeyedTable
from reelrank.sources.warehouse import Warehouse
from reelrank.workspace import materialize_with_metrics, stored

_LEADERBOARD_SCHEMA = "month DATE, genre_key STRING, place INT, movie_id BIGINT, rating FLOAT, n_votes BIGINT"


def build_monthly_leaderboards(
    movies: DataFrame, ratings: DataFrame, n: int = 3
) -> DataFrame:
    """Return the top ``n`` staged ``movies`` per genre as of the end of each month with votes.

    A movie's cumulative mean is valid from one month in which it receives votes until the next.
    Rows with the same validity interval are ranked in the same months, so only the top ``n`` per
    interval and genre need to be exploded into monthly rows.
    """
    month = F.unix_date(utc_month("received_at")).alias("month")
    monthly_totals = compute_vote_totals(ratings, "movie_id", month)
    monthly_totals, (months,) = materialize_with_metrics(
        monthly_totals, stored, months=F.collect_set("month")
    )
    movie_window = Window.partitionBy("movie_id").orderBy("month")
    cumulative_votes = F.sum("n_votes").over(movie_window)
    intervals = monthly_totals.select(
        "movie_id",
        F.col("month").alias("since"),
        F.lead("month").over(movie_window).alias("until"),
        to_stored_rating(
            F.sum("rating_sum").over(movie_window) / cumulative_votes
        ).alias("rating"),
        cumulative_votes.alias("n_votes"),
    )
    genre_intervals = (
        genre_rows(movies).filter(fits_serving_schema()).join(intervals, "movie_id")
    )
    candidates = top_n(
        genre_intervals, ["since", "until", "genre_key"], rank_order(), n
    )

    all_months = F.lit(months).cast("array<int>")
    valid_from = F.col("since")
    valid_to = F.col("until")
    valid_months = F.filter(
        all_months,
        lambda day: (day >= valid_from) & (valid_to.isNull() | (day < valid_to)),
    )
    monthly_candidates = candidates.drop("place").withColumn(
        "month", F.explode(valid_months)
    )
    top_movies = top_n(monthly_candidates, ["month", "genre_key"], rank_order(), n)
    month_start = F.date_from_unix_date("month").alias("month")
    return top_movies.select(
        month_start, "genre_key", "place", "movie_id", "rating", "n_votes"
    )


def get_leaderboard_table(warehouse: Warehouse) -> KeyedTable:
    """Return the leaderboard table. An upsert replaces only the months present in its input."""
    return warehouse.keyed_table(
        "reports/monthly_leaderboards", _LEADERBOARD_SCHEMA, ["month"]
    )


def compute_rank_changes(
    movies: DataFrame, ratings: DataFrame, n: int, since: datetime
) -> DataFrame:
    """Compare the ranks of listable ``movies`` in a genre's top ``n`` at ``since`` or now."""
    old_rating = F.when(received_before(since), F.col("rating"))
    mean_ratings = (
        ratings.filter(is_vote())
        .groupBy("movie_id")
        .agg(F.avg(old_rating).alias("old"), F.avg("rating").alias("new"))
    )
    unpivoted_ratings = F.stack(
        F.lit(2), F.lit(False), F.col("old"), F.lit(True), F.col("new")
    )
    movie_genres = (
        explode_genres(movies.join(mean_ratings, "movie_id"))
        .select(
            "genre_key",
            "movie_id",
            "title",
            "year",
            unpivoted_ratings.alias("is_new", "rating"),
        )
        .dropna(subset="rating")
        .withColumn("rating", to_stored_rating(F.col("rating")))
    )
    ranked = with_group_row_number(
        movie_genres, ["is_new", "genre_key"], rank_order(), "place"
    )

    join_keys = ["genre_key", "movie_id"]
    rank = F.col("place")
    is_new = F.col("is_new")
    top_n_keys = broadcast_if_small(ranked.filter(rank <= n).select(*join_keys))
    rank_changes = (
        ranked.join(top_n_keys, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(
            F.max(F.when(~is_new, rank)).alias("old_place"),
            F.max(F.when(is_new, rank)).alias("new_place"),
        )
    )
    was_top_n = F.col("old_place") <= n
    is_top_n = F.col("new_place") <= n
    status = (
        F.when(was_top_n & is_top_n, "stayed")
        .when(was_top_n, "left")
        .otherwise("entered")
    )
    return rank_changes.withColumn("status", status)


def get_catalog_as_of(
    movies: DataFrame, changes: DataFrame, ratings: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the catalog from staged ``movies`` and changes and votes received before ``as_of``."""
    is_before_cutoff = received_before(as_of)
    updated_movies = apply_movie_changes(movies, changes.filter(is_before_cutoff))
    return catalog_rows(updated_movies, staged_means(ratings.filter(is_before_cutoff)))


def build_genre_timeline(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each movie's ``genre_keys`` after every staged row or change event.

    Every event emits a row that clears the genres. If its record is listable, a second row sets
    the new genres and sorts after the first on ``genre_keys``.
    """
    events = add_baseline_events(movies, to_change_events(changes).distinct())
    reset_events = events.withColumn("genre_keys", F.array().cast("array<string>"))
    listable_events = get_listable_movies(events.filter(~F.col("deleted")))
    columns = "movie_id", *CHANGE_ORDER, "genre_keys"
    return reset_events.select(*columns).union(listable_events.select(*columns))


def aggregate_votes_by_historical_genre(
    ratings: DataFrame, timeline: DataFrame
) -> DataFrame:
    """Aggregate votes by ``rated_at`` month and the genres their movie had at that time.

    ``timeline`` is the output of ``build_genre_timeline``. A vote's exact timestamp matters only in
    months when its movie changed, so all other votes are pre-aggregated by movie and month before
    the as-of join.
    """
    timeline = stored(timeline)
    change_months = (
        timeline.select("movie_id", utc_month("changed_at").alias("month"))
        .dropna()
        .distinct()
    )
    change_months = change_months.withColumn("edited", F.lit(True))
    votes = ratings.filter(is_vote() & F.col("rated_at").isNotNull())
    votes = votes.select(
        "movie_id", "rating", "rated_at", utc_month("rated_at").alias("month")
    )
    totals = (
        lookup_join(votes, change_months, ["movie_id", "month"], "left")
        .groupBy(
            "movie_id",
            "month",
            F.when(F.col("edited"), F.col("rated_at")).alias("instant"),
        )
        .agg(
            F.min("rated_at").alias("time"),
            F.count("*").alias("n_votes"),
            F.sum("rating").alias("rating_sum"),
        )
        .drop("instant")
    )
    genre_versions = timeline.withColumnRenamed("changed_at", "time")
    order_by = ["time", "change_id", "genre_keys"]
    totals_with_genres = as_of_join(
        totals, genre_versions, ["movie_id"], order_by, "genre_keys"
    )
    return merge_totals(explode_genres(totals_with_genres), "genre_key", "month")


def monthly_leaderboards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill each genre's top three movies, matching a full rebuild at the end of each month.

    Each ranking uses all votes received through the end of that UTC month, so a movie with no new
    votes in the month is still ranked.

    Writes ``reports/monthly_leaderboards``, where each month can be replaced independently.
    Returns (month, genre_key, place, movie_id, rating, n_votes).
    """
    table = get_leaderboard_table(Warehouse(spark, output_dir))
    movies = read_staged_movies(spark, data_dir)
    table.upsert(build_monthly_leaderboards(movies, read_ratings(spark, data_dir)))
    return table.read()


def ranking_movers(
    spark: SparkSession, data_dir: str, n: int = 10, since: datetime = EARLIER_SNAPSHOT
) -> DataFrame:
    """Report which movies entered, left or stayed in each genre's top ``n`` since a given time.

    Both ranks are reported, even when one is outside the top ``n``. ``old_place`` is null for a
    movie with no votes received before ``since``.

    Returns (genre_key, movie_id, old_place, new_place, status).
    """
    return compute_rank_changes(
        read_listable_movies(spark, data_dir), read_ratings(spark, data_dir), n, since
    )


def search_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 7, 1, tzinfo=UTC),
    query: Search = Search(n=3),
) -> DataFrame:
    """Run a point-in-time search to reproduce an earlier result.

    Only votes and movie changes received before ``as_of`` are included.

    Returns (row_no, genre, title, year, rating).
    """
    movies = read_staged_movies(spark, data_dir)
    ratings = read_ratings(spark, data_dir)
    changes = read_input(spark, data_dir, "movie_changes")
    return search(get_catalog_as_of(movies, changes, ratings, as_of), query)


def genre_votes_as_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count votes under their movie's genres at vote time, so changes do not apply retroactively.

    A change is effective from its ``changed_at``. A vote is excluded if its movie was unknown,
    deleted or not listable when the vote was cast. Months are in UTC.

    Returns (genre_key, month, n_votes, mean_rating).
    """
    changes = read_input(spark, data_dir, "movie_changes")
    timeline = build_genre_timeline(read_staged_movies(spark, data_dir), changes)
    totals = aggregate_votes_by_historical_genre(
        read_ratings(spark, data_dir), timeline
    )
    return totals.withColumn("mean_rating", mean_of_totals()).drop("rating_sum")

"""Data quality reports on supplier deliveries: incomplete, late, duplicate and rejected data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.dates import HOUR_MICROS, micros_between, utc_month
from reelrank.functions.ratings import is_finite, is_valid_rating, to_stored_rating
from reelrank.operators.skew import lookup_join
from reelrank.plans.votes import is_late, is_vote, read_ratings
from reelrank.sources.csv_files import RATINGS_LAYOUT, parse_records
from reelrank.sources.inputs import read_input
from reelrank.workspace import checkpointed, stored

WAIT_HOURS = (1, 6, 24, 72, 168, 720, 2160)


def count_monthly_quality_issues(ratings: DataFrame) -> DataFrame:
    """Count incomplete, out-of-range, late and re-sent rows per UTC month of arrival."""
    month = utc_month("received_at").alias("month")
    issue_counts = ratings.groupBy(month).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("user_id").isNull()).alias("n_no_user"),
        F.count_if(F.col("movie_id").isNull()).alias("n_no_movie"),
        F.count_if(F.col("rated_at").isNull()).alias("n_no_time"),
        F.count_if(~is_finite("rating")).alias("n_no_rating"),
        F.count_if(is_finite("rating") & ~is_valid_rating(F.col("rating"))).alias(
            "n_off_scale"
        ),
        F.count_if(is_late()).alias("n_late"),
    )
    # Any duplicate after a record's first arrival counts as re-sent.
    first_arrivals = ratings.groupBy("user_id", "movie_id", "rating", "rated_at").agg(
        F.min("received_at").alias("received_at")
    )
    report = issue_counts.join(first_arrivals.groupBy(month).count(), "month", "left")
    return report.withColumn("n_resent", F.col("n_rows") - F.zeroifnull("count")).drop(
        "count"
    )


def count_late_votes_by_wait(
    ratings: DataFrame, wait_hours: Sequence[int] = WAIT_HOURS
) -> DataFrame:
    """Count the votes whose arrival delay exceeds each threshold in ``wait_hours``."""
    timestamped_votes = ratings.filter(is_vote() & F.col("rated_at").isNotNull())
    delay = micros_between("rated_at", "received_at")
    late_counts = [F.count_if(delay > hours * HOUR_MICROS) for hours in wait_hours]
    totals = timestamped_votes.agg(
        F.count("*").alias("n_votes"), F.array(*late_counts).alias("missed")
    )
    counts_by_wait = F.explode(F.map_from_arrays(F.lit(list(wait_hours)), "missed"))
    counts = totals.select(counts_by_wait.alias("wait_hours", "n_missed"), "n_votes")
    return counts.withColumn("share_missed", F.try_divide("n_missed", "n_votes")).drop(
        "n_votes"
    )


def find_duplicate_archives(archives: DataFrame) -> DataFrame:
    """Find archives byte-identical to one with a lower id, shuffling hashes instead of contents."""
    digests = checkpointed(
        archives.filter(F.col("zip_bytes").isNotNull()).select(
            "archive_id", "fetched_at", F.sha2("zip_bytes", 256).alias("sha256")
        )
    )
    duplicate_groups = (
        digests.groupBy("sha256")
        .agg(F.min("archive_id").alias("same_as"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    duplicates = lookup_join(digests, duplicate_groups, ["sha256"]).filter(
        "archive_id <> same_as"
    )
    return duplicates.select("archive_id", "fetched_at", "same_as", "sha256")


def compute_withheld_by_movie(lines: DataFrame) -> DataFrame:
    """For movies with valid lines in rejected files, compute the mean with and without those lines.

    Lines are parsed once and aggregated per file and movie. Malformed lines have a null
    ``movie_id``, so any file with a null ``movie_id`` group is a rejected file.
    """
    records = parse_records(lines.filter(F.col("line_no") != 1), RATINGS_LAYOUT)
    file_totals = stored(
        records.groupBy("file_name", "movie_id").agg(
            F.count("*").alias("n_votes"), F.sum("rating").alias("rating_sum")
        )
    )
    is_malformed = F.col("movie_id").isNull()
    rejected_files = file_totals.filter(is_malformed).select(
        "file_name", F.lit(True).alias("rejected")
    )

    def sum_loaded(col_name: str) -> Column:
        return F.sum(F.when(F.col("rejected"), 0).otherwise(F.col(col_name)))

    return (
        lookup_join(
            file_totals.filter(~is_malformed), rejected_files, ["file_name"], "left"
        )
        .groupBy("movie_id")
        .agg(
            sum_loaded("n_votes").alias("n_loaded"),
            (F.sum("n_votes") - sum_loaded("n_votes")).alias("n_withheld"),
            to_stored_rating(
                F.try_divide(sum_loaded("rating_sum"), sum_loaded("n_votes"))
            ).alias("rating"),
            to_stored_rating(F.sum("rating_sum") / F.sum("n_votes")).alias(
                "rating_if_loaded"
            ),
        )
        .filter(F.col("n_withheld") > 0)
    )


def profile_rating_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly data quality metrics for incoming ratings, to detect supplier issues.

    A row is *late* if it arrived more than a week after ``rated_at``, and *re-sent* if it
    duplicates an earlier row. One row may be counted in several columns.

    Returns (month, n_rows, n_no_user, n_no_movie, n_no_time, n_no_rating, n_off_scale, n_late,
    n_resent).
    """
    return count_monthly_quality_issues(read_ratings(spark, data_dir))


def vote_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving votes per delay threshold, to help decide when a period can be closed.

    Thresholds range from one hour to 90 days after ``rated_at``.

    Returns (wait_hours, n_missed, share_missed).
    """
    return count_late_votes_by_wait(read_ratings(spark, data_dir))


def repeated_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List byte-identical duplicate archives, whose votes a rebuild double-counts.

    Returns (archive_id, fetched_at, same_as, sha256), where ``same_as`` is the lowest archive id
    with the same content.
    """
    return find_duplicate_archives(read_input(spark, data_dir, "dataset_archives"))


def withheld_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how rejected rating files affect each movie's mean, to help decide whether to publish.

    One malformed line causes a load to reject the whole file, including its valid lines. ``rating``
    is the mean that the load stores, or null if no votes were loaded for the movie.
    ``rating_if_loaded`` is the mean if only the malformed lines were dropped.

    Returns (movie_id, n_loaded, n_withheld, rating, rating_if_loaded) for the affected movies.
    """
    return compute_withheld_by_movie(read_input(spark, data_dir, "rating_lines"))

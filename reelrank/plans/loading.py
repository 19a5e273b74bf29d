"""Validate input CSV files and load them into staging. Loading is all-or-nothing per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.keyed import first_per_key
from reelrank.operators.skew import lookup_join
from reelrank.plans.staging import staged_movies
from reelrank.plans.votes import merge_totals, compute_movie_scores
from reelrank.sources.csv_files import (
    MOVIES_LAYOUT,
    RATINGS_LAYOUT,
    CsvLayout,
    movie_records,
    rating_totals,
    scan_lines,
)
from reelrank.sources.inputs import read_input
from reelrank.sources.records import list_files, read_multiline_records
from reelrank.sources.warehouse import Warehouse
from reelrank.workspace import checkpointed

# CSV input: a file or directory path, a DataFrame of lines (see ``csv_files``), or a DataFrame
# of paths in ``file_name``, with ``file_no`` as the sort key.
Files = str | DataFrame


def read_movies_from_files(
    warehouse: Warehouse, files: Files, strict: bool = False, multi_line: bool = False
) -> DataFrame:
    """Read staged movies from the valid files, keeping each id's first record by file and line."""
    records = movie_records(_lines(warehouse.spark, files, multi_line))
    order = ["file_no" if "file_no" in records.columns else "file_name", "line_no"]
    return staged_movies(
        _filter_accepted_files(warehouse, records, MOVIES_LAYOUT, strict), order
    )


def read_totals_from_files(
    warehouse: Warehouse, files: Files, strict: bool = False, multi_line: bool = False
) -> DataFrame:
    """Aggregate the votes from all valid files into (movie_id, n_votes, rating_sum)."""
    totals = rating_totals(_lines(warehouse.spark, files, multi_line))
    return merge_totals(
        _filter_accepted_files(warehouse, totals, RATINGS_LAYOUT, strict), "movie_id"
    )


def load_movies(
    warehouse: Warehouse, files: Files, strict: bool = False, multi_line: bool = False
) -> None:
    """Insert movies from CSV files into staging, skipping existing ids.

    A file with an invalid line is rejected and reported in ``quarantine/movies_files`` or, if
    ``strict``, fails the load. With ``multi_line``, quoted fields may contain line breaks, and each
    file is read by a single task.
    """
    movies = read_movies_from_files(warehouse, files, strict, multi_line)
    warehouse.movies.insert_missing(movies, "movie_id")


def load_ratings(
    warehouse: Warehouse, files: Files, strict: bool = False, multi_line: bool = False
) -> None:
    """Insert mean ratings into staging, like ``load_movies``. The CSV files are read only once."""
    totals = read_totals_from_files(warehouse, files, strict, multi_line)
    warehouse.means.insert_missing(compute_movie_scores(totals), "movie_id")


def _lines(spark: SparkSession, files: Files, multi_line: bool) -> DataFrame:
    if isinstance(files, str):
        files = (
            list_files(spark, files) if multi_line else scan_lines(spark.read, files)
        )
    if "line_text" in files.columns:
        return files
    records = read_multiline_records(files)
    newline_error = F.when(
        F.col("line_text").contains("\n") & F.lit(not multi_line), "quote"
    )
    return records.withColumn("problem", F.coalesce("problem", newline_error))


def _filter_accepted_files(
    warehouse: Warehouse, rows: DataFrame, layout: CsvLayout, strict: bool
) -> DataFrame:
    """Return the rows of valid files and quarantine the first invalid line of each other file."""
    invalid_lines = rows.dropna(subset="reason").select(
        "file_name", "line_no", "line_text", "reason"
    )
    first_errors = first_per_key(invalid_lines, ["file_name"], ["line_no"])
    rejected = warehouse.set_aside(f"{layout.source}_files", first_errors, strict)
    return lookup_join(rows, rejected.select("file_name"), ["file_name"], "left_anti")


def validate_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return each invalid line with its ``reason``, plus a summary row per file with ``n_good``."""
    is_record = F.col("line_no") != 1
    is_invalid = F.col("reason").isNotNull()
    validated = lines.withColumn(
        "reason", F.when(is_record, layout.fault(F.col("line_text")))
    )
    error_cols = [
        F.when(is_invalid, F.col(name)).alias(name)
        for name in ("line_no", "line_text", "reason")
    ]
    grouped = validated.groupBy(
        F.lit(layout.source).alias("source"), "file_name", *error_cols
    )
    return grouped.agg(F.count_if(is_record & ~is_invalid).alias("n_good"))


def validate_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report every line that would cause its file to be rejected, so all can be fixed at once.

    ``reason`` is the first failed check, in this order: ``quote`` (unclosed quote, or text after
    the closing quote), ``field_count``, ``movie_id`` and ``rating`` (not a number).

    Writes ``quarantine/bad_lines``, and ``reports/file_verdicts`` with per-file counts.
    Returns (source, file_name, line_no, line_text, reason).
    """
    warehouse = Warehouse(spark, output_dir)
    movie_results = validate_lines(
        read_input(spark, data_dir, "movie_lines"), MOVIES_LAYOUT
    )
    rating_results = validate_lines(
        read_input(spark, data_dir, "rating_lines"), RATINGS_LAYOUT
    )
    results = checkpointed(movie_results.unionByName(rating_results))
    file_summary = results.groupBy("source", "file_name").agg(
        F.sum("n_good").alias("n_good"),
        F.count("reason").alias("n_bad"),
        (F.count("reason") == 0).alias("accepted"),
    )
    warehouse.publish("reports/file_verdicts", file_summary)
    return warehouse.set_aside(
        "bad_lines", results.dropna(subset="reason").drop("n_good")
    )


def load_movies_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the input movie files into staging, keeping the first record per id.

    Any invalid line rejects its entire file or, if ``strict``, fails the job. Ids that are already
    staged are skipped, so the load is idempotent.

    Writes ``staging/movies`` and ``quarantine/movies_files``.
    Returns (movie_id, title, genres).
    """
    warehouse = Warehouse(spark, output_dir)
    load_movies(warehouse, read_input(spark, data_dir, "movie_lines"), strict)
    return warehouse.movies.read()


def load_ratings_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute each movie's mean rating from the input rating files and load it into staging.

    Any invalid line rejects its entire file or, if ``strict``, fails the job. Ids that are already
    staged are skipped, so the load is idempotent.

    Writes ``staging/mean_ratings`` and ``quarantine/ratings_files``.
    Returns (movie_id, rating).
    """
    warehouse = Warehouse(spark, output_dir)
    load_ratings(warehouse, read_input(spark, data_dir, "rating_lines"), strict)
    return warehouse.means.read()

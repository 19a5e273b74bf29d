"""Audit reports on the records that a rebuild silently drops or ignores, and why."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.text import extract_release_year, strip_year_suffix
from reelrank.maintenance.changes import is_delete
from reelrank.operators.skew import lookup_join
from reelrank.plans.catalog import fits_serving_schema, genre_entries, lists_genres
from reelrank.plans.staging import normalize_text_columns
from reelrank.plans.votes import is_vote, read_ratings
from reelrank.sources.inputs import read_input


def build_movie_lineage(records: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each movie id in either input, including null, with its outcome per rebuild stage."""
    deduplicated = records.groupBy("movie_id").agg(
        F.count("*").alias("n_records"),
        F.min_by(F.struct("title", "genres"), "line_no").alias("record"),
    )
    untruncated = deduplicated.select(
        "*",
        "record.*",
        extract_release_year("record.title").isNotNull().alias("had_year"),
    )
    staged = normalize_text_columns(untruncated).withColumn(
        "name", strip_year_suffix("title")
    )
    accepted_genres = F.filter(
        genre_entries(), lambda genre: fits_serving_schema("name", genre)
    )
    movies = staged.select(
        "movie_id",
        "n_records",
        "title",
        "genres",
        "had_year",
        extract_release_year("title").isNotNull().alias("has_year"),
        lists_genres().alias("lists_genres"),
        F.size(genre_entries()).alias("n_genres"),
        F.size(accepted_genres).alias("n_accepted"),
    )
    vote_counts = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"), F.count_if(is_vote()).alias("n_votes")
    )
    return movies.join(vote_counts, "movie_id", "full").fillna(
        0, ["n_records", "n_ratings", "n_votes"]
    )


def get_drop_reasons(lineage: DataFrame) -> DataFrame:
    """Return the staged movies in ``lineage`` that produce no catalog row, with the ``reason``."""
    reason = (
        F.when(F.col("n_votes") == 0, "unrated")
        .when(
            ~F.col("has_year"),
            F.when(F.col("had_year"), "year_cut_off").otherwise("no_year"),
        )
        .when(~F.col("lists_genres"), "no_genres_listed")
        .when(F.col("n_genres") == 0, "empty_genres")
        .when(F.col("n_accepted") == 0, "too_wide")
    )
    staged = lineage.filter(_is_staged())
    with_reason = staged.select("movie_id", "title", "genres", reason.alias("reason"))
    return with_reason.filter(F.col("reason").isNotNull())


def count_rows_by_stage(lineage: DataFrame) -> DataFrame:
    """Count the rows and movies at every stage in a single aggregation over ``lineage``."""
    has_votes = F.col("n_votes") > 0
    is_matched = _is_staged() & has_votes
    with_year = is_matched & F.col("has_year")
    with_genres = with_year & F.col("lists_genres")
    row_counts_by_stage = {
        "movie_records": F.col("n_records"),
        "staged_movies": _is_staged(),
        "rating_rows": F.col("n_ratings"),
        "votes": F.col("n_votes"),
        "staged_means": has_votes,
        "matched": is_matched,
        "with_year": with_year,
        "with_genres": with_genres,
        "genre_rows": F.when(with_genres, F.col("n_genres")),
        "catalog": F.when(with_genres, F.col("n_accepted")),
    }
    per_movie_counts = lineage.select(
        "movie_id",
        *[
            row_count.cast("long").alias(stage)
            for stage, row_count in row_counts_by_stage.items()
        ]
    )
    stage_aggs = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.zeroifnull(F.sum(stage)).alias("n_rows"),
            F.count(F.when(F.col(stage) > 0, F.col("movie_id"))).alias("n_movies"),
        )
        for stage_no, stage in enumerate(row_counts_by_stage, start=1)
    ]
    return per_movie_counts.agg(F.array(*stage_aggs).alias("stages")).select(
        F.inline("stages")
    )


def compute_orphan_totals(
    ratings: DataFrame, records: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate the votes for each movie id that has no matching movie record.

    Orphan ids are found first, so the distinct user count runs only over that small set of votes.
    """
    votes = ratings.filter(is_vote())
    upserted_ids = changes.filter(~is_delete()).select(
        "movie_id", F.lit(True).alias("in_changes")
    )
    orphan_ids = (
        votes.select("movie_id")
        .distinct()
        .join(records.select("movie_id").distinct(), "movie_id", "left_anti")
        .join(upserted_ids.distinct(), "movie_id", "left")
        .fillna(False, ["in_changes"])
    )
    return (
        lookup_join(votes, orphan_ids, ["movie_id"])
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_votes"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("rating").alias("mean_rating"),
            F.min("received_at").alias("first_received_at"),
            F.bool_or("in_changes").alias("in_changes"),
        )
    )


def find_duplicate_records(records: DataFrame) -> DataFrame:
    """Return the movie records dropped by deduplication, compared with the record that is kept."""
    records = records.filter(F.col("movie_id").isNotNull()).fillna(
        "", ["title", "genres"]
    )
    duplicate_groups = (
        records.groupBy("movie_id")
        .agg(
            F.min(F.struct("line_no", "title", "genres")).alias("kept"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
    )
    joined = lookup_join(records, duplicate_groups, ["movie_id"])
    return joined.filter(F.col("line_no") != F.col("kept.line_no")).select(
        "line_no",
        "movie_id",
        F.col("kept.line_no").alias("kept_line_no"),
        (F.col("title") != F.col("kept.title")).alias("title_differs"),
        (F.col("genres") != F.col("kept.genres")).alias("genres_differ"),
    )


def _is_staged() -> Column:
    return F.col("movie_id").isNotNull() & (F.col("n_records") > 0)


def _read_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_movie_lineage(
        read_input(spark, data_dir, "movies"), read_ratings(spark, data_dir)
    )


def catalog_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the drop reason for each staged movie that is missing from the catalog.

    ``reason`` is the first match among ``unrated``, ``year_cut_off`` (truncation in staging removed
    the year from a long title), ``no_year``, ``no_genres_listed``, ``empty_genres``, ``too_wide``.

    Returns (movie_id, title, genres, reason).
    """
    return get_drop_reasons(_read_lineage(spark, data_dir))


def rebuild_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a rebuild by counting rows and distinct movies at each of its ten stages.

    The stages run from the raw ``movie_records`` and ``rating_rows`` to the ``catalog``, so a drop
    between two of them shows where data was lost.

    Returns (stage_no, stage, n_rows, n_movies).
    """
    return count_rows_by_stage(_read_lineage(spark, data_dir))


def orphan_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the votes that a rebuild drops because their movie is missing from the movies file.

    ``in_changes`` flags movies with an upsert in the change feed, which a merge would apply.

    Returns (movie_id, n_votes, n_users, mean_rating, first_received_at, in_changes).
    """
    records, changes = (
        read_input(spark, data_dir, name) for name in ("movies", "movie_changes")
    )
    return compute_orphan_totals(read_ratings(spark, data_dir), records, changes)


def conflicting_movie_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the movie records that a load skips as duplicate ids, and flag conflicting values.

    Untruncated text is compared exactly with the kept record; null is treated as an empty string.

    Returns (line_no, movie_id, kept_line_no, title_differs, genres_differ).
    """
    return find_duplicate_records(read_input(spark, data_dir, "movies"))

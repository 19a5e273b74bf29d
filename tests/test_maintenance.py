"""Check that incrementally maintained tables match the result of a full rebuild."""

from datetime import date

from pyspark.sql import functions as F

from reelrank.maintenance.catalog_delta import refresh_catalog_delta
from reelrank.maintenance.changes import merge_changes, merge_movie_changes
from reelrank.maintenance.duckdb_sql import (
    MEANS_AFTER_RELOAD,
    MERGED_MOVIES,
    MOVIES_AFTER_RELOAD,
    RATING_TOTALS,
)
from reelrank.maintenance.reloads import (
    reload_movies_keep_existing,
    reload_ratings_keep_existing,
)
from reelrank.maintenance.totals import RatingTotals, split_deliveries_by_year
from reelrank.plans.staging import stage_movies
from reelrank.plans.votes import read_ratings
from reelrank.reports.history import get_leaderboard_table, monthly_leaderboards
from reelrank.sources.inputs import read_input
from reelrank.streaming.duckdb_sql import EDITED_CATALOG
from tests.comparing import assert_matches_sql, collect_sorted_rows


def test_merge_changes_is_idempotent_and_order_independent(
    spark, awkward_dir, out, warehouse
):
    stage_movies(spark, awkward_dir, out)
    changes_df = read_input(spark, awkward_dir, "movie_changes")
    for batch in (2, 0, 1, 0):
        merge_changes(warehouse, changes_df.filter(F.col("change_id") % 3 == batch))
    expected_sql = f"SELECT movie_id, title, genres FROM ({MERGED_MOVIES})"
    assert_matches_sql(warehouse.movies.read(), awkward_dir, expected_sql)
    assert_matches_sql(
        merge_movie_changes(spark, awkward_dir, out), awkward_dir, MERGED_MOVIES
    )


def test_changes_with_null_movie_id_are_quarantined(spark, awkward_dir, out, warehouse):
    merge_movie_changes(spark, awkward_dir, out)
    null_id_df = read_input(spark, awkward_dir, "movie_changes").filter(
        "movie_id IS NULL"
    )
    quarantined_df = warehouse.table("quarantine/changes_without_id").read()
    assert collect_sorted_rows(quarantined_df) == collect_sorted_rows(null_id_df) != []


def test_reloads_are_idempotent(spark, awkward_dir, out):
    for job, sql in [
        (reload_movies_keep_existing, MOVIES_AFTER_RELOAD),
        (reload_ratings_keep_existing, MEANS_AFTER_RELOAD),
    ]:
        job(spark, awkward_dir, out)
        assert_matches_sql(job(spark, awkward_dir, out), awkward_dir, sql)


def test_deliveries_are_applied_exactly_once_in_any_order(
    spark, awkward_dir, warehouse
):
    deliveries = split_deliveries_by_year(read_ratings(spark, awkward_dir))[::-1]
    for name, ratings_df in deliveries * 2:
        RatingTotals(warehouse).apply(name, ratings_df)
    totals = RatingTotals(warehouse)
    assert totals.applied_deliveries() == [name for name, _ in deliveries]
    assert_matches_sql(totals.read(), awkward_dir, RATING_TOTALS)


def test_refreshed_serving_table_matches_updated_catalog(
    spark, awkward_dir, out, warehouse
):
    assert not refresh_catalog_delta(spark, awkward_dir, out).isEmpty()
    assert_matches_sql(warehouse.catalog.read(), awkward_dir, EDITED_CATALOG)
    assert refresh_catalog_delta(spark, awkward_dir, out).isEmpty()
    assert spark.read.parquet(warehouse.catalog.versions()[-1].path).isEmpty()


def test_leaderboard_upsert_replaces_only_the_target_month(
    spark, awkward_dir, out, warehouse
):
    leaderboards_df = monthly_leaderboards(spark, awkward_dir, out)
    is_december = F.col("month") == date(2023, 12, 1)
    is_first = F.col("place") == 1
    table = get_leaderboard_table(warehouse)
    table.upsert(leaderboards_df.filter(is_december & is_first))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        leaderboards_df.filter(~is_december | is_first)
    )


def test_load_numbers_are_unaffected_by_prior_staging_and_compaction(
    spark, awkward_dir, out, warehouse
):
    stage_movies(spark, awkward_dir, out)
    reload_movies_keep_existing(spark, awkward_dir, out)
    warehouse.movies.compact()
    reloaded_df = reload_movies_keep_existing(spark, awkward_dir, out)
    assert_matches_sql(reloaded_df, awkward_dir, MOVIES_AFTER_RELOAD)

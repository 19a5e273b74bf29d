"""Tests for what table reads return after committed, retried and uncommitted writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelrank.sources.tables import FolderTable, KeyedTable
from reelrank.sources.warehouse import Warehouse
from tests.comparing import get_physical_plan, collect_sorted_rows

SCHEMA = "movie_id BIGINT, rating FLOAT"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


def test_unwritten_table_reads_empty_with_schema_and_raises_without(spark, out):
    assert FolderTable(spark, out, SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        FolderTable(spark, out).read()


def test_append_adds_rows_and_replace_overwrites(spark, out, rows):
    table = FolderTable(spark, out, SCHEMA)
    table.append(rows((1, 1.0)))
    table.append(rows((1, 1.0)))
    snapshot_df = table.read()
    table.replace(rows((2, 2.0)))
    assert collect_sorted_rows(snapshot_df) == [(1, 1.0), (1, 1.0)]
    assert collect_sorted_rows(FolderTable(spark, out).read()) == [(2, 2.0)]


def test_labeled_append_is_idempotent_and_validates_label(spark, out, rows):
    for rating in (1.0, 2.0):
        FolderTable(spark, out).append(rows((1, rating)), "2024-01.a")
    assert collect_sorted_rows(FolderTable(spark, out).read()) == [(1, 1.0)]
    with pytest.raises(ValueError, match="label"):
        FolderTable(spark, out).append(rows(), "../elsewhere")


def test_failed_and_uncommitted_writes_are_not_visible(spark, out, rows):
    table = FolderTable(spark, out, SCHEMA)
    table.replace(rows((1, 1.0)))
    with pytest.raises(PySparkException):
        table.replace(
            rows((2, 2.0)).withColumn("rating", F.raise_error("stop").cast("float"))
        )
    table.replace(rows((3, 3.0)), "third")
    Path(table.versions()[-1].path, "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [(1, 1.0)]
    table.replace(rows((4, 4.0)), "third")
    assert collect_sorted_rows(table.read()) == [(4, 4.0)]


def test_upserts_keep_latest_row_across_compactions(spark, out, rows):
    table = KeyedTable(spark, out, SCHEMA, ["movie_id"], max_versions=2)
    for step in (1, 2, 3, 4, 5, 3):
        table.upsert(rows((0, float(step)), (step, 0.0)), f"step{step}")
        assert len(table.live_versions()) <= 2
    assert collect_sorted_rows(table.read()) == [
        (0, 5.0),
        *[(step, 0.0) for step in range(1, 6)],
    ]
    assert collect_sorted_rows(table.read(only=rows((0, 0.0)).select("movie_id"))) == [
        (0, 5.0)
    ]


def test_upsert_replaces_or_deletes_all_rows_for_matching_keys(spark, out, rows):
    table = KeyedTable(spark, out, SCHEMA, ["movie_id"])
    table.replace(rows((1, 1.0), (1, 2.0), (2, 1.0), (2, 2.0), (3, 1.0)))
    table.upsert(rows((1, 3.0), (1, 3.0), (2, None)), removed=F.col("rating").isNull())
    assert collect_sorted_rows(table.read()) == [(1, 3.0), (1, 3.0), (3, 1.0)]
    assert collect_sorted_rows(table.read().filter("rating < 3")) == [(3, 1.0)]
    assert "SortMergeJoin" not in get_physical_plan(table.read())
    table.append(rows((1, 4.0), (2, 4.0)))
    assert collect_sorted_rows(table.read()) == [
        (1, 3.0),
        (1, 3.0),
        (1, 4.0),
        (2, 4.0),
        (3, 1.0),
    ]
    with pytest.raises(ValueError, match="upserts"):
        FolderTable(spark, out).read()


def test_register_does_not_drop_managed_table(spark, out, rows):
    spark.sql("CREATE DATABASE taken_staging")
    rows((1, 1.0)).write.saveAsTable("taken_staging.movies")
    with pytest.raises(ValueError, match="external"):
        Warehouse(spark, out, "taken").register()
    assert collect_sorted_rows(spark.table("taken_staging.movies")) == [(1, 1.0)]


def test_warehouse_tables_are_readable_by_name_and_by_path(spark, tmp_path, rows):
    warehouse_dir = str(tmp_path / "it's here")
    table_name = "table_test_staging.mean_ratings"
    warehouse = Warehouse(spark, warehouse_dir, "table_test")
    warehouse.means.insert_missing(rows((1, 1.0)), "movie_id")
    warehouse.means.insert_missing(rows((1, 5.0), (2, 2.0)), "movie_id")
    assert warehouse.register()["mean_ratings"] == table_name
    assert collect_sorted_rows(spark.table(table_name)) == [(1, 1.0), (2, 2.0)]
    reopened_warehouse = Warehouse(spark, warehouse_dir)
    reopened_warehouse.means.upsert(
        rows((1, None), (2, 4.0)), removed=F.col("rating").isNull()
    )
    assert collect_sorted_rows(spark.table(table_name)) == [(2, 4.0)]
    reopened_warehouse.means.replace(rows((3, 3.0)))
    assert collect_sorted_rows(spark.table(table_name)) == [(3, 3.0)]
    spark.sql(f"DROP TABLE {table_name}")
    assert collect_sorted_rows(Warehouse(spark, warehouse_dir).means.read()) == [
        (3, 3.0)
    ]

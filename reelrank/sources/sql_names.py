"""Spark catalog registration for path-based tables. Catalog entries never manage the data."""

from pyspark.sql import SparkSession

from reelrank.sources.tables import (
    KIND_UPSERT,
    TOMBSTONE_COLUMN,
    KeyedTable,
    TableVersion,
)


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database at ``location`` unless one with that name already exists."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_sql_string_literal(location)}"
    )


def register_table(table: KeyedTable, name: str) -> None:
    """Register the table's current snapshot as ``name`` without rewriting any data.

    A single non-upsert version is registered as an external table. Anything else is registered as a
    view that merges the live versions.
    """
    spark = table.spark
    if not table.exists():
        table.replace(table.read())
    versions = table.live_versions()
    schema = table.read().schema
    table_type = (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )
    if table_type not in (None, "EXTERNAL", "VIEW"):
        raise ValueError(
            f"{name} is not an external table; dropping it would delete its data"
        )
    if table_type == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    if len(versions) == 1 and versions[0].kind != KIND_UPSERT:
        if table_type == "VIEW":
            spark.sql(f"DROP VIEW {name}")
        location = _sql_string_literal(versions[0].path)
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet LOCATION {location}"
        )
    else:
        view_sql = _merged(versions, ", ".join(schema.names), ", ".join(table.key))
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {view_sql}")


def _merged(versions: list[TableVersion], columns: str, key: str) -> str:
    """Build the SQL equivalent of ``KeyedTable.read``."""
    union_sql = " UNION ALL ".join(
        f"""SELECT {columns}, {version.number} AS write_no, {version.kind == KIND_UPSERT} AS is_upsert,
                   {TOMBSTONE_COLUMN if version.kind == KIND_UPSERT else False} AS is_removed
            FROM parquet.`{version.path.replace("`", "``")}`"""
        for version in versions
    )
    return f"""
        WITH writes AS ({union_sql}),
        upserts AS (
            SELECT {key}, max(write_no) AS newest FROM writes WHERE is_upsert GROUP BY {key})
        SELECT {columns} FROM writes LEFT JOIN upserts USING ({key})
        WHERE write_no >= coalesce(newest, 0) AND is_removed IS NOT TRUE"""


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

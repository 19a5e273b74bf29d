"""Raw input tables, each stored in the data directory as a ``<name>.parquet`` file or directory.

The only assumptions made about the data are those documented in the comments below.
"""

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line_text STRING"
_SEARCH_SCHEMA = (
    "top_n INT, title_regex STRING, year_from INT, year_to INT, genres STRING"
)

SCHEMAS = {
    # Raw records from a movies file. line_no is the position in the file and is unique.
    "movies": "line_no BIGINT, movie_id BIGINT, title STRING, genres STRING",
    # All rating events, including redeliveries and revisions. received_at is never null.
    "ratings": (
        "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP, received_at TIMESTAMP"
    ),
    # Movie CDC events (inserts, updates and deletes). Rows sharing a change_id are duplicates.
    "movie_changes": (
        "change_id BIGINT, movie_id BIGINT, change_type STRING, title STRING, genres STRING, "
        "changed_at TIMESTAMP, received_at TIMESTAMP"
    ),
    # Incoming CSV files, one row per line. Line 1 is the header.
    "movie_lines": _LINES_SCHEMA,
    "rating_lines": _LINES_SCHEMA,
    # Downloaded zip archives that together make up one dataset. archive_id is unique.
    "dataset_archives": "archive_id BIGINT, fetched_at TIMESTAMP, zip_bytes BINARY",
    # User search requests. Rows sharing a request_id are duplicates.
    "search_log": f"request_id BIGINT, requested_at TIMESTAMP, {_SEARCH_SCHEMA}",
    # Saved searches. search_id is unique.
    "saved_searches": f"search_id BIGINT, {_SEARCH_SCHEMA}",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))

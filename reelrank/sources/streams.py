"""Streaming file sources for input tables and CSV files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from reelrank.session import get_max_batch_bytes
from reelrank.sources.csv_files import scan_lines
from reelrank.sources.inputs import SCHEMAS, input_path, read_input
from reelrank.sources.paths import is_file, get_total_bytes
from reelrank.sources.tables import FolderTable


def stream_table(
    spark: SparkSession, data_dir: str, name: str, landing_dir: str, batches: int
) -> DataFrame:
    """Stream an input table, reading existing files in roughly ``batches`` or more micro-batches.

    Regardless of backlog size, no batch exceeds ``get_max_batch_bytes`` unless a single file does.

    A directory is streamed in place, and new files are picked up as they arrive. A single file
    cannot be monitored or rate limited, so it is split into several files under ``landing_dir``.
    The split happens only once, so a restarted stream sees the files recorded in its checkpoint.
    """
    path = input_path(data_dir, name)
    if is_file(spark, path):
        df = read_input(spark, data_dir, name)
        # Target two files per batch to allow for each task's smaller final file.
        rows_per_file = math.ceil(df.count() / (2 * batches))
        writer = df.write.format("parquet").option("maxRecordsPerFile", rows_per_file)
        path = FolderTable(spark, landing_dir).replace_files(writer, "once")
    existing_df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return (
        _rate_limited_reader(existing_df, path, batches)
        .schema(SCHEMAS[name])
        .parquet(path)
    )


def stream_lines(spark: SparkSession, path: str, batches: int) -> DataFrame:
    """Stream the text files under ``path`` with the ``scan_lines`` schema."""
    return scan_lines(
        _rate_limited_reader(scan_lines(spark.read, path), path, batches), path
    )


def _rate_limited_reader(
    existing_df: DataFrame, path: str, batches: int
) -> DataStreamReader:
    spark = existing_df.sparkSession
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if batches == 1 or get_total_bytes(spark, path) > get_max_batch_bytes(spark):
        return reader.option("maxBytesPerTrigger", get_max_batch_bytes(spark))
    files_per_batch = math.ceil(len(existing_df.inputFiles()) / batches)
    return reader.option("maxFilesPerTrigger", max(files_per_batch, 1))

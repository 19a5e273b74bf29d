"""Ordered CSV export of search results, split across multiple files when large."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.ordered import Order, with_row_number
from reelrank.sources.csv_files import QUOTED_TEXT_PATTERN
from reelrank.sources.paths import list_child_names, create_marker_file, rename

HEADER = "genre,title,year,rating"

_MARKER_FILE = "_CSV_EXPORT"
# Keep each file small enough to read back with wholetext.
_RECORDS_PER_FILE = 100_000
# Titles can contain line breaks, so match records by their fields rather than by line endings.
_RECORD_PATTERN = rf'(?s)\G({HEADER}|.*?,"{QUOTED_TEXT_PATTERN}",[0-9]+,[^,\n]+)\n'


def format_csv_line() -> Column:
    """Format a result row as ``genre,"title",year,rating``, always quoting only the title."""
    title = F.replace(F.col("title"), F.lit('"'), F.lit('""'))
    return F.format_string('%s,"%s",%d,%.1f', "genre", title, "year", "rating")


class CsvExport:
    """A set of UTF-8 files that, in file name order, contain one header and the sorted records.

    The current export is always in ``folder``. A new export is written to a sibling directory and
    renamed into place once complete. Previous exports are archived in ``<folder>.earlier``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def write(self, results: DataFrame, order: Order = ("row_no",)) -> None:
        """Export genre, title, year and display rating. Empty results still produce a header.

        Raises:
            FileExistsError: If the directory is not empty and is not a previous export.
        """
        if (
            names := list_child_names(self.spark, self.folder)
        ) and _MARKER_FILE not in names:
            raise FileExistsError(
                f"{self.folder} is neither empty nor an earlier export"
            )
        header = self.spark.range(1, numPartitions=1).select(
            F.lit(HEADER).alias("line")
        )
        records = results.withColumns(
            {"line": format_csv_line(), "is_record": F.lit(True)}
        )
        lines = header.unionByName(records, allowMissingColumns=True)
        lines = lines.orderBy(F.asc_nulls_first("is_record"), *order).select("line")
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        temp_dir = f"{self.folder}.draft-{version}"
        lines.write.option("maxRecordsPerFile", _RECORDS_PER_FILE).text(temp_dir)
        create_marker_file(self.spark, f"{temp_dir}/{_MARKER_FILE}")
        rename(self.spark, self.folder, f"{self.folder}.earlier/until-{version}")
        rename(self.spark, temp_dir, self.folder)

    def read(self) -> DataFrame:
        """Read the header and records of the current export as (row_no, line)."""
        files = self.spark.read.text(self.folder, wholetext=True)
        records = files.select(
            F.col("_metadata.file_name"),
            F.posexplode(F.regexp_extract_all("value", F.lit(_RECORD_PATTERN))).alias(
                "position", "line"
            ),
        )
        return with_row_number(records, ["file_name", "position"]).select(
            "row_no", "line"
        )

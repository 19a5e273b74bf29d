"""Parsing and validation of movie and rating CSV files.

The first line of a file is always treated as the header. Every other line is one record, with
fields mapped by position. A field that starts with a double quote ends at its closing quote, and
inner quotes are escaped by doubling. All other quotes and all backslashes are literal characters.

Spark's CSV reader skips empty lines, tolerates malformed quotes and does not expose line numbers,
so it cannot report the first invalid line or keep the first record for each id. Files are instead
scanned as splittable text, and each line is validated and then parsed with ``from_csv``.

Input comes either from ``scan_lines`` or from a DataFrame of (file_name, line_no, line_text). The
content of a line never affects its file name or line number.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reelrank.functions.ratings import is_finite
from reelrank.operators.skew import broadcast_if_small
from reelrank.workspace import stored

# A field is either quoted (with inner quotes doubled), unquoted or empty.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|[^",][^,]*+|)'
_CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Validation patterns and Spark types for the numeric fields.
_NUMERIC_PATTERNS = {
    "movie_id": " *[0-9]{1,18} *",
    "rating": r" *[+-]?[0-9]+(?:\.[0-9]+)? *",
}
_NUMERIC_TYPES = {"movie_id": "bigint", "rating": "double"}


@dataclass(frozen=True)
class CsvLayout:
    """The layout of a CSV source: its fields in order, and the subset to load."""

    source: str
    fields: tuple[str, ...]
    loaded: tuple[str, ...]

    def fault(self, text: Column) -> Column:
        """Return the validation error for a record, or null if it is valid.

        The error is ``quote``, ``field_count`` or the name of the first invalid numeric field.
        Valid records need only one regex match.
        """
        numeric_fields = [name for name in self.fields if name in _NUMERIC_PATTERNS]
        reason = F.when(
            ~text.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), "quote"
        )
        reason = reason.when(~text.rlike(self._pattern([])), "field_count")
        for name in numeric_fields:
            reason = reason.when(~text.rlike(self._pattern([name])), name)
        return F.when(~text.rlike(self._pattern(numeric_fields)), reason)

    def split(self, text: Column) -> Column:
        """Parse a valid record into a struct of unquoted string fields."""
        return F.from_csv(
            text, ", ".join(f"`{name}` STRING" for name in self.fields), _CSV_OPTIONS
        )

    def values(self, fields: Column) -> list[Column]:
        """Return the loaded fields of a ``split`` record as typed columns.

        Empty string fields are returned as ``''`` rather than null.
        """

        def cast_field(name: str) -> Column:
            data_type = _NUMERIC_TYPES.get(name)
            return (
                fields[name].cast(data_type)
                if data_type
                else F.coalesce(fields[name], F.lit(""))
            )

        return [cast_field(name).alias(name) for name in self.loaded]

    def _pattern(self, numeric_fields: Collection[str]) -> str:
        """Build a regex for a complete record in which ``numeric_fields`` must be numeric."""
        patterns = [
            _NUMERIC_PATTERNS[name] if name in numeric_fields else None
            for name in self.fields
        ]
        fields = [
            f'(?:{pattern}|"{pattern}")' if pattern else _FIELD_PATTERN
            for pattern in patterns
        ]
        return r"\A" + ",".join(fields) + r"\z"


MOVIES_LAYOUT = CsvLayout(
    "movies", ("movie_id", "title", "genres"), ("movie_id", "title", "genres")
)
RATINGS_LAYOUT = CsvLayout(
    "ratings", ("user", "movie_id", "rating", "time"), ("movie_id", "rating")
)


def parse_records(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse ``line_text`` and add the layout's typed columns.

    Also adds ``reason``, which holds the validation error or null for a valid record. If the reader
    supplied a ``problem`` column, its errors take precedence in ``reason`` and it is dropped.
    """
    text = F.col("line_text")
    error_cols = {"problem"} & set(lines.columns)
    validated = lines.withColumn(
        "reason", F.coalesce(*error_cols, layout.fault(text))
    ).drop("problem")
    parsed = validated.withColumn(
        "_fields", F.when(F.col("reason").isNull(), layout.split(text))
    )
    return parsed.select(*validated.columns, *layout.values(F.col("_fields")))


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the files under ``path`` as lines, each with its source file and split offset."""
    lines = (
        reader.format("text")
        .schema("value STRING")
        .options(lineSep="\n", recursiveFileLookup=True)
        .load(path)
    )
    value = F.col("value")
    text = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    return lines.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        text.alias("line_text"),
    )


def decode_file_uri(uri: Column | str = "_metadata.file_path") -> Column:
    """Percent-decode a file URI reported by Spark, preserving literal plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def movie_records(lines: DataFrame) -> DataFrame:
    """Parse movie CSV lines in a single pass and materialize the result for reuse.

    Returns:
        (file_name, line_no, movie_id, title, genres, reason, line_text) plus any other input
        columns, excluding header rows. ``line_text`` is retained only for invalid records.
    """
    records = _parse_scanned_lines(lines, MOVIES_LAYOUT).withColumn("n_lines", F.lit(1))
    return _resolve_line_numbers(stored(records)).filter(F.col("line_no") != 1)


def rating_totals(lines: DataFrame) -> DataFrame:
    """Parse and aggregate rating CSV lines in a single pass, without storing individual ratings.

    Returns:
        (file_name, line_no, movie_id, n_votes, rating_sum, reason, line_text). Each row is either
        an invalid line or a partial aggregate of one file's ratings for one movie.
    """
    rating = F.when(is_finite("rating"), F.col("rating"))
    invalid_line_no = F.when(F.col("reason").isNotNull(), F.col("line_no")).alias(
        "bad_line"
    )
    records = _parse_scanned_lines(lines, RATINGS_LAYOUT)
    totals = records.groupBy(
        *records.drop("line_no", "rating").columns, invalid_line_no
    ).agg(
        F.min("line_no").alias("line_no"),
        F.count("*").alias("n_lines"),
        F.count(rating).alias("n_votes"),
        F.sum(rating).alias("rating_sum"),
        F.min_by(rating, "line_no").alias("first_rating"),
    )
    # The scan cannot identify headers, so subtract any header that parsed as a valid rating.
    is_header = F.col("line_no") == 1
    header_rating = F.when(is_header, F.col("first_rating"))
    adjusted_cols = {
        "n_votes": F.col("n_votes") - header_rating.isNotNull().cast("long"),
        "rating_sum": F.col("rating_sum") - F.zeroifnull(header_rating),
    }
    totals = (
        _resolve_line_numbers(stored(totals.drop("bad_line")))
        .withColumns(adjusted_cols)
        .drop("first_rating")
    )
    return totals.filter(
        (F.col("n_votes") > 0) | (F.col("reason").isNotNull() & ~is_header)
    )


def _parse_scanned_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse lines, giving scanned input provisional line numbers that are consecutive per split."""
    if "split" in lines.columns:
        lines = lines.withColumn("line_no", F.monotonically_increasing_id())
    else:
        lines = lines.filter(F.col("line_no") != 1)
    invalid_text = F.when(F.col("reason").isNotNull(), F.col("line_text"))
    return parse_records(lines, layout).withColumn("line_text", invalid_text)


def _resolve_line_numbers(df: DataFrame) -> DataFrame:
    """Convert provisional line numbers to file line numbers, using each row's ``n_lines`` count.

    Offsets come from the line counts of preceding splits, so no task has to process a whole file.
    """
    if "split" not in df.columns:
        return df.drop("n_lines")
    split_keys = ["file_name", "split"]
    size = F.col("size")
    splits = df.groupBy(*split_keys).agg(
        F.min("line_no").alias("start"), F.sum("n_lines").alias("size")
    )
    lines_before = (
        F.sum(size).over(Window.partitionBy("file_name").orderBy("split")) - size
    )
    offsets = splits.select(
        *split_keys, (lines_before + 1 - F.col("start")).alias("shift")
    )
    resolved_cols = {
        "line_no": F.col("line_no") + F.col("shift"),
        "file_name": decode_file_uri("file_name"),
    }
    resolved_df = df.join(broadcast_if_small(offsets), split_keys).withColumns(
        resolved_cols
    )
    return resolved_df.drop("split", "shift", "n_lines")

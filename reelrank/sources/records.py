"""Reader for multiline CSV records, whose quoted fields can contain line breaks.

These files are not splittable, so each is streamed by a single task. The task splits large chunks
into records and leaves validation and parsing to Spark.
"""

import re
import sys
from collections.abc import Iterable, Iterator
from typing import IO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.ordered import with_row_number
from reelrank.session import get_shuffle_partitions
from reelrank.sources.csv_files import QUOTED_TEXT_PATTERN, decode_file_uri

CHUNK_BYTES = 1 << 22

_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,\n]*+'
_RECORD_OR_REMAINDER_PATTERN = re.compile(
    rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\n|.+".encode(), re.DOTALL
)
_BATCH_ROWS = 20_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class UnusableFileError(Exception):
    """A file could not be loaded. The message is ``missing``, ``unreadable`` or ``undecodable``."""


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files under ``path`` as (file_no, file_name), numbered in file name order."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return with_row_number(
        files.select(decode_file_uri().alias("file_name")), ["file_name"], "file_no"
    )


def read_multiline_records(files: DataFrame) -> DataFrame:
    """Read the files listed as (file_no, file_name) into the line format used by the loaders.

    ``line_no`` counts records starting at 2, and CRLF within a record is normalized to LF. A file
    that is not valid UTF-8 produces an extra row with the error in ``problem``.
    """

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            fs, path = resolve_file_system(file["file_name"])
            with fs.open_input_stream(path) as stream:
                chunks = split_records(stream)
                normalized = (
                    pc.replace_substring(chunk, "\r\n", "\n") for chunk in chunks
                )
                yield from to_numbered_batches(normalized, file, first_no=2)

    n_partitions = get_shuffle_partitions(files.sparkSession)
    repartitioned = files.select("file_no", "file_name").repartition(n_partitions)
    schema = "file_no BIGINT, file_name STRING, line_no BIGINT, line_text STRING, problem STRING"
    return repartitioned.mapInArrow(
        lambda batches: coalesce_batches(read_files(batches)), schema
    )


def split_records(
    stream: IO[bytes], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield one array of records per chunk, skipping the header and stripping line endings."""
    buffer, is_in_header = b"", True
    while chunk := stream.read(max(chunk_bytes, len(buffer))):
        buffer += chunk
        if is_in_header and b"\n" in buffer:
            header, _, buffer = buffer.partition(b"\n")
            _decode_utf8(pa.array([header]))
            is_in_header = False
        if not is_in_header:
            records, buffer = _split_complete_records(buffer)
            ends_with_cr = pc.ends_with(records, "\r")
            yield _decode_utf8(
                pc.if_else(ends_with_cr, pc.binary_slice(records, 0, -1), records)
            )
    if buffer:
        yield _decode_utf8(pa.array([buffer]))[int(is_in_header) :]


def to_numbered_batches(
    chunks: Iterable[pa.Array], source_metadata: dict[str, int | str], first_no: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with the ``source_metadata`` columns, record number, text and ``problem``.

    ``problem`` is null except in a final error row, which is emitted on ``UnusableFileError``.
    """

    def build_batch(
        record_nos: np.ndarray, texts: pa.Array, error_reason: str | None
    ) -> pa.RecordBatch:
        metadata_cols = {
            name: pa.repeat(value, len(texts))
            for name, value in source_metadata.items()
        }
        error_col = pa.repeat(pa.scalar(error_reason, pa.string()), len(texts))
        return pa.record_batch(
            metadata_cols | {"no": record_nos, "text": texts, "problem": error_col}
        )

    try:
        for texts in chunks:
            yield build_batch(first_no + np.arange(len(texts)), texts, None)
            first_no += len(texts)
    except UnusableFileError as error:
        yield build_batch(np.zeros(1, np.int64), pa.nulls(1, pa.string()), str(error))


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to amortize the per-batch overhead of passing them to Spark."""
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        if (n_rows := n_rows + len(batch)) >= _BATCH_ROWS:
            yield pa.concat_batches(pending)
            pending, n_rows = [], 0
    if pending:
        yield pa.concat_batches(pending)


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a URI reported by Spark."""
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _split_complete_records(data: bytes) -> tuple[pa.Array, bytes]:
    """Return the LF-terminated records, without their terminators, and the remaining bytes."""
    if b'"' not in data:
        lines = pc.split_pattern(pa.array([data]), "\n").values
        return lines[:-1], lines[-1].as_py()
    # Append a sentinel byte so that the last match is always the remainder.
    *records, remainder = _RECORD_OR_REMAINDER_PATTERN.findall(data + b" ")
    return pc.binary_slice(pa.array(records, pa.binary()), 0, -1), remainder[:-1]


def _decode_utf8(records: pa.Array) -> pa.Array:
    try:
        return records.cast(pa.string())
    except pa.ArrowInvalid as error:
        raise UnusableFileError("undecodable") from error

"""Direct file I/O from Spark tasks, on storage shared by all executors."""

import contextlib
import io
import posixpath
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from reelrank.sources.paths import qualify_path

_BUFFER_BYTES = 1 << 20


def make_file_namer(
    spark: SparkSession, directory: str, suffix: str
) -> Callable[[int], str]:
    """Return a function that builds the path of a task's n-th output file in ``directory``.

    Names sort by partition ID and file index. A retried task generates the same names, so it
    overwrites only its own files.
    """
    prefix = f"{qualify_path(spark, directory)}/{uuid.uuid4().hex[:12]}"
    return (
        lambda index: f"{prefix}-{TaskContext.get().partitionId():07d}-{index:04d}{suffix}"
    )


@contextlib.contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing and move it to ``location`` on success."""
    file_system, path = _resolve_filesystem(location)
    directory = posixpath.dirname(path)
    temp_path = f"{directory}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(directory)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        yield file
    file_system.move(temp_path, path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random access. Local files are memory-mapped for zero-copy reads."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


def open_stream(location: str) -> io.BufferedReader:
    """Open a file for sequential reading, buffered so that small reads are cheap."""
    return io.BufferedReader(open_file(location), _BUFFER_BYTES)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), "/" + location.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )

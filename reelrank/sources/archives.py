"""Read and extract zip archives that contain a movies file and a ratings file.

Spark has no zip reader, so tasks open archives in Python. Archives are distributed across the
cluster and members are decompressed as streams, so a task holds one batch of archives in memory but
never a whole decompressed member.
"""

import contextlib
import hashlib
import io
import lzma
import posixpath
import re
import sys
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import IO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.operators.ordered import with_row_number
from reelrank.operators.skew import broadcast_if_small
from reelrank.session import is_local, get_shuffle_partitions
from reelrank.sources.paths import qualify_path
from reelrank.sources.records import (
    CHUNK_BYTES,
    UnusableFileError,
    resolve_file_system,
    coalesce_batches,
    to_numbered_batches,
    split_records,
)
from reelrank.workspace import get_shared_folder

MOVIES_MEMBER = "movies.csv"
RATINGS_MEMBER = "ratings.csv"
MEMBER_FOLDER = "dataset"

# Exceptions that the standard library raises for corrupt or invalid zip data.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
# Matches the byte that holds the UTF-8 filename flag in an entry's central directory header.
_CENTRAL_DIRECTORY_PATTERN = rb"(?s)(?<=PK\x01\x02.{5}).(?=.{36}%b)"
_UTF8_NAME_FLAG = 0x08
_MANIFEST_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "member": pa.string(),
        "status": pa.string(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_zip_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the zip files under ``path`` as (path, zip_bytes, archive_id), with IDs in path order."""
    reader = spark.read.format("binaryFile")
    files = reader.options(pathGlobFilter="*.zip", recursiveFileLookup=True).load(path)
    archive_ids = with_row_number(files.select("path"), ["path"], "archive_id")
    contents = files.select("path", F.col("content").alias("zip_bytes"))
    return contents.join(broadcast_if_small(archive_ids), "path")


def read_member_records(
    archives: DataFrame, member_folder: str = MEMBER_FOLDER
) -> DataFrame:
    """Read the raw CSV records of both members of each archive, excluding headers.

    A member that cannot be fully read adds a row with the error in ``problem``.
    """
    schema = "archive_id BIGINT, member STRING, record_no BIGINT, line_text STRING, problem STRING"

    def iter_record_chunks(content: bytes, member: str) -> Iterator[pa.Array]:
        with _open_member(content, posixpath.join(member_folder, member)) as stream:
            yield from split_records(stream)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive_id, member, content in _iter_required_members(batches):
            source_columns = {"archive_id": archive_id, "member": member}
            yield from to_numbered_batches(
                iter_record_chunks(content, member), source_columns, first_no=1
            )

    return _repartition_if_needed(archives).mapInArrow(
        lambda batches: coalesce_batches(read_partition(batches)), schema
    )


def extract_members(
    archives: DataFrame, landing_dir: str, member_folder: str = MEMBER_FOLDER
) -> DataFrame:
    """Return a manifest that, when evaluated, extracts to ``<landing_dir>/<archive_id>/<member>``.

    Each member is validated first, then copied byte for byte to a temporary file that is renamed
    when complete. Task retries and reruns are therefore idempotent.

    Raises:
        ValueError: If ``landing_dir`` is a local path on a cluster with no shared local filesystem.
    """
    spark = archives.sparkSession
    landing_uri = qualify_path(spark, landing_dir)
    if landing_uri.startswith("file:") and not is_local(spark):
        if not get_shared_folder(spark).startswith("file:"):
            raise ValueError(
                f"each executor would write {landing_dir} to a disk of its own"
            )

    def validate_and_extract(archive_id: int, member: str, content: bytes) -> dict:
        entry = posixpath.join(member_folder, member)
        row = {"archive_id": archive_id, "member": member}
        try:
            with _open_member(content, entry) as stream:
                digest = hashlib.file_digest(stream, "sha256").hexdigest()
                size = stream.tell()
        except UnusableFileError as error:
            return row | {"status": str(error)}
        filesystem, root = resolve_file_system(landing_uri)
        _extract_member(content, entry, filesystem, f"{root}/{archive_id}", member)
        return row | {"status": "ok", "n_bytes": size, "sha256": digest}

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                validate_and_extract(*member_args)
                for member_args in _iter_required_members([batch])
            ]
            yield pa.RecordBatch.from_pylist(rows, _MANIFEST_SCHEMA)

    return _repartition_if_needed(archives).mapInArrow(
        extract_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    )


def _repartition_if_needed(archives: DataFrame) -> DataFrame:
    """Repartition the archives only if the scan has too few partitions to keep all cores busy."""
    spark = archives.sparkSession
    archives = archives.select("archive_id", "zip_bytes")
    if archives.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism:
        return archives
    return archives.repartition(get_shuffle_partitions(spark), "archive_id")


def _iter_required_members(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, str, bytes]]:
    for batch in batches:
        for archive_id, zip_bytes in zip(
            batch["archive_id"].to_pylist(), batch["zip_bytes"]
        ):
            content = zip_bytes.as_py() or b""
            yield archive_id, MOVIES_MEMBER, content
            yield archive_id, RATINGS_MEMBER, content


@contextlib.contextmanager
def _open_member(content: bytes, entry: str) -> Iterator[IO[bytes]]:
    """Open the last member named ``entry``. Raise ``UnusableFileError`` if missing or corrupt."""
    try:
        with _open_archive(content) as archive:
            if _is_truncated(content, archive):
                raise UnusableFileError("unreadable")
            if entry not in archive.namelist():
                raise UnusableFileError("missing")
            with archive.open(entry) as stream:
                yield stream
    except _ZIP_ERRORS as error:
        raise UnusableFileError("unreadable") from error


def _open_archive(content: bytes) -> zipfile.ZipFile:
    """Open a zip, clearing the UTF-8 flag on filenames that ``zipfile`` would fail to decode."""
    while True:
        try:
            return zipfile.ZipFile(io.BytesIO(content))
        except UnicodeDecodeError as error:
            flag_pattern = _CENTRAL_DIRECTORY_PATTERN % re.escape(error.object)
            patched_content = re.sub(
                flag_pattern,
                lambda match: bytes([match[0][0] & ~_UTF8_NAME_FLAG]),
                content,
            )
            if patched_content == content:
                raise
            content = patched_content


def _is_truncated(content: bytes, archive: zipfile.ZipFile) -> bool:
    """Detect truncation that ``zipfile`` misses: within the comment, or after a nested zip."""
    end_record_offset = content.rfind(b"PK\x05\x06")
    comment_length = int.from_bytes(
        content[end_record_offset + 20 : end_record_offset + 22], "little"
    )
    first_entry_offset = min(
        (info.header_offset for info in archive.infolist()), default=0
    )
    opened_nested_zip = first_entry_offset > 0 and content.startswith(b"PK\x03\x04")
    return len(archive.comment) < comment_length or opened_nested_zip


def _extract_member(
    content: bytes, entry: str, filesystem: FileSystem, folder: str, filename: str
) -> None:
    temp_path = f"{folder}/.{filename}.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with (
        _open_archive(content) as archive,
        archive.open(entry) as source,
        filesystem.open_output_stream(temp_path, compression=None) as target,
    ):
        while chunk := source.read(CHUNK_BYTES):
            target.write(chunk)
    filesystem.move(temp_path, f"{folder}/{filename}")

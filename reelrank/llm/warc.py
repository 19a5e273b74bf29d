"""Read and write web pages as Zstandard-compressed WARC archives."""

import hashlib
import itertools
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.llm.batches import limit_arrow_batch_size
from reelrank.llm.corpus import id_column, sanitize_text
from reelrank.llm.files import make_file_namer, new_file, open_stream
from reelrank.llm.warc_format import (
    Record,
    WarcError,
    build_dictionary_frame,
    read_records,
    serialize_record,
)
from reelrank.operators.skew import lookup_join
from reelrank.session import get_shuffle_partitions
from reelrank.workspace import stored

# Below this size, a revisit reference takes more space than the payload it replaces.
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_DICTIONARY_BYTES = 1 << 15
_SAMPLE_BYTES = 1 << 20
_BATCH_BYTES = 1 << 23
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_warc(
    pages: DataFrame, output_dir: str, archive_bytes: int = 1 << 30
) -> DataFrame:
    """Write one WARC record per (page_id, url, html). Returns path and n_records per archive.

    Payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the page with the lowest id is a
    ``response`` and the others are ``revisit`` records that refer to it. Pages are only shuffled if
    there are too many duplicate payloads to broadcast their digests, in which case frequent
    payloads are salted across several tasks. Each task rolls over to a new archive after
    ``archive_bytes``. Each archive has a compression dictionary trained on its first megabyte.

    Null html becomes an empty payload and a null url becomes ``about:blank``. Duplicate rows are
    all written, with the same record type. A page with a null id can be a revisit but never the
    target of one. Empty input produces no files.
    """
    limit_arrow_batch_size(pages.sparkSession)
    get_path = make_file_namer(pages.sparkSession, output_dir, ".warc.zst")
    run_id = uuid.uuid4()
    date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        key_prefix = f"{TaskContext.get().partitionId()}/"
        records = (
            _build_page_record(row, run_id, f"{key_prefix}{n}", date)
            for n, row in enumerate(rows)
        )
        for file_idx in itertools.count():
            if not (
                sample := list(_take_bytes(records, min(_SAMPLE_BYTES, archive_bytes)))
            ):
                return
            n_records = _write_archive(
                get_path(file_idx), sample, records, archive_bytes
            )
            yield pa.record_batch(
                {"path": [get_path(file_idx)], "n_records": [n_records]}
            )

    return stored(
        _resolve_revisits(pages).mapInArrow(
            write_partition, "path string, n_records long"
        )
    )


def find_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc.zst`` file under ``input_dir``."""
    reader = spark.read.options(pathGlobFilter="*.warc.zst", recursiveFileLookup=True)
    return reader.format("binaryFile").load(input_dir).select("path")


def read_warc(archives: DataFrame, strict: bool = False) -> DataFrame:
    """Stream the records from the archive at each ``path``. Archives can be of any size.

    Returns path plus the offset, fields, http_fields, payload and error of ``warc_format.Record``.
    A record with an invalid header, length or digest has only its path, offset and ``error`` set,
    or fails the job if ``strict`` is true.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_stream(path) as archive:
                for records in _batch_records(read_records(archive)):
                    if strict and (
                        corrupt := next((rec for rec in records if rec.error), None)
                    ):
                        raise WarcError(
                            f"{path} at byte {corrupt.offset}: {corrupt.error}"
                        )
                    rows = [{"path": path, **vars(record)} for record in records]
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    paths = (
        archives.select("path")
        .dropna()
        .repartition(get_shuffle_partitions(archives.sparkSession))
    )
    return paths.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def extract_archived_pages(records: DataFrame) -> DataFrame:
    """Extract the pages written by ``write_warc`` from the output of ``read_warc``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. They are computed for a
    response and read from the headers for a revisit, whose ``refers_to`` is the id of the page that
    stores the payload.
    """
    fields = F.col("fields")
    is_revisit = fields["warc-type"] == "revisit"
    declared_size = F.col("http_fields")["content-length"].try_cast("long")
    declared_digest = F.substring_index(fields["warc-payload-digest"], ":", -1)
    return records.where(fields["warc-type"].isin("response", "revisit")).select(
        fields["page-id"].try_cast("long").alias("page_id"),
        F.when(is_revisit, declared_size)
        .otherwise(F.octet_length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].try_cast("long").alias("refers_to"),
        fields["warc-target-uri"].alias("url"),
        F.when(~is_revisit, F.col("payload").cast("string")).alias("html"),
    )


def _resolve_revisits(pages: DataFrame) -> DataFrame:
    """Return each page with its payload and, for revisits, the id of the ``original`` page."""
    payload = sanitize_text("html").cast("binary").alias("payload")
    payloads = pages.select(
        id_column("page_id"), sanitize_text("url").alias("url"), payload
    )
    payloads = payloads.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    duplicates = (
        payloads.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n_pages"))
        .where(F.col("n_pages") > 1)
    )
    joined = lookup_join(payloads, duplicates.drop("n_pages"), ["digest"], "left")
    original_id = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    return joined.select("page_id", "url", "payload", original_id.alias("original"))


def _build_page_record(page: dict, run_id: uuid.UUID, row_key: str, date: str) -> bytes:
    """Serialize a page as a response or revisit record.

    A response's record id is derived from its page id, so revisits can refer to it with no lookup.
    """
    page_id = page["page_id"]
    payload = page["payload"]
    original_id = page["original"]
    digest = hashlib.sha256(payload).hexdigest()
    is_revisit = original_id is not None

    def make_record_id(key: object) -> str:
        return f"<urn:uuid:{uuid.uuid5(run_id, f'{key} {digest}')}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(
            row_key if is_revisit or page_id is None else page_id
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original_id) if is_revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": original_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return serialize_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _write_archive(
    path: str, sample: list[bytes], records: Iterator[bytes], target_bytes: int
) -> int:
    """Write ``sample``, then ``records`` until the file reaches ``target_bytes``.

    Returns the number of records written.
    """
    dictionary = _train_dictionary(sample)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    with new_file(path) as file:
        if dictionary:
            file.write(build_dictionary_frame(dictionary))
        file.write(b"".join(map(compressor.compress, sample)))
        frames = _take_bytes(
            map(compressor.compress, records), target_bytes - file.tell()
        )
        return len(sample) + sum(1 for frame in frames if file.write(frame))


def _train_dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return None if the sample has too few records."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, sample, k=512, d=8)
    except zstandard.ZstdError:
        return None


def _take_bytes(chunks: Iterator[bytes], n_bytes: int) -> Iterator[bytes]:
    while n_bytes > 0 and (chunk := next(chunks, None)):
        n_bytes -= len(chunk)
        yield chunk


def _batch_records(records: Iterable[Record]) -> Iterator[list[Record]]:
    batch, n_bytes = [], 0
    for record in records:
        batch.append(record)
        n_bytes += len(record.payload or b"") + 1024
        if n_bytes >= _BATCH_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch

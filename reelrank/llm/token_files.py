"""Token ids stored as Arrow IPC files of fixed-length sequences, for memory-mapped random access.

Documents are packed contiguously and can span sequences. Each file has one row per sequence:

- ``input_ids``: a fixed-size list of uint16, or uint32 for a large vocabulary;
- ``attention_mask``: a fixed-size list of booleans, false for padding after the file's last token;
- ``documents``: the ``doc_id`` and ``end`` offset of each document that ends in the sequence.

All batches in a file except the last have the same row count, and the footer stores their offsets.
"""

import itertools
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import limit_arrow_batch_size, to_list_array, split_batches
from reelrank.llm.corpus import id_column, sanitize_text
from reelrank.llm.files import make_file_namer, new_file, open_file
from reelrank.llm.tokenizing import Encoder
from reelrank.operators.ordered import running_sum, scan_groups
from reelrank.session import get_shuffle_partitions
from reelrank.workspace import stored

_BATCH_SEQUENCES = 256
# Larger batches have a higher share of duplicate words, which are only encoded once.
_ENCODED_BYTES = 5 << 20


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and write the token ids in ``doc_id`` order.

    Documents are range-partitioned by id, with one file per shuffle partition. Returns a manifest
    with each file's ``path``, n_docs, n_tokens and ``start``, the total token count of all
    preceding files in path order.

    Null text produces only the end id. Duplicate rows are all written. Null ids sort last, and ties
    are broken by a hash of the text. Empty input produces no files.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    get_path = make_file_namer(spark, output_dir, ".arrow")
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    tokenizer_bc = spark.sparkContext.broadcast(
        {"json": Path(tokenizer_path).read_text("utf-8")}
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_batches(batches, _ENCODED_BYTES)
        if (first_batch := next(batches, None)) is None:
            return
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["json"], end_id)
        encoder = tokenizer_bc.value["encoder"]
        path = get_path(0)
        with new_file(path) as file:
            packer = _SequencePacker(file, encoder.dtype, sequence_length)
            for batch in itertools.chain([first_batch], batches):
                packer.add(batch["doc_id"], *encoder.encode(batch["text"]))
            packer.close()
        counts = {"n_docs": [packer.n_docs], "n_tokens": [packer.n_tokens]}
        yield pa.record_batch({"path": [path], **counts})

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    texts = docs.select(id_column(), sanitize_text().alias("text"))
    sorted_texts = texts.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(sort_keys)
    manifest = stored(
        sorted_texts.mapInArrow(
            write_partition, "path string, n_docs long, n_tokens long"
        )
    )
    tokenizer_bc.unpersist()
    end_offsets = scan_groups(
        manifest.withColumn("all", F.lit(True)),
        ["all"],
        ["path"],
        end=running_sum(F.col("n_tokens")),
    )
    return end_offsets.select(
        *manifest.columns, (F.col("end") - F.col("n_tokens")).alias("start")
    )


def read_token_files(manifest: DataFrame, with_ids: bool = True) -> DataFrame:
    """Read one row per document from the files in a ``write_token_files`` manifest.

    Returns doc_id, ``start`` (global token offset), n_tokens, ``ids_crc32`` (checksum of the token
    ids as little-endian uint32) and, if ``with_ids`` is true, the token ``ids``.
    """
    columns = ["doc_id", "start", "n_tokens", "ids_crc32"]

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            offset = entry["start"]
            with TokenFile(entry["path"]) as file:
                for doc_ids, ids, ends in file.documents():
                    lengths = np.diff(ends, prepend=0)
                    checksums = [
                        zlib.crc32(tokens)
                        for tokens in np.split(ids.astype("<u4"), ends[:-1])
                    ]
                    starts = offset + ends - lengths
                    result = pa.record_batch(
                        [doc_ids, starts, lengths, checksums], columns
                    )
                    if with_ids:
                        result = result.append_column(
                            "ids", to_list_array(ids.astype(np.int32), lengths)
                        )
                    offset += len(ids)
                    yield result

    schema = ", ".join(
        [*(f"{name} long" for name in columns), *["ids array<int>"] * with_ids]
    )
    repartitioned = manifest.select("path", "start").repartition(
        get_shuffle_partitions(manifest.sparkSession)
    )
    return repartitioned.mapInArrow(read_partition, schema)


class TokenFile:
    """Random-access reader for one token file, without Spark: ``ids, mask = TokenFile(path)[i]``.

    Both values are Arrow views of the memory-mapped file. ``ids.to_numpy()`` is also zero-copy.
    """

    def __init__(self, path: str):
        self._file = open_file(path)
        self._reader = pa.ipc.open_file(self._file)
        self._batch_rows, last_idx = (
            len(self._reader.get_batch(0)),
            self._reader.num_record_batches - 1,
        )
        self._n_sequences = last_idx * self._batch_rows + len(
            self._reader.get_batch(last_idx)
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self._file.close()

    def __len__(self) -> int:
        return self._n_sequences

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        batch_idx, row = divmod(range(len(self))[index], self._batch_rows)
        batch = self._reader.get_batch(batch_idx)
        return batch["input_ids"][row].values, batch["attention_mask"][row].values

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield batches of complete documents as (doc_ids, concatenated token ids, end offsets)."""
        pending: list[np.ndarray] = []
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            ids = batch["input_ids"].flatten().to_numpy()
            documents = batch["documents"]
            doc_ids, ends = documents.flatten().flatten()
            if len(doc_ids):
                rows = documents.value_parent_indices().to_numpy().astype(np.int64)
                ends = rows * batch["input_ids"].type.list_size + ends.to_numpy()
                doc_tokens = np.concatenate([*pending, ids[: ends[-1]]])
                yield doc_ids, doc_tokens, ends + sum(map(len, pending))
                pending, ids = [], ids[ends[-1] :]
            pending.append(ids)


class _SequencePacker:
    """Packs a stream of documents into fixed-length sequences, flushing each batch when full."""

    def __init__(self, file: pa.NativeFile, dtype: np.dtype, sequence_length: int):
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(dtype), sequence_length),
                "attention_mask": pa.list_(pa.bool_(), sequence_length),
                "documents": pa.list_(
                    pa.struct({"doc_id": pa.int64(), "end": pa.int32()})
                ),
            }
        )
        self._writer = pa.ipc.new_file(file, self._schema)
        self._length = sequence_length
        self._ids = np.empty(0, dtype)
        self._ends = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self.n_docs = self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        self.n_docs, self.n_tokens = self.n_docs + len(lengths), self.n_tokens + len(
            token_ids
        )
        self._ends = np.concatenate([self._ends, len(self._ids) + np.cumsum(lengths)])
        self._ids = np.concatenate([self._ids, token_ids])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        while len(self._ids) >= _BATCH_SEQUENCES * self._length:
            self._write(_BATCH_SEQUENCES * self._length)

    def close(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        self._writer.close()

    def _write(self, n_tokens: int) -> None:
        padded = np.pad(self._ids[:n_tokens], (0, -n_tokens % self._length))
        n_complete = int(np.searchsorted(self._ends, n_tokens, "right"))
        rows, last_positions = np.divmod(self._ends[:n_complete] - 1, self._length)
        doc_fields = [self._doc_ids[:n_complete], (last_positions + 1).astype(np.int32)]
        docs_per_row = np.bincount(rows, minlength=len(padded) // self._length)
        columns = [
            pa.FixedSizeListArray.from_arrays(padded, self._length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < n_tokens, self._length
            ),
            to_list_array(
                pa.StructArray.from_arrays(doc_fields, ["doc_id", "end"]), docs_per_row
            ),
        ]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._ends = self._ids[n_tokens:], self._ends[n_complete:] - n_tokens
        self._doc_ids = self._doc_ids[n_complete:]

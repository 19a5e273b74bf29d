"""Helpers for passing rows to NumPy and Arrow kernels in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelrank.llm.corpus import sanitize_text

# Kernels allocate several arrays with one entry per word. At this size they fit in the CPU cache.
_CHUNK_BYTES = 1 << 19
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 22


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MiB, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, and text data reaches Spark's default limit.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def make_text_udf(
    kernel: Callable[..., pa.Array | list], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` in chunks to a text column and any extra columns.

    The kernel takes Arrow arrays, the first of which holds the texts and has no nulls. It returns
    an array or a list with one value of the SQL type ``return_type`` per text.
    """
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for chunk in chunk_slices(columns[0]):
            values = kernel(*(column[chunk] for column in columns))
            is_list = isinstance(values, list)
            results.append(
                pa.array(values, arrow_type) if is_list else values.cast(arrow_type)
            )
        return pa.concat_arrays(results)

    udf = F.arrow_udf(apply_in_chunks, spark_type)
    return lambda text, *extra_cols: udf(sanitize_text(text), *extra_cols)


def chunk_slices(texts: pa.Array, n_bytes: int = _CHUNK_BYTES) -> list[slice]:
    """Return slices of ``texts`` that exceed ``n_bytes`` by at most their first text's size."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    return equal_key_slices(np.cumsum(sizes) // n_bytes)


def equal_key_slices(keys: np.ndarray) -> list[slice]:
    """Return one slice per run of consecutive equal keys."""
    change_points = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    bounds = [0, *change_points.tolist(), len(keys)] if len(keys) else []
    return [slice(start, end) for start, end in pairwise(bounds)]


def split_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``n_bytes`` in its ``text`` column."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"], n_bytes):
            yield batch[chunk]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by an integer ``key`` so that no key spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split a flat array into Arrow lists of the given sizes."""
    return pa.ListArray.from_arrays(offsets(sizes).astype(np.int32), values)


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack a flat array into Arrow binaries, with ``sizes`` giving the element count of each."""
    buffers = [
        None,
        pa.py_buffer(offsets(sizes) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given consecutive group sizes."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)

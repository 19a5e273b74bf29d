"""Joins and shuffles for skewed data, where a few hot keys may hold a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from reelrank.session import (
    get_broadcast_threshold,
    rows_per_task,
    get_shuffle_partitions,
    get_rows_per_task,
)
from reelrank.workspace import checkpointed, materialize_with_metrics

# Caps the broadcast list of salted keys. Any key beyond the cap is joined unsalted, and holds under
# 1/100,000 of the rows.
MAX_SALTED_KEYS = 100_000

# Hot key detection samples about this many rows per task's worth of input.
_SAMPLES_PER_TASK = 200
# Salted keys can hash to the same partition, so each is sized this many times smaller than a task.
_SPLITS_PER_TASK = 4
_SALT_COLUMN = "_salt"
_SPLITS_COLUMN = "_splits"
_WORD_BYTES = 8
# Per-row hash table overhead: a copy of the key, lengths and pointers.
_HASH_ENTRY_BYTES = 40


class Lookup:
    """A lookup table with few rows per key, materialized and sized once, for joins to skewed facts.

    A small table is broadcast, so the facts are not shuffled. Otherwise a shuffle join is used with
    the hot keys salted. Detecting hot keys takes an extra scan of the facts' keys, so materialize
    expensive facts first. Either way, the result is the same as a regular join.
    """

    def __init__(self, rows: DataFrame):
        self._rows, self._is_small = _checkpoint_and_measure(rows)

    def join(
        self, facts: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``facts``, as the left side, to this table.

        ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        """
        if self._is_small:
            return facts.join(F.broadcast(self._rows), list(keys), how)
        salting = Salting(_estimate_key_counts(facts, keys), keys)
        return salting.join(salting.split(facts), self._rows, how)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``facts`` to a single-use ``Lookup``."""
    return Lookup(lookup).join(facts, keys, how)


def repartition_with_salt(
    rows: DataFrame, keys: Sequence[str], sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys``, salting hot keys across multiple partitions.

    The partition count scales with the row count, so the data each task groups or sorts stays
    bounded. Key counts are sampled from ``rows``, or from ``sized_like`` if given: a DataFrame with
    the same keys that is cheaper to scan, or that reflects the size after a later expansion.
    """
    salting = Salting(
        _estimate_key_counts(rows if sized_like is None else sized_like, keys), keys
    )
    n_partitions = max(get_shuffle_partitions(rows.sparkSession), salting.n_tasks)
    return salting.spread(rows, n_partitions).drop(_SALT_COLUMN)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if they fit the broadcast threshold.

    Intended for joins without hot keys. Spark would switch to a broadcast join on its own only
    after it had started shuffling the other side.
    """
    rows, is_small = _checkpoint_and_measure(rows)
    return F.broadcast(rows) if is_small else rows


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df`` if it can be broadcast; otherwise return them unfiltered.

    The broadcast join drops unmatched rows on the map side, ahead of the next shuffle. With more
    keys the filter would need a shuffle itself, so it is skipped. ``keys_df`` should be cheap to
    scan.
    """
    return (
        rows.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
        if fits_broadcast(keys_df)
        else rows
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated hash table size of ``rows`` fits the broadcast threshold."""
    return rows.agg(_hash_table_bytes(rows)).first()[0] <= get_broadcast_threshold(
        rows.sparkSession
    )


def numeric_rows_fit_broadcast(rows: DataFrame, n_rows: int) -> bool:
    """Check ``fits_broadcast`` without a scan, given at most ``n_rows`` rows of numeric columns."""
    row_bytes = _WORD_BYTES * (1 + len(rows.columns)) + _HASH_ENTRY_BYTES
    return n_rows * row_bytes <= get_broadcast_threshold(rows.sparkSession)


class Salting:
    """Salts every hot key, meaning any key with more rows than one task should process.

    ``key_counts`` holds the key columns and each key's row count as ``count``. If there are no hot
    keys, salting adds nothing to the query plan.

    Attributes:
        join_keys: The columns to partition or join on after ``split``.
        n_keys: The number of keys in ``key_counts``.
        n_tasks: The recommended number of tasks for the rows.
    """

    def __init__(self, key_counts: DataFrame, keys: Sequence[str]):
        count = F.col("count")
        key_counts, metrics = materialize_with_metrics(
            key_counts, n_keys=F.count("*"), n_rows=F.sum(count), largest=F.max(count)
        )
        n_rows = metrics.n_rows or 1
        task_capacity = get_rows_per_task(key_counts.sparkSession, n_rows)
        self.n_keys = metrics.n_keys
        self.n_tasks = math.ceil(n_rows / task_capacity)
        self._keys = list(keys)
        self._hot = None
        self.join_keys = list(keys)
        if (metrics.largest or 0) > task_capacity:
            n_splits = F.ceil(count * _SPLITS_PER_TASK / task_capacity).alias(
                _SPLITS_COLUMN
            )
            hot_keys = (
                key_counts.filter(count > task_capacity)
                .orderBy(count.desc())
                .limit(MAX_SALTED_KEYS)
            )
            self._hot = F.broadcast(checkpointed(hot_keys.select(*keys, n_splits)))
            self.join_keys.append(_SALT_COLUMN)

    def split(self, facts: DataFrame) -> DataFrame:
        """Assign each row a salt that is deterministic across task retries.

        Null keys never match in a join, so those rows can be spread across all partitions.
        """
        if self._hot is None:
            return facts
        hashable_cols = [name for name, dtype in facts.dtypes if "map<" not in dtype]
        row_hash = F.xxhash64(F.spark_partition_id(), *hashable_cols)
        has_null_key = F.array_max(F.array(*map(F.isnull, self._keys)))
        salt = F.when(has_null_key, row_hash).otherwise(
            F.pmod(row_hash, _SPLITS_COLUMN)
        )
        return (
            self._with_splits(facts).withColumn(_SALT_COLUMN, salt).drop(_SPLITS_COLUMN)
        )

    def spread(self, facts: DataFrame, n_partitions: int) -> DataFrame:
        """Salt the facts and repartition them by the salted key."""
        return self.split(facts).repartition(n_partitions, *self.join_keys)

    def join(
        self,
        salted_facts: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        hint: str = "merge",
    ) -> DataFrame:
        """Join the output of ``split`` to ``lookup``, replicating lookup rows once per salt."""
        if self._hot is not None:
            all_salts = F.explode(F.sequence(F.lit(0), F.col(_SPLITS_COLUMN) - 1))
            lookup = (
                self._with_splits(lookup)
                .withColumn(_SALT_COLUMN, all_salts)
                .drop(_SPLITS_COLUMN)
            )
        return salted_facts.join(lookup.hint(hint), self.join_keys, how).drop(
            _SALT_COLUMN
        )

    def _with_splits(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._hot, self._keys, "left").fillna(1, [_SPLITS_COLUMN])


def _estimate_key_counts(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate row counts of frequent keys from a sample. Exact counts would shuffle every key."""
    fraction = min(_SAMPLES_PER_TASK / rows_per_task(facts.sparkSession), 1.0)
    sampled = facts.select(*keys).sample(fraction, seed=1)
    return sampled.groupBy(*keys).agg((F.count("*") / fraction).alias("count"))


def _checkpoint_and_measure(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint ``rows`` and return them with whether they fit the broadcast threshold."""
    rows, metrics = materialize_with_metrics(rows, n_bytes=_hash_table_bytes(rows))
    return rows, metrics.n_bytes <= get_broadcast_threshold(rows.sparkSession)


def _hash_table_bytes(rows: DataFrame) -> Column:
    value_bytes = sum(
        _estimate_bytes(F.col(field.name), field.dataType) for field in rows.schema
    )
    return F.coalesce(F.sum(value_bytes + _WORD_BYTES + _HASH_ENTRY_BYTES), F.lit(0))


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value in Spark's row format."""
    word_bytes = F.lit(_WORD_BYTES).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value,
            word_bytes,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        payload_bytes = _estimate_bytes(
            F.map_keys(value), ArrayType(data_type.keyType)
        ) + _estimate_bytes(F.map_values(value), ArrayType(data_type.valueType))
    else:
        return word_bytes
    return F.coalesce(payload_bytes + word_bytes, word_bytes)

"""Versioned Parquet tables with atomic writes.

Each write goes to a new numbered subdirectory and is committed once Spark adds the ``_SUCCESS``
marker. Readers therefore never see partial writes, and output from interrupted jobs is ignored. A
write can have a label, such as a batch id, to make it idempotent. The label is part of the
directory name, so it is committed atomically with the data, and a write whose label is already
committed is skipped.

This module never deletes files and supports only one writer per table at a time.
"""

import functools
import logging
import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from reelrank.operators.skew import broadcast_if_small
from reelrank.sources.paths import list_child_names, is_file

log = logging.getLogger(__name__)

# Write modes: full overwrite, append, or upsert by key.
_KIND_FULL = "full"
_KIND_APPEND = "added"
KIND_UPSERT = "changed"

_LABEL_PATTERN = "[A-Za-z0-9_.-]*"
_VERSION_FOLDER_PATTERN = re.compile(
    f"(?P<number>[0-9]+)-(?P<kind>[a-z]+)-[0-9a-f]+-(?P<label>{_LABEL_PATTERN})"
)
TOMBSTONE_COLUMN = "_removed"
_SORTED_PAGE_ROWS = 500


class TableVersion(NamedTuple):
    """Metadata for a single write to a table."""

    number: int
    kind: str
    label: str
    path: str


class FolderTable:
    """A directory-backed table. If given a ``schema``, it reads as empty before the first write.

    Attributes:
        sorted_by: Column to sort each file by, enabling data skipping for filters on that column.
        after_write: Callback invoked after each completed write.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema) if schema else None
        self._known_finished: set[TableVersion] = set()
        self.sorted_by: str | None = None
        self.after_write: Callable[[], None] = lambda: None

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        versions = self.live_versions()
        if _has_upserts(versions):
            raise ValueError(
                f"{self.path} has upserts and must be read as a KeyedTable"
            )
        return self._scan(versions, self._schema)

    def written_as(self, label: str) -> DataFrame:
        """Return the rows written with ``label``, even if that version has been superseded."""
        return self._scan(self.versions(label), self._schema)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows to the table."""
        self._commit(self._writer(df), _KIND_APPEND, label)

    def insert_missing(self, df: DataFrame, key: str) -> None:
        """Insert rows with new keys, without updating any. ``df`` must have one row per key."""
        self.append(df.join(self.read().select(key), key, "left_anti"))

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``df``, which may be derived from this same table."""
        self._commit(self._writer(df), _KIND_FULL, label)

    def replace_files(self, writer: DataFrameWriter, label: str = "") -> str:
        """Overwrite the table using ``writer``, in any format, and return the version's path."""
        return self._commit(writer, _KIND_FULL, label)

    def compact(self) -> str:
        """Compact the table into a single plain Parquet directory and return its path."""
        if [version.kind for version in self.live_versions()] != [_KIND_FULL]:
            self.replace(self.read())
        return self.live_versions()[0].path

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return any(map(self._is_finished, reversed(self._attempts())))

    def versions(self, label: str | None = None) -> list[TableVersion]:
        """Return the committed versions, oldest first, optionally filtered by label."""
        attempts = [
            version for version in self._attempts() if label in (None, version.label)
        ]
        return list(filter(self._is_finished, attempts))

    def live_versions(self) -> list[TableVersion]:
        """Return the latest full version and all later ones. Older data files may be expired."""
        live = []
        for version in filter(self._is_finished, reversed(self._attempts())):
            live.append(version)
            if version.kind == _KIND_FULL:
                break
        self._known_finished = set(live[1:])
        return live[::-1]

    def _attempts(self) -> list[TableVersion]:
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch, list_child_names(self.spark, self.path)
        )
        return sorted(
            TableVersion(
                int(match["number"]),
                match["kind"],
                match["label"],
                f"{self.path}/{match[0]}",
            )
            for match in matches
            if match
        )

    def _is_finished(self, version: TableVersion) -> bool:
        return version in self._known_finished or is_file(
            self.spark, f"{version.path}/_SUCCESS"
        )

    def _writer(self, df: DataFrame, *extra_cols: Column) -> DataFrameWriter:
        """Build a writer that casts ``df`` to the table schema and drops its other columns."""
        self._schema = self._schema or df.schema
        columns = [F.col(field.name).cast(field.dataType) for field in self._schema]
        df = df.select(*columns, *extra_cols)
        if not self.sorted_by:
            return df.write.format("parquet")
        writer = df.sortWithinPartitions(self.sorted_by).write.format("parquet")
        return writer.option("parquet.page.row.count.limit", _SORTED_PAGE_ROWS)

    def _commit(self, writer: DataFrameWriter, kind: str, label: str) -> str:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label may hold letters, digits, '_', '.' and '-': {label!r}"
            )
        if label and (committed := self.versions(label)):
            log.info("skipping a write that has finished before: %s", committed[0].path)
            self.after_write()
            return committed[0].path
        version_no = (
            max((attempt.number for attempt in self._attempts()), default=0) + 1
        )
        version_path = (
            f"{self.path}/{version_no:08d}-{kind}-{uuid.uuid4().hex[:8]}-{label}"
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            version_path
        )
        log.info("wrote %s", version_path)
        self.after_write()
        return version_path

    def _scan(
        self, versions: Sequence[TableVersion], schema: StructType | None
    ) -> DataFrame:
        if versions:
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            return reader.parquet(*[version.path for version in versions])
        if schema is None:
            raise FileNotFoundError(f"no finished write in {self.path}")
        # The optimizer treats limit(0) as an empty relation and prunes joins and unions with it.
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self.spark.range(1).select(*null_cols).limit(0)


class KeyedTable(FolderTable):
    """A merge-on-read table that supports upserts by key without rewriting other rows.

    Reads filter out rows superseded by a later upsert. There are usually few upserted keys, so most
    of the table is not shuffled. To keep that set small, an upsert triggers compaction when there
    are more than ``max_versions`` live versions. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        max_versions: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.max_versions = max_versions

    def read(
        self, only: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the current rows, optionally restricted to the keys in ``only``.

        ``only`` contains some or all of the key columns. ``where`` is pushed down to every version
        before merging, so if it matches a row it must also match that row's updates and tombstones.
        """
        versions = self.live_versions()
        needs_merge = _has_upserts(versions)
        df = (
            self._scan_by_write(versions)
            if needs_merge
            else self._scan(versions, self._schema)
        )
        if where is not None:
            df = df.filter(where)
        if only is not None and versions:
            df = df.join(broadcast_if_small(only), only.columns, "left_semi")
        if needs_merge:
            df = self._current(df, versions)
        return df.select(*self._schema.names)

    def upsert(
        self, df: DataFrame, label: str = "", removed: Column | bool = False
    ) -> None:
        """Replace all existing rows for each key in ``df`` with the new rows.

        Rows where ``removed`` is true are tombstones. A key with only tombstones is deleted.
        """
        self._commit(
            self._writer(df, F.lit(removed).alias(TOMBSTONE_COLUMN)), KIND_UPSERT, label
        )
        if len(self.live_versions()) > self.max_versions:
            self.compact()

    def _scan_by_write(self, versions: Sequence[TableVersion]) -> DataFrame:
        schema = StructType(
            [*self._schema, StructField(TOMBSTONE_COLUMN, BooleanType())]
        )
        scans = [self._scan([version], schema) for version in versions] or [
            self._scan([], schema)
        ]
        numbered_dfs = [
            df.withColumn("write_no", F.lit(i)) for i, df in enumerate(scans, start=1)
        ]
        return functools.reduce(DataFrame.union, numbered_dfs)

    def _current(self, df: DataFrame, versions: Sequence[TableVersion]) -> DataFrame:
        """Drop tombstones and rows superseded by a later upsert."""
        write_no = F.col("write_no")
        upsert_nos = [
            i
            for i, version in enumerate(versions[1:], start=2)
            if version.kind == KIND_UPSERT
        ]
        if upsert_nos:
            upserted_df = df.filter(write_no.isin(upsert_nos))
            latest_df = upserted_df.groupBy(*self.key).agg(
                F.max(write_no).alias("_newest")
            )
            df = df.join(latest_df, self.key, "left").filter(
                write_no >= F.zeroifnull("_newest")
            )
        return df.filter(~F.col(TOMBSTONE_COLUMN).eqNullSafe(True))


def _has_upserts(versions: Sequence[TableVersion]) -> bool:
    return any(version.kind == KIND_UPSERT for version in versions)

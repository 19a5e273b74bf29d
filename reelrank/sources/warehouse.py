"""The shared warehouse directory, where jobs write tables for downstream jobs to read.

::

    staging/movies          one record per movie
    staging/mean_ratings    one mean rating per movie
    serving/catalog         one row per rated movie and genre; queried by searches
    quarantine/<name>       input rows rejected by a job
    reports/<name>, models/<name>, streams/<name>, exports/<name>
"""

import hashlib
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from reelrank.errors import RejectedRowsError
from reelrank.sources.paths import list_child_names, create_marker_file, qualify_path
from reelrank.sources.routines import define_routines
from reelrank.sources.schemas import (
    SERVING_SCHEMA,
    STAGED_MEANS_SCHEMA,
    STAGED_MOVIES_SCHEMA,
)
from reelrank.sources.sql_names import create_database, register_table
from reelrank.sources.tables import FolderTable, KeyedTable
from reelrank.workspace import materialize_with_metrics, new_scratch_path

log = logging.getLogger(__name__)


class StagingTable(KeyedTable):
    """A table with one row per movie, tagged with the ``load_no`` that ingested it (default 1)."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, f"{schema}, load_no INT", ["movie_id"])

    def read(
        self, only: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        return super().read(only, where).drop("load_no")

    def read_with_loads(self) -> DataFrame:
        """Return the current rows, including ``load_no``."""
        return super().read().fillna(1, ["load_no"])

    def written_as(self, label: str) -> DataFrame:
        return super().written_as(label).drop("load_no")

    def compact(self) -> str:
        return self.replace_files(self._writer(self.read_with_loads()))

    def _writer(self, df: DataFrame, *extra_cols: Column) -> DataFrameWriter:
        with_load_no = (
            df if "load_no" in df.columns else df.withColumn("load_no", F.lit(1))
        )
        return super()._writer(with_load_no, *extra_cols)


class Warehouse:
    """The tables under ``folder``, which defaults to a new directory in the shared scratch space.

    ``name`` is the prefix of the databases created by ``register``. By default it is derived from
    the directory path, so that multiple warehouses can share one Spark catalog.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, name: str | None = None
    ):
        self.spark = spark
        self.folder = qualify_path(
            spark, folder or new_scratch_path(spark, "warehouse")
        )
        self.name = (
            name or f"reelrank_{hashlib.sha256(self.folder.encode()).hexdigest()[:10]}"
        )
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(f"not a plain database name: {name!r}")
        self.movies = StagingTable(
            spark, self.path("staging/movies"), STAGED_MOVIES_SCHEMA
        )
        self.means = StagingTable(
            spark, self.path("staging/mean_ratings"), STAGED_MEANS_SCHEMA
        )
        self.catalog = self.keyed_table("serving/catalog", SERVING_SCHEMA, ["movie_id"])
        for table in (self.movies, self.means, self.catalog):
            table.after_write = partial(self._refresh_names, table)

    def path(self, name: str) -> str:
        """Return the path of a table or directory in this warehouse."""
        return f"{self.folder}/{name}"

    def table(self, name: str, schema: str | None = None) -> FolderTable:
        """Return a table that supports overwrites and appends."""
        return FolderTable(self.spark, self.path(name), schema)

    def keyed_table(self, name: str, schema: str, key: Sequence[str]) -> KeyedTable:
        """Return a table that also supports upserts."""
        return KeyedTable(self.spark, self.path(name), schema, key)

    def built_catalog(self) -> DataFrame:
        """Read the serving table, raising if it does not exist (e.g. due to a mistyped path)."""
        if not self.catalog.exists():
            raise FileNotFoundError(f"no catalog has been built in {self.folder}")
        return self.catalog.read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the persisted rows."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def set_aside(
        self, name: str, rejected_df: DataFrame, strict: bool = False
    ) -> DataFrame:
        """Write rejected rows to ``quarantine/<name>`` and return the persisted rows.

        In ``strict`` mode nothing is written, and any rejected row raises ``RejectedRowsError``.
        """
        if strict:
            if sample := rejected_df.take(1):
                raise RejectedRowsError(
                    f"strict load stopped at {name}: {sample[0].asDict()}"
                )
            return rejected_df.limit(0)
        table_name = f"quarantine/{name}"
        rejected_df, metrics = materialize_with_metrics(
            rejected_df, partial(self.publish, table_name), n_rows=F.count("*")
        )
        if metrics.n_rows:
            log.warning("set aside in %s: %d", self.path(table_name), metrics.n_rows)
        return rejected_df

    def register(self) -> dict[str, str]:
        """Register the staging and serving tables and the search functions in the Spark catalog.

        Creates the ``<name>_staging`` and ``<name>_serving`` databases if needed and registers the
        three tables, which are refreshed after every later write. The serving database also gets
        the ``rated_films`` and ``all_genres`` functions. The directories remain the source of
        truth, so a warehouse also works without a metastore.

        Returns:
            A mapping from each table's short name to its fully qualified name.
        """
        create_marker_file(self.spark, self.path(f"sql_names/{self.name}"))
        for layer in ("staging", "serving"):
            create_database(self.spark, f"{self.name}_{layer}", self.path(layer))
        qualified_names = {}
        for table in (self.movies, self.means, self.catalog):
            name = _sql_name(self.name, table)
            register_table(table, name)
            qualified_names[name.partition(".")[2]] = name
        define_routines(self.spark, qualified_names["catalog"], f"{self.name}_serving")
        return qualified_names

    def _refresh_names(self, table: KeyedTable) -> None:
        """Refresh the table's catalog entry under every prefix registered for this warehouse."""
        for prefix in list_child_names(self.spark, self.path("sql_names")):
            if prefix.isidentifier() and self.spark.catalog.tableExists(
                _sql_name(prefix, table)
            ):
                register_table(table, _sql_name(prefix, table))


def _sql_name(prefix: str, table: FolderTable) -> str:
    layer, short_name = table.path.split("/")[-2:]
    return f"{prefix}_{layer}.{short_name}"

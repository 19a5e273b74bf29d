"""Base class for streaming jobs: storage layout, query startup and checkpoint recovery."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelrank.session import (
    get_min_backlog_batches,
    session_settings,
    get_shuffle_partitions,
)
from reelrank.sources.streams import stream_table
from reelrank.sources.tables import FolderTable, KeyedTable
from reelrank.sources.warehouse import Warehouse
from reelrank.workspace import checkpointed

# State grows with the number of movies or requests, so use RocksDB unless the session overrides it.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Data skipping on timestamp filters works with this type, but not with Spark's default (INT96).
_PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}
# Adaptive query execution is disabled in the stream's session, but the batch writes benefit from it.
_BATCH_SETTINGS = _PARQUET_TIMESTAMP_SETTINGS | {"spark.sql.adaptive.enabled": "true"}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under a warehouse's ``streams/<name>``.

    On restart, Spark replays any batch that was in progress. To keep writes idempotent, each one
    carries the batch's label, and a table skips labels it has already committed. A table that is
    computed from another table's pre-batch state is written first.

    These jobs accept arbitrarily late data, so none uses a watermark. History is either small per
    key and kept in streaming state, or read back from the tables that the job already writes.

    Attributes:
        name: The job's folder under ``streams``.
        inputs: The input tables passed to ``transform`` as streams.
        keeps_state: Whether ``transform`` is stateful.
    """

    name: ClassVar[str]
    inputs: ClassVar[tuple[str, ...]] = ("ratings",)
    keeps_state: ClassVar[bool] = False

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.folder = warehouse.path(f"streams/{self.name}")

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan. Only filters and projections here are pushed down to the scan."""
        (stream,) = streams
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch of new and updated rows from ``transform`` to the tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def run(self, data_dir: str, every: str | None = None) -> DataFrame:
        """Process the data added to ``data_dir`` since the last run and return the result.

        If ``every`` is set to a trigger interval such as ``"1 minute"``, the job runs until stopped.
        """
        batches = 1 if every else get_min_backlog_batches(self.spark)
        streams = [self.open_stream(data_dir, table, batches) for table in self.inputs]
        self.process(*streams, every=every)
        return self.read()

    def open_stream(self, data_dir: str, table: str, batches: int) -> DataFrame:
        """Open one of the job's input tables as a stream."""
        return stream_table(
            self.spark, data_dir, table, f"{self.folder}/landing/{table}", batches
        )

    def process(self, *streams: DataFrame, every: str | None = None) -> None:
        """Start the query and block until it terminates."""
        query = self.start(*streams, every=every)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on any streams, with trigger interval ``every`` or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        # The number of state partitions is fixed on the first run, so override the default of 200.
        settings["spark.sql.shuffle.partitions"] = str(
            get_shuffle_partitions(self.spark)
        )
        with session_settings(self.spark, settings):
            return (
                self.transform(*streams)
                .writeStream.outputMode("update")
                .foreachBatch(self._write_labelled)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def table(self, name: str, schema: str) -> FolderTable:
        """Return a table in this job's folder."""
        return FolderTable(self.spark, f"{self.folder}/{name}", schema)

    def keyed_table(self, name: str, schema: str, key: Sequence[str]) -> KeyedTable:
        """Return a table in this job's folder that supports lookups and upserts by key."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key)

    def _write_labelled(self, batch: DataFrame, batch_id: int) -> None:
        # A write runs in the session of the DataFrame its plan starts from, so configure both.
        with (
            session_settings(self.spark, _PARQUET_TIMESTAMP_SETTINGS),
            session_settings(batch.sparkSession, _BATCH_SETTINGS),
        ):
            # State is updated only when the batch is evaluated, so materialize it fully and exactly
            # once, even if the tables then skip it as a replay.
            self.write_batch(
                checkpointed(batch) if self.keeps_state else batch, f"batch{batch_id}"
            )

"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import queue
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import islice

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from reelrank.session import is_local, session_settings

_OBSERVATION_WAIT_SECONDS = 3
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where a temporary directory is visible to every
    task.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="reelrank-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitions and their order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, **options: str | int) -> DataFrame:
    """Write ``rows`` to Parquet with the given writer ``options`` and read them back.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer accurate size
    statistics, which suits large results that are read several times.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes an action's shuffle files as soon as it ends.

    Otherwise they remain until garbage collection and accumulate across successive steps.
    """
    return session_settings(spark, {_SHUFFLE_CLEANUP_KEY: "true"})


def materialize_with_metrics(
    rows: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = checkpointed,
    **aggregates: Column,
) -> tuple[DataFrame, Row]:
    """Materialize ``rows`` with ``keep`` and compute the named aggregates in the same pass.

    Spark reports observed metrics through its event queue, which lags or drops events under
    load. If the metrics time out, they are recomputed from the materialized DataFrame.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    observation = Observation()
    metrics_queue = queue.SimpleQueue()
    materialized_df = keep(rows.observe(observation, *agg_exprs))
    threading.Thread(
        target=lambda: metrics_queue.put(observation.get), daemon=True
    ).start()
    try:
        return materialized_df, Row(
            **metrics_queue.get(timeout=_OBSERVATION_WAIT_SECONDS)
        )
    except queue.Empty:
        return materialized_df, materialized_df.agg(*agg_exprs).first()


def iter_row_batches(rows: DataFrame, size: int) -> Iterator[list[Row]]:
    """Yield batches of at most ``size`` rows, each to be inlined as literals in one query plan."""
    row_iter = rows.toLocalIterator()
    while batch := list(islice(row_iter, size)):
        yield batch

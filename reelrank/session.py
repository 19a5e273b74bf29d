"""SparkSession setup for the CLI, and accessors for the session settings the library uses."""

import contextlib
import math
from collections.abc import Iterator

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.reelrank.broadcastBytes"
ROWS_PER_TASK_KEY = "spark.reelrank.rowsPerTask"
BACKLOG_BATCHES_KEY = "spark.reelrank.backlogBatches"
BATCH_BYTES_KEY = "spark.reelrank.batchBytes"

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterations and micro-batches repeat their plans. These settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the call site of every expression would double the calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Below this row count, task startup overhead outweighs the processing time.
_MIN_ROWS_PER_TASK = 50_000


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. A cluster supplies its own sizing and checkpoint directory."""
    builder = SparkSession.builder.appName("reelrank")
    builder = builder.config(map=_SESSION_SETTINGS | (settings or {}))
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark):
        spark.conf.set("spark.sql.shuffle.partitions", get_shuffle_partitions(spark))
    return spark


@contextlib.contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows with the same key that one task may process."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "1000000"))


def get_rows_per_task(spark: SparkSession, n_rows: float) -> int:
    """Return how many of ``n_rows`` one task can process without becoming a straggler."""
    rows_per_core = math.ceil(n_rows / spark.sparkContext.defaultParallelism)
    return min(rows_per_task(spark), max(rows_per_core, _MIN_ROWS_PER_TASK))


def get_min_backlog_batches(spark: SparkSession) -> int:
    """Return the minimum number of micro-batches per backlog, so a failure replays only one."""
    return int(spark.conf.get(BACKLOG_BATCHES_KEY, "3"))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch. Defaults to one file split per core."""
    return int(
        spark.conf.get(
            BATCH_BYTES_KEY, str(spark.sparkContext.defaultParallelism << 27)
        )
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or one per core if unset."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured) if configured else spark.sparkContext.defaultParallelism

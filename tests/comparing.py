"""Helpers for comparing a job's output with a DuckDB query over the same tables."""

import contextlib
import io
import json
import math
import tempfile
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.inputs import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the input tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the query, ignoring order."""
    assert_same_table(df.toArrow(), run_sql(data_dir, sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, with a tolerance on doubles for summation order."""
    assert _column_types(actual) == _column_types(expected)
    is_double = {field.name: field.type == pa.float64() for field in actual.schema}
    columns = sorted(actual.column_names, key=lambda name: (is_double[name], name))
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for got, wanted in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        assert all(map(_values_match, got, wanted)), f"{columns}: {got} is not {wanted}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextlib.contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Collect task metrics for the enclosed block from a Spark event log.

    ``read`` and ``written`` count input and output rows. ``most_shuffled`` is the maximum number of
    shuffle records read by a single task, and ``shuffled`` is the total over all tasks.
    ``shuffle_bytes`` is the shuffle write size, and ``result_bytes`` is the size of the task results
    sent to the driver.
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    counts = Counter()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield counts
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            if metrics := event.get("Task Metrics"):
                counts["read"] += metrics["Input Metrics"]["Records Read"]
                counts["written"] += metrics["Output Metrics"]["Records Written"]
                shuffle_records = metrics["Shuffle Read Metrics"]["Total Records Read"]
                counts["most_shuffled"] = max(counts["most_shuffled"], shuffle_records)
                counts["shuffled"] += shuffle_records
                counts["shuffle_bytes"] += metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                counts["result_bytes"] += metrics["Result Size"]


def _column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type).split("[")[0] for field in table.schema}


def _sorted_rows(table: pa.Table, columns: list[str]) -> zip:
    ordered = table.select(columns).sort_by([(name, "ascending") for name in columns])
    arrays = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in ordered.columns
    ]
    return zip(*[array.to_pylist() for array in arrays])


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

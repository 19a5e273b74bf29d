import os
import threading
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from reelrank.session import (
    BROADCAST_BYTES_KEY,
    ROWS_PER_TASK_KEY,
    build_session,
    session_settings,
)
from reelrank.sources.warehouse import Warehouse
from tests.samples import make_edge_case_tables, write_tables

# Spark aborts a stage after four consecutive failed attempts.
LOSSES = 3


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a session in a time zone far from UTC to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force large-scale code paths on small inputs: no broadcasts, salted keys, many partitions."""
    settings = {
        BROADCAST_BYTES_KEY: "0",
        ROWS_PER_TASK_KEY: "40",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def losing_shuffle_output(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output_periodically():
        for _ in range(LOSSES):
            if not stop_event.wait(0.6):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=drop_shuffle_output_periodically)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path) -> str:
    """Return an output directory for a job's tables."""
    return str(tmp_path / "out")


@pytest.fixture
def warehouse(spark, out) -> Warehouse:
    """Return a warehouse rooted at ``out``."""
    return Warehouse(spark, out)

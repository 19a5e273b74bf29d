"""Tests for materializing intermediate results and collecting metrics during the write."""

import threading

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from reelrank import workspace
from reelrank.workspace import checkpointed, materialize_with_metrics, stored
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize("keep", [checkpointed, stored])
@pytest.mark.parametrize(("n_rows", "highest"), [(0, None), (5, 4)])
def test_metrics_are_collected_during_materialization(spark, keep, n_rows, highest):
    df = spark.range(100).filter(F.col("id") < n_rows).distinct()
    materialized_df, metrics = materialize_with_metrics(
        df, keep, n_rows=F.count("*"), highest=F.max("id")
    )
    assert (metrics.n_rows, metrics.highest) == tuple(metrics) == (n_rows, highest)
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(df)


def test_metrics_are_recomputed_when_observation_times_out(spark, monkeypatch):
    unblock_event = threading.Event()
    monkeypatch.setattr(Observation, "get", property(lambda _: unblock_event.wait()))
    monkeypatch.setattr(workspace, "_OBSERVATION_WAIT_SECONDS", 0.01)
    _, metrics = materialize_with_metrics(spark.range(5), total=F.sum("id"))
    unblock_event.set()
    assert metrics.total == 10

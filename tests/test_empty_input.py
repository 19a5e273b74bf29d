"""Tests that jobs succeed when all input tables are empty."""

import pytest

from reelrank.cli.jobs import JOB_PACKAGES, discover_jobs

JOBS = [
    job
    for package in JOB_PACKAGES
    if package != "inspection"
    for job in discover_jobs(package)
]
FIXED_ROW_COUNTS = {
    "export_ranking_csv": 1,
    "rebuild_row_counts": 10,
    "vote_arrival_delays": 7,
}


@pytest.mark.parametrize("job", JOBS)
def test_job_handles_empty_input(spark, empty_dir, job):
    assert len(job(spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(job.__name__, 0)

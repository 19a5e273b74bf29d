"""Tests that jobs recover from lost shuffle output, as happens after an executor failure."""

import pytest

from reelrank.graph.duckdb_sql import REPUTATION_SCORES
from reelrank.graph.scores import reputation_weighted_ratings
from reelrank.maintenance.changes import movie_version_history
from reelrank.maintenance.duckdb_sql import VERSION_HISTORY
from reelrank.plans.catalog import catalog_surrogate_ids
from reelrank.plans.duckdb_sql import CATALOG_WITH_IDS
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (catalog_surrogate_ids, CATALOG_WITH_IDS),
        (movie_version_history, VERSION_HISTORY),
        (reputation_weighted_ratings, REPUTATION_SCORES),
    ],
    ids=["numbering", "running values", "salted iterations"],
)
@pytest.mark.usefixtures("as_if_large", "losing_shuffle_output")
def test_recomputed_stages_produce_same_result(spark, awkward_dir, job, sql):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, sql)

"""Skew tests: with broadcasts disabled, no single task may receive a whole group of duplicates."""

import pytest

from reelrank.llm.near_duplicates import cluster_near_duplicates
from reelrank.llm.repeated_passages import remove_repeated_passages
from reelrank.llm.warc import extract_archived_pages, read_warc, write_warc
from tests.comparing import rows_moved, collect_sorted_rows
from tests.llm.samples import documents, generate_text

pytestmark = pytest.mark.usefixtures("as_if_large")

N_COPIES = 1500


@pytest.fixture
def copies(spark):
    return documents(
        spark,
        [generate_text(50, "copied")] * N_COPIES + [generate_text(50, "other")],
        partitions=5,
    )


def test_duplicate_clustering_is_spread_across_tasks(spark, copies):
    with rows_moved(spark) as metrics:
        component_ids = collect_sorted_rows(
            cluster_near_duplicates(copies), "component_id"
        )
    assert component_ids == [(0,)] * N_COPIES + [(N_COPIES,)]
    assert metrics["most_shuffled"] < N_COPIES * 2 / 3


def test_repeated_passage_removal_is_spread_across_tasks(spark, copies):
    with rows_moved(spark) as metrics:
        rows = collect_sorted_rows(
            remove_repeated_passages(copies, part_docs=20), "doc_id", "text"
        )
    assert [doc_id for doc_id, text in rows if text] == [0, N_COPIES]
    assert metrics["most_shuffled"] < N_COPIES * 2 / 3


def test_warc_revisit_writes_are_spread_across_tasks(spark, copies, out):
    pages_df = copies.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    with rows_moved(spark) as metrics:
        archives = write_warc(pages_df, out)
    original_ids = collect_sorted_rows(
        extract_archived_pages(read_warc(archives)), "refers_to"
    )
    assert original_ids == [(None,)] * 2 + [(0,)] * (N_COPIES - 1)
    assert metrics["most_shuffled"] < N_COPIES * 2 / 3

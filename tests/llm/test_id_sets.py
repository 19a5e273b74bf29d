import pytest
from pyspark.sql import functions as F

from reelrank.llm.id_sets import IdSet
from reelrank.session import BROADCAST_BYTES_KEY, session_settings
from tests.comparing import get_physical_plan, collect_sorted_rows

MEMBER_IDS = [-(2**63), -65, -1, 0, 31, 63, 64, 2**63 - 1]
NON_MEMBER_IDS = [-(2**63) + 1, -64, -2, 1, 32, 62, 127, 128, 2**63 - 2]


@pytest.mark.parametrize("limit", ["0", "10000"])
def test_membership_is_exact_at_bitmap_word_boundaries(spark, limit):
    ids_df = spark.createDataFrame(
        [(n,) for n in [*MEMBER_IDS, 0, None]], "doc_id long"
    )
    rows = [("x", 7, n) for n in [None, *MEMBER_IDS, *NON_MEMBER_IDS] * 2]
    docs_df = spark.createDataFrame(rows, "bits string, word_no int, doc_id long")
    with session_settings(spark, {BROADCAST_BYTES_KEY: limit}):
        id_set = IdSet(ids_df)
    assert collect_sorted_rows(id_set.keep(docs_df)) == [
        ("x", 7, n) for n in sorted(MEMBER_IDS * 2)
    ]
    assert collect_sorted_rows(id_set.drop(docs_df)) == [
        ("x", 7, n) for n in [None, None, *sorted(NON_MEMBER_IDS * 2)]
    ]


def test_empty_set_drops_nothing(spark):
    docs_df = spark.range(3).toDF("doc_id")
    empty_set = IdSet(docs_df.filter("doc_id < 0"))
    assert (empty_set.keep(docs_df).count(), empty_set.drop(docs_df).count()) == (0, 3)


@pytest.mark.parametrize("step, is_broadcast", [(2, True), (64, False)])
def test_broadcasts_only_when_bitmap_fits_size_limit(spark, step, is_broadcast):
    ids_df = spark.range(10_000).select((F.col("id") * step).alias("doc_id"))
    with session_settings(spark, {BROADCAST_BYTES_KEY: "30000"}):
        filtered_df = IdSet(ids_df).keep(spark.range(640).toDF("doc_id"))
    assert ("BroadcastHashJoin" in get_physical_plan(filtered_df)) == is_broadcast
    assert filtered_df.count() == 640 // step

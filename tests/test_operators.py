import itertools
import math
import random
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelrank.operators.components import connected_components
from reelrank.operators.cooccurrence import (
    compute_audience_overlaps,
    compute_item_stats,
)
from reelrank.operators.minhash import find_likely_overlaps
from reelrank.operators.ordered import (
    as_of_join,
    lead,
    group_sum,
    latest,
    with_row_number,
    with_group_row_number,
    lag,
    running_sum,
    scan_groups,
    top_n,
)
from reelrank.operators.skew import (
    Salting,
    fits_broadcast,
    lookup_join,
    prefilter_by_keys,
)
from reelrank.operators.unseen import get_top_unseen
from reelrank.session import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY, session_settings
from tests.comparing import get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")
few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture
def skewed(spark):
    """Return 1,000 rows, about two thirds of which share the hot key 5."""
    key = F.when(F.col("id") % 3 > 0, 5).otherwise(F.col("id") % 50)
    return spark.range(1000).select(key.alias("key"), "id")


@few_examples
@given(st.lists(st.sampled_from([0, 1, 1, 1, 1, 2, 3]), max_size=60))
def test_scan_groups_matches_native_window_functions(spark, keys):
    df = spark.createDataFrame(list(enumerate(keys)), "id BIGINT, key BIGINT")
    value = F.col("id")
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy(value.desc())
    multiple_of_7 = F.when(value % 7 == 0, value)
    actual_df = scan_groups(
        df,
        ["key"],
        [value.desc()],
        so_far=running_sum(value),
        total=group_sum(value),
        before=lag(value),
        after=lead(value),
        last_seventh=latest(multiple_of_7),
    )
    expected_df = df.select(
        "*",
        F.sum(value).over(ordered_window),
        F.sum(value).over(group_window),
        F.lag(value).over(ordered_window),
        F.lead(value).over(ordered_window),
        F.last(multiple_of_7, ignorenulls=True).over(ordered_window),
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_as_of_join_picks_latest_state_at_or_before_fact_time(spark):
    states = [
        (1, None, 9, "first"),
        (1, 22, 2, "winner"),
        (1, 22, 1, "loser"),
        (2, 30, 1, "late"),
    ]
    states = spark.createDataFrame(
        states, "key BIGINT, time BIGINT, tie BIGINT, name STRING"
    )
    facts = spark.range(150).select(
        (F.col("id") % 3).alias("key"), F.col("id").alias("time")
    )

    def get_expected_row(time):
        names = [
            None,
            "first" if time < 22 else "winner",
            None if time < 30 else "late",
        ]
        return time % 3, time, names[time % 3]

    joined_df = as_of_join(facts, states, ["key"], ["time", "tie"], "name")
    assert collect_sorted_rows(joined_df) == sorted(map(get_expected_row, range(150)))


def test_row_numbers_are_ordered_across_partitions(skewed):
    result_df = with_row_number(skewed, [F.desc("id")])
    assert result_df.rdd.getNumPartitions() > 1
    numbered_ids = [(row.row_no, row.id) for row in result_df.collect()]
    assert numbered_ids == [(n, 1000 - n) for n in range(1, 1001)]


def test_group_row_number_matches_native_window_on_skewed_data(skewed):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    result_df = with_group_row_number(skewed, ["key"], [F.desc("id")], "place")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        skewed.withColumn("place", row_number)
    )


@pytest.mark.parametrize("n", [3, 70])
def test_top_unseen_finds_movies_on_any_page(spark, n):
    movie_ids = range(300)
    unseen_by_user = [
        movie_ids,
        range(1, 300, 2),
        [61, 62, 63],
        [63, 64, 65],
        [0, 128, 299],
        [299],
        [],
    ]
    seen = [
        (user, m)
        for user, unseen in enumerate(unseen_by_user)
        for m in movie_ids
        if m not in unseen
    ]
    picks_df = get_top_unseen(
        spark.range(300).selectExpr("'A' AS genre_key", "id AS movie_id"),
        ["movie_id"],
        spark.createDataFrame(seen, "user_id BIGINT, movie_id BIGINT"),
        spark.range(len(unseen_by_user)).selectExpr(
            "id AS user_id", "'A' AS genre_key"
        ),
        n,
    )
    assert collect_sorted_rows(picks_df, "user_id", "pick", "movie_id") == [
        (user, *pick)
        for user, unseen in enumerate(unseen_by_user)
        for pick in enumerate(unseen[:n], start=1)
    ]


@pytest.mark.parametrize("n", [-1, 0, 3, 1000, 1001, None])
def test_top_n_below_and_above_map_side_limit(spark, n):
    df = spark.range(2400).withColumn("key", F.col("id") % 2)
    expected = [(i, i % 2, i // 2 + 1) for i in range(2400) if n is None or i // 2 < n]
    assert collect_sorted_rows(top_n(df, ["key"], ["id"], n)) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    facts_df = skewed.union(spark.range(100).select(F.lit(None), "id"))
    lookup_rows = [(5, "a"), (5, "b"), (6, "c"), (None, "d")]
    lookup_df = spark.createDataFrame(lookup_rows, "key BIGINT, value STRING")
    salted_df = lookup_join(facts_df, lookup_df, ["key"], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", [5, None])
def test_salting_bounds_rows_per_join_key(skewed, hot_key):
    skewed = skewed.replace({5: hot_key}, subset="key")
    salting = Salting(skewed.groupBy("key").count(), ["key"])
    key_counts_df = salting.split(skewed).groupBy(*salting.join_keys).count()
    assert key_counts_df.agg(F.max("count")).first()[0] < 80


def test_key_is_salted_if_it_would_cause_a_straggler_task(spark):
    if spark.sparkContext.defaultParallelism < 2:
        pytest.skip("needs two cores")
    uniform_counts = spark.range(1000).select(
        F.col("id").alias("key"), F.lit(100).alias("count")
    )
    skewed_counts = uniform_counts.union(spark.createDataFrame([(-1, 900_000)]))
    with session_settings(spark, {ROWS_PER_TASK_KEY: "1000000"}):
        assert Salting(uniform_counts, ["key"]).join_keys == ["key"]
        assert Salting(skewed_counts, ["key"]).join_keys != ["key"]


def test_prefilter_applies_only_when_keys_fit_broadcast(spark, skewed):
    keys_df = spark.range(3)
    assert prefilter_by_keys(skewed, keys_df).count() == 1000
    with session_settings(spark, {BROADCAST_BYTES_KEY: "5000"}):
        assert collect_sorted_rows(prefilter_by_keys(skewed, keys_df), "id") == [
            (0,),
            (1,),
            (2,),
        ]


def test_broadcast_decision_uses_measured_size(spark, skewed):
    narrow_df = spark.range(10).toDF("key")
    wide_df = narrow_df.withColumn("texts", F.array(F.repeat(F.lit("x"), 1000)))
    with session_settings(spark, {BROADCAST_BYTES_KEY: "5000"}):
        assert fits_broadcast(narrow_df) and not fits_broadcast(wide_df)
        assert "_salt" not in get_physical_plan(lookup_join(skewed, narrow_df, ["key"]))
        assert "_salt" in get_physical_plan(lookup_join(skewed, wide_df, ["key"]))


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(60), 60)
    star = [(150, leaf) for leaf in range(100, 150)]
    cycle = [(200, 201), (201, 202), (202, 200), (201, 200)]
    edges = [*itertools.pairwise(chain), *star, *cycle, (9, 9)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    )
    nodes = [*range(60), *range(100, 151), 200, 201, 202]
    assert collect_sorted_rows(components_df) == [
        (node, node // 100 * 100) for node in nodes
    ]


def test_overlaps_match_brute_force_with_hot_items_and_dense_users(spark):
    rng = random.Random(2)
    weights = defaultdict(dict)
    for user, item in itertools.product(range(120), range(50)):
        if user < 2 or rng.random() < (0.8 if item < 3 else 0.05):
            weights[item][user] = rng.choice([-1.0, 0.5, 3.0, 5.0])
    votes_df = spark.createDataFrame(
        [
            (user, item, weights[item][user])
            for item in weights
            for user in weights[item]
        ],
        "user_id BIGINT, item BIGINT, weight DOUBLE",
    )
    items_df = compute_item_stats(votes_df).withColumn(
        "min_common", 3 + F.col("item") % 2
    )

    expected = []
    for a, b in itertools.combinations(range(50), 2):
        common_users = weights[a].keys() & weights[b].keys()
        if len(common_users) >= 3 + max(a % 2, b % 2):
            dot = sum(weights[a][user] * weights[b][user] for user in common_users)
            norm_product = math.hypot(*weights[a].values()) * math.hypot(
                *weights[b].values()
            )
            expected.append(
                (a, b, len(common_users), pytest.approx(dot / norm_product))
            )
    overlaps_df = compute_audience_overlaps(votes_df, items_df)
    assert (
        collect_sorted_rows(overlaps_df, "item_a", "item_b", "n_common", "cosine")
        == expected
    )


def test_top_overlaps_match_brute_force_with_hot_items_dense_users_and_ties(spark):
    rng = random.Random(3)
    users = [-(2**63), 2**63 - 1, *range(-59, 59)]
    weights = defaultdict(dict)
    for (user_index, user), item in itertools.product(enumerate(users), range(40)):
        if user_index < 3 or rng.random() < (0.8 if item < 3 else 0.05):
            weights[item][user] = rng.choice([-1.0, 0.5, 3.0, 5.0])
    weights |= {duplicate_item: weights[39] for duplicate_item in range(40, 60)}
    votes_df = spark.createDataFrame(
        [
            (user, item, weights[item][user])
            for item in weights
            for user in weights[item]
        ],
        "user_id BIGINT, item BIGINT, weight DOUBLE",
    )
    items_df = (
        compute_item_stats(votes_df)
        .filter("item != 5")
        .withColumn("min_common", F.lit(3))
    )
    del weights[5]

    expected = defaultdict(list)
    for a, b in itertools.permutations(weights, 2):
        common_users = weights[a].keys() & weights[b].keys()
        dot = sum(weights[a][user] * weights[b][user] for user in common_users)
        norm_product = math.hypot(*weights[a].values()) * math.hypot(
            *weights[b].values()
        )
        expected[a].append((-round(dot / norm_product, 6), b, len(common_users)))
    actual = defaultdict(list)
    for pair in compute_audience_overlaps(votes_df, items_df, best=2).collect():
        actual[pair.item_a].append((-round(pair.cosine, 6), pair.item_b, pair.n_common))
    assert {a: sorted(actual[a])[:2] for a in actual} == {
        a: sorted(expected[a])[:2] for a in expected
    }
    # At most 2 candidates from each of the 4 blocks plus the 3 hot items, despite a 20-way top tie.
    assert len(actual[39]) <= 11


def test_minhash_pairs_all_items_with_identical_audiences_across_split_buckets(spark):
    votes_df = spark.range(300).selectExpr("id % 12 AS user_id", "id DIV 12 AS item")
    overlaps_df = find_likely_overlaps(votes_df, min_overlap=0.6, min_audience=3)
    pairs = itertools.combinations(range(25), 2)
    assert collect_sorted_rows(overlaps_df, "item_a", "item_b", "n_common") == [
        (a, b, 12) for a, b in pairs
    ]

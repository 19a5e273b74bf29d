import random
from collections import Counter, defaultdict

import pytest

from reelrank.llm.mixing import MixConfig, build_mix, plan_mix
from reelrank.llm.queries import plan_source_mix
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.samples import split_words

SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes: dict) -> dict:
    """Cap sources over their limit and redistribute the remaining budget until all fit."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while weights:
        shares = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        if not (
            over_cap := [
                source for source in shares if shares[source] > 2 * sizes[source]
            ]
        ):
            return targets | shares
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets


def make_skewed_rows(n_rows: int) -> list[tuple]:
    rng = random.Random(4)
    sources = [None, "", "B", "a", "\uffff", "😀", *["hot"] * 6]
    rows = [
        (n, "w " * rng.choice([0, 1, 5, 40]), rng.choice(sources))
        for n in range(n_rows)
    ]
    return [*rows, (-1, None, "wordless"), (-2, "w " * 500, "single")]


def test_targets_are_redistributed_and_met_within_half_a_document(spark, tmp_path):
    rows = make_skewed_rows(10_000)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(sizes)
    plan_df = plan_source_mix(spark, str(tmp_path))
    assert "Python" not in get_physical_plan(plan_df)
    plan_rows = plan_df.collect()
    max_doc_sizes = defaultdict(int)
    assert len(plan_rows) == len(rows)
    for row in plan_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name] / 2 + 1e-6
        for name in sizes
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    docs_df = spark.createDataFrame(
        [(n, "w " * (1 + n % 2 * 30), "a") for n in range(8000)], SCHEMA
    )
    rates = (
        plan_mix(docs_df, MixConfig(volume=0.3)).groupBy("size").avg("copies").collect()
    )
    assert [rate for _, rate in rates] == pytest.approx([0.3, 0.3], abs=0.025)


def test_mix_depends_on_seed_but_not_on_partitioning(spark, request):
    docs_df = spark.createDataFrame(make_skewed_rows(400), SCHEMA)
    baseline = collect_sorted_rows(plan_mix(docs_df), "doc_id", "copies")
    assert (
        collect_sorted_rows(plan_mix(docs_df, MixConfig(seed=1)), "doc_id", "copies")
        != baseline
    )
    request.getfixturevalue("as_if_large")
    assert (
        collect_sorted_rows(plan_mix(docs_df.repartition(7)), "doc_id", "copies")
        == baseline
    )


def test_upsamples_rows_using_explicit_source_weights(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, "d", "y"),
        (3, "e", None),
    ]
    mix_df = build_mix(
        spark.createDataFrame(rows, SCHEMA), MixConfig({"x": 1}, volume=9, max_copies=3)
    )
    assert collect_sorted_rows(mix_df) == [(None, "c", "x")] * 3 + [(1, "a b", "x")] * 6

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelrank.llm.minhash import ExactTest, MinHashConfig, SequentialTest
from reelrank.llm.near_duplicates import cluster_near_duplicates, remove_near_duplicates
from reelrank.llm.queries import group_near_duplicates
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    edited,
    generate_text,
    read_table_rows,
    split_words,
)


def brute_force_clusters(texts: dict, shingle_words: int) -> list[tuple]:
    shingles, component = {}, {doc_id: doc_id for doc_id in texts}
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }
    for left, right in itertools.combinations(texts, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted([component[left], component[right]])
            component = {
                n: low if label == high else label for n, label in component.items()
            }
    return sorted((n, len(shingles[n]), component[n], n == component[n]) for n in texts)


def test_sample_corpus_matches_brute_force(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    assert collect_sorted_rows(
        group_near_duplicates(spark, small_dir)
    ) == brute_force_clusters(texts, 2)


def test_thresholds_chains_and_edge_cases_match_brute_force(spark):
    words = [f"w{n}" for n in range(400)]
    chain = [" ".join(words[n : n + 100]) for n in range(100, 200, 10)]
    at_threshold = [" ".join(words[:size]) for size in (11, 9, 7)]
    texts = [*chain[::2], *chain[1::2], *at_threshold, *EDGE_CASE_TEXTS * 2]
    texts += ["ONE", "É", "é", "a b", "b a"]
    result_df = cluster_near_duplicates(
        documents(spark, texts), MinHashConfig(shingle_words=2)
    )
    assert collect_sorted_rows(result_df) == brute_force_clusters(
        dict(enumerate(texts)), 2
    )


def test_hot_bucket_split_across_tiles_matches_brute_force(spark, as_if_large):
    base = generate_text(100, "base")
    texts = [edited(base, n % 9, n) for n in range(8, 150)]
    texts += [edited(texts[n], 2, "twin") for n in range(0, 140, 9)]
    expected = brute_force_clusters(dict(enumerate(texts)), 2)
    assert 5 < len({row[2] for row in expected}) < 100
    result_df = cluster_near_duplicates(
        documents(spark, texts), MinHashConfig(2), block_docs=6
    )
    assert collect_sorted_rows(result_df) == expected


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(200, 1)
    rows = [(3, text), (3, text), (4, edited(text, 1, 1)), (5, edited(text, 12, 2))]
    rows += [(None, text), (None, text), (6, None), (7, None)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").select(
        "text", "doc_id"
    )
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (None,),
        (3,),
        (5,),
        (6,),
        (7,),
    ]


@pytest.mark.parametrize("miss_probability", [0.1, 1e-6])
def test_pruning_false_negative_rate_at_threshold_is_bounded(miss_probability):
    batch_pmf = [math.comb(32, m) * 0.8**m * 0.2 ** (32 - m) for m in range(33)]
    probabilities = np.ones(1)
    for min_matches in MinHashConfig(
        miss_probability=miss_probability
    ).fewest_agreements():
        probabilities = np.convolve(probabilities, batch_pmf)
        probabilities[:min_matches] = 0
    assert 0 < 1 - probabilities.sum() <= miss_probability / 2


def test_signatures_keep_similar_pairs_and_prune_dissimilar_pairs():
    config = MinHashConfig(shingle_words=1)
    base = " ".join(f"w{n}" for n in range(90))
    similar, dissimilar = (
        [edited(base, n_edits, n) for n in range(300)] for n_edits in (10, 35)
    )
    texts = pa.array([base, *similar, *dissimilar])
    pruner = SequentialTest(config.shingle_sets(texts), config.fewest_agreements())
    assert pruner.survivors(0, np.arange(1, 601)).tolist() == list(range(1, 301))
    base_buckets, *other_buckets = (
        config.sketches(texts[:301]).field("buckets").to_pylist()
    )
    collision_rates = [
        len(set(base_buckets) & set(buckets)) / config.n_bands
        for buckets in other_buckets
    ]
    assert min(collision_rates) > 0 and np.mean(collision_rates) == pytest.approx(
        0.8**5, abs=0.03
    )


@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=8),
    st.integers(1, 99),
)
def test_diffs_from_majority_set_give_exact_jaccard_similarity(sets, threshold_pct):
    verifier = ExactTest(
        [np.array(sorted(shingles), np.uint64) for shingles in sets], threshold_pct
    )
    for index, left in enumerate(sets):
        is_similar = [
            100 * len(left & right) >= threshold_pct * len(left | right)
            for right in sets
        ]
        assert verifier.confirmed(index, np.arange(len(sets))).tolist() == [
            *np.flatnonzero(is_similar)
        ]

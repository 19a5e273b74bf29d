import math
from collections import Counter

import numpy as np
import pytest

from reelrank.llm.decontamination import decontaminate, find_leaks
from reelrank.llm.queries import flag_benchmark_leaks
from reelrank.llm.wand import BlockMaxIndex
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    edited,
    generate_text,
    read_table_rows,
)

BENCHMARK_ITEMS = [
    f"{generate_text(12 + n % 30, n)}? {generate_text(6, -n - 1)}." for n in range(60)
]


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def collect_leaks(spark, texts, items_df) -> dict[int, list]:
    leaks_df = find_leaks(documents(spark, texts), items_df)
    return {row.key.doc_id: row.leaks for row in leaks_df.collect()}


@pytest.mark.parametrize("block", [1, 4, 64])
def test_index_returns_exactly_the_items_above_threshold(block):
    rng = np.random.default_rng(block)
    impacts = rng.random((30, 300)) ** 4 * (rng.random((30, 300)) < rng.random((30, 1)))
    terms, items = np.nonzero(impacts)
    index = BlockMaxIndex(terms * 7919 - 99, items, impacts[terms, items], block)
    for threshold in rng.random(60) * 3 + 0.01:
        query = rng.choice(40, rng.integers(1, 20), replace=False)
        scores = impacts[query[query < 30]].sum(axis=0)
        _, known_terms = index.look_up(query * 7919 - 99)
        expected = {item: scores[item] for item in np.flatnonzero(scores >= threshold)}
        assert dict(index.search(known_terms.tolist(), threshold)) == pytest.approx(
            expected
        )


def test_finds_items_at_any_offset_and_in_any_shard(spark, as_if_large):
    texts = [
        f"{generate_text(n * 7, 'a')} {item} {generate_text(n * 3, 'b')}"
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    leaks = collect_leaks(
        spark,
        texts + [generate_text(5000, "clean"), *EDGE_CASE_TEXTS],
        benchmark(spark, BENCHMARK_ITEMS),
    )
    assert leaks.keys() == set(range(len(BENCHMARK_ITEMS)))
    for doc_id, (leak,) in leaks.items():
        assert (leak.item_id, leak.question_overlap, leak.answer_overlap) == (
            doc_id,
            1,
            1,
        )
        assert leak.first_word == doc_id * 7 and leak.score == pytest.approx(1)


def test_flags_modified_and_partial_items_but_not_short_phrases(spark):
    words = BENCHMARK_ITEMS[29].split()
    long_item = generate_text(900, "long")
    texts = [
        "!! ".join(words).upper(),
        edited(BENCHMARK_ITEMS[29], 5, 1),
        " ".join(words[5:19]),
        " ".join(long_item.split()[400:430]),
        " ".join(words[:7]),
        " ".join(reversed(words)),
    ]
    assert collect_leaks(
        spark, texts, benchmark(spark, [*BENCHMARK_ITEMS, long_item])
    ).keys() == {0, 1, 2, 3}


def test_score_is_bm25_normalized_by_item_self_score(spark):
    items = [
        f"{generate_text(8, 'shared')} {generate_text(10 + n, n)} a b c a b c"
        for n in range(5)
    ]
    text = " ".join(items[2].split()[:15])

    def count_trigrams(text):
        words = text.split()
        return Counter(zip(words, words[1:], words[2:]))

    item_counts = [count_trigrams(item) for item in items]
    length_ratio = (
        item_counts[2].total()
        * len(items)
        / sum(counts.total() for counts in item_counts)
    )

    def bm25_weight(term):
        doc_freq = sum(term in counts for counts in item_counts)
        term_freq = item_counts[2][term]
        idf = math.log(1 + (len(items) - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * length_ratio))

    ((leak,),) = collect_leaks(spark, [text], benchmark(spark, items)).values()
    assert leak.score == pytest.approx(
        sum(map(bm25_weight, count_trigrams(text)))
        / sum(map(bm25_weight, item_counts[2]))
    )


def test_question_and_answer_columns_are_verified_separately(spark):
    question = generate_text(10, "q")
    answer = generate_text(10, "a")
    rows = [(None, question, answer)] * 2 + [(2, None, None), (3, "too short", None)]
    items_df = spark.createDataFrame(
        rows, "item_id long, question string, answer string"
    )
    leaks = collect_leaks(spark, [question, answer, "too short"], items_df)
    assert {doc_id: leak[2:4] for doc_id, (leak,) in leaks.items()} == {
        0: (1, 0),
        1: (0, 1),
    }


def test_empty_benchmark_removes_nothing(spark):
    assert (
        decontaminate(
            documents(spark, BENCHMARK_ITEMS[:3]), benchmark(spark, [])
        ).count()
        == 3
    )


def test_flags_sample_documents_containing_benchmark_items(spark, medium_dir):
    items = read_table_rows(medium_dir, "benchmark")
    rows = by_id(flag_benchmark_leaks(spark, medium_dir))
    verbatim_ids = {
        doc["doc_id"]
        for doc in read_table_rows(medium_dir, "documents")
        if any(item["text"] in doc["text"] for item in items)
    }
    flagged_ids = {doc_id for doc_id, row in rows.items() if row.contaminated}
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )

import random
import tracemalloc
from collections import defaultdict

import pyarrow as pa
import pytest

from reelrank.llm.queries import cut_repeated_passages
from reelrank.llm.repeated_passages import remove_repeated_passages
from reelrank.llm.suffixes import SparseSuffixes
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    by_id,
    documents,
    edited,
    generate_text,
    read_table_rows,
    split_words,
)


def assert_equals_brute_force(rows: dict, texts: dict, min_words: int) -> None:
    """Assert that the output text and spans match a brute-force lookup of every word n-gram."""
    ngrams, doc_ids_by_ngram = {}, defaultdict(set)
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        ngrams[doc_id] = list(zip(*(words[n:] for n in range(min_words))))
        for ngram in ngrams[doc_id]:
            doc_ids_by_ngram[ngram].add(doc_id)
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        repeated, removed, spans = set(), set(), rows[doc_id].spans
        for start, ngram in enumerate(ngrams[doc_id]):
            positions = range(start, start + min_words)
            repeated.update(positions if len(doc_ids_by_ngram[ngram]) > 1 else ())
            removed.update(positions if min(doc_ids_by_ngram[ngram]) < doc_id else ())
        remaining_words = [
            word for n, word in enumerate(split_words(text)) if n not in removed
        ]
        assert split_words(rows[doc_id].text) == remaining_words
        repeated_words = [
            word for n, word in enumerate(split_words(text)) if n in repeated
        ]
        assert [
            word for span in spans for word in split_words(text[span.start : span.end])
        ] == repeated_words
        assert sum(span.n_words for span in spans if span.removed) == len(removed)


def test_sample_corpus_matches_brute_force(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    rows = by_id(cut_repeated_passages(spark, small_dir))
    assert_equals_brute_force(rows, texts, 50)
    assert any(row.removed_words for row in rows.values())


@pytest.mark.parametrize("part_docs", [500, 3])
def test_short_ngrams_with_small_vocabulary_match_brute_force(spark, part_docs):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("aAbé", k=rng.randrange(60))) for _ in range(60)]
    texts += ["b " * 40, "x " + "b " * 9, "y z " * 30, *EDGE_CASE_TEXTS]
    result = remove_repeated_passages(documents(spark, texts), 8, 3, part_docs)
    assert_equals_brute_force(by_id(result), dict(enumerate(texts)), 8)


def test_removes_frequent_passage_exactly_without_broadcasts(spark, as_if_large):
    passage = generate_text(50, "common")
    short_passage = generate_text(49, "short")
    texts = [
        f"{generate_text(n, n)} own{n} {passage}\nmid{n} {short_passage} end{n}"
        for n in range(40)
    ]
    texts += [edited(generate_text(200, "long"), 2, n) for n in range(10)]
    rows = by_id(remove_repeated_passages(documents(spark, texts), part_docs=4))
    assert_equals_brute_force(rows, dict(enumerate(texts)), 50)
    assert passage in rows[0].text and short_passage in rows[1].text


def test_long_run_of_one_word_yields_one_suffix_with_bounded_memory():
    suffixes = SparseSuffixes(50, 16)
    texts = pa.array(["b " * 200_000])
    shared_seeds = [
        {"seed": seed, "n_parts": 1} for seed in suffixes.seeds(texts)[0].as_py()
    ]
    batch = pa.record_batch(
        {"doc_id": [1], "text": texts, "text_hash": [1], "shared": [shared_seeds]}
    )
    tracemalloc.start()
    (positions,) = suffixes.retained(batch)["places"]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(positions) == 200_000 - 49 and peak_bytes < 60e6

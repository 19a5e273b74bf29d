import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from reelrank.llm.batches import chunk_slices, rebatch_by_key
from reelrank.llm.words import split_alphanumeric, split_on_whitespace
from tests.llm.samples import ascii_lower, split_words


@given(st.lists(st.text("aAé\x00 \n\u00a0", max_size=40), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokens = split_on_whitespace(pa.array(texts, pa.string()))
    expected = [split_words(ascii_lower(text)) for text in texts]
    assert tokens.counts.tolist() == [len(words) for words in expected]
    pairs = set(
        zip(tokens.hashes.tolist(), (word for words in expected for word in words))
    )
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


def test_split_alphanumeric_ignores_unicode_case_and_punctuation():
    tokens = split_alphanumeric(pa.array(["«Élan», DIT-il… 42!", "élan dit il 42"]))
    assert tokens.hashes[:4].tolist() == tokens.hashes[4:].tolist()


def test_ngram_hashes_depend_on_word_order():
    ngrams = split_on_whitespace(pa.array(["a b c b a a b c"])).grams(3).tolist()
    assert len(ngrams) == 6 and ngrams[0] == ngrams[5] and len(set(ngrams)) == 5


def test_chunks_cover_all_texts_within_size_limit():
    texts = pa.array(["x" * size for size in (5, 0, 30, 4, 4, 4, 4, 4)])
    chunks = [texts[chunk_slice].to_pylist() for chunk_slice in chunk_slices(texts, 10)]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(len("".join(chunk[1:])) <= 10 for chunk in chunks)


@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_no_key_spans_two_batches(keys, batch_size):
    keys = np.array(sorted(keys), np.int64)
    batches = [
        pa.record_batch({"key": keys[i : i + batch_size]})
        for i in range(0, len(keys), batch_size)
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == keys.tolist()
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))

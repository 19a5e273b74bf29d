"""Benchmark decontamination: detection of training documents that leak test items.

Items are indexed with BM25, using word trigrams as terms. Each passage of each document is a query
that retrieves all items scoring above a threshold. Each hit is then verified by how much of the
item's question and answer the passages contain. Matching ignores case and punctuation.

Spark computes the weights over all items. The index is broadcast in shards sized to the broadcast
threshold, and the corpus is scanned once per shard and never shuffled.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import (
    to_list_array,
    positions_in_groups,
    equal_key_slices,
    make_text_udf,
)
from reelrank.llm.corpus import id_column, row_key, sanitize_text
from reelrank.llm.wand import BlockMaxIndex
from reelrank.llm.words import split_alphanumeric
from reelrank.operators.skew import broadcast_if_small
from reelrank.session import get_broadcast_threshold
from reelrank.workspace import materialize_with_metrics, stored

NGRAM_SIZE = 3
# Passages are sliding windows with this stride, in words, and a length of twice the stride.
PASSAGE_STRIDE = 64

LEAKS_TYPE = (
    "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double, "
    "n_words: long, first_word: long>>"
)
_K1, _B = 1.2, 0.75
# A passage can hold only part of a long item, so scores are normalized by at most this many terms.
_FULL_SCORE_TERMS = 50
_INDEX_BYTES_PER_TERM = 16
_MIN_SHARD_TERMS = 1000
# Matches everything before the last line or sentence of an item.
_ANSWER_PREFIX_PATTERN = r"(?s)^.*(?:[.?!:]\s|\n)(?=[^\p{L}\p{N}]*+[\p{L}\p{N}])"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for leak detection. An item's word matches if any n-gram containing it matches.

    Attributes:
        min_score: Minimum BM25 score for a passage to retrieve an item, as a fraction of the score
            of the item's own text.
        min_overlap: Minimum fraction of the question's words, or of the answer's, that must match.
        min_words: Minimum total number of matched words, so that common phrases are not flagged.
        min_run: Number of consecutive matched words that counts as a leak regardless of overlap.
    """

    min_score: float = 0.15
    min_overlap: float = 0.6
    min_words: int = 8
    min_run: int = 13


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the ``key`` (see ``row_key``) and ``leaks`` of each document that leaks an item.

    Each leak holds the item_id, the best passage score, the question and answer overlaps, the
    number of matched words, and the position of the first matched word in the document.

    ``benchmark`` has an item_id and either ``question`` and ``answer``, or a ``text`` whose last
    sentence or line is treated as the answer. Null texts are treated as empty. Items with fewer
    than ``rule.min_words`` words never match. Duplicate rows count once, and IDs may be null.
    """
    items, n_terms = _compute_bm25_weights(benchmark)
    terms_per_shard = (
        get_broadcast_threshold(docs.sparkSession) // _INDEX_BYTES_PER_TERM
    )
    n_shards = math.ceil(n_terms / max(terms_per_shard, _MIN_SHARD_TERMS))
    leak_dfs = [_explode_leaks(docs.limit(0), F.array().cast(LEAKS_TYPE))]
    for shard_id in range(n_shards):
        if shard := items.filter(F.pmod("item", F.lit(n_shards)) == shard_id).toArrow():
            leak_dfs.append(_find_shard_leaks(docs, shard.sort_by("item"), rule))
    leaks = F.sort_array(F.collect_set("leak")).alias("leaks")
    return reduce(lambda acc, df: acc.union(df), leak_dfs).groupBy("key").agg(leaks)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks`` and return the remaining rows unchanged."""
    contaminated_keys = broadcast_if_small(
        find_leaks(docs, benchmark, rule).select("key")
    )
    return docs.join(
        contaminated_keys, row_key(docs) == contaminated_keys["key"], "left_anti"
    )


def _find_shard_leaks(docs: DataFrame, items: pa.Table, rule: LeakRule) -> DataFrame:
    # Workers cache broadcast values across tasks, so each worker indexes the shard only once.
    shard_bc = docs.sparkSession.sparkContext.broadcast({"items": items})

    def search(texts: pa.Array) -> list[list[tuple]]:
        if "finder" not in shard_bc.value:
            shard_bc.value["finder"] = _LeakFinder(shard_bc.value["items"], rule)
        return shard_bc.value["finder"](texts)

    leaks_df = stored(_explode_leaks(docs, make_text_udf(search, LEAKS_TYPE)("text")))
    shard_bc.unpersist()
    return leaks_df


def _explode_leaks(docs: DataFrame, leaks: Column) -> DataFrame:
    return docs.select(row_key(docs).alias("key"), F.explode(leaks).alias("leak"))


def _compute_bm25_weights(benchmark: DataFrame) -> tuple[DataFrame, int]:
    """Return each item's ordered terms with their BM25 weights, and the total term count."""
    if {"question", "answer"} <= set(
        benchmark.columns
    ) and "text" not in benchmark.columns:
        question = sanitize_text("question")
        text = F.concat_ws("\n", "question", "answer")
    else:
        text = sanitize_text()
        question = F.coalesce(
            F.nullif(F.regexp_extract(text, _ANSWER_PREFIX_PATTERN, 0), F.lit("")), text
        )
    item_texts = benchmark.select(
        id_column("item_id"), question.alias("question"), text.alias("text")
    )
    count_words = make_text_udf(
        lambda texts: pa.array(split_alphanumeric(texts).counts), "long"
    )
    items = item_texts.distinct().select(
        F.xxhash64("item_id", "question", "text").alias("item"),
        "item_id",
        count_words("question").alias("question_words"),
        make_text_udf(_terms, "array<long>")("text").alias("terms"),
    )
    items, totals = materialize_with_metrics(
        items, stored, n_items=F.count("*"), n_terms=F.sum(F.size("terms"))
    )
    if not totals.n_terms:
        return items, 0

    term_positions = items.select(
        "item", F.size("terms").alias("length"), F.posexplode("terms")
    )
    postings = term_positions.groupBy("item", "length", F.col("col").alias("term"))
    postings = stored(postings.agg(F.collect_list("pos").alias("places")))
    doc_freq = F.col("count")
    term_freq = F.size("places")
    idf = F.log1p((totals.n_items - doc_freq + 0.5) / (doc_freq + 0.5))
    relative_length = F.col("length") * (totals.n_items / totals.n_terms)
    weight = (
        idf
        * term_freq
        * (_K1 + 1)
        / (term_freq + _K1 * (1 - _B + _B * relative_length))
    )
    term_weights = postings.join(
        stored(postings.groupBy("term").count()), "term"
    ).select(
        "item",
        F.explode("places").alias("place"),
        weight.alias("weight"),
        term_freq.alias("times"),
    )
    ordered_weights = F.sort_array(F.collect_list(F.struct("place", "weight", "times")))
    contributions = F.transform("weights", lambda entry: entry.weight / entry.times)
    self_score = F.aggregate(contributions, F.lit(0.0), lambda acc, x: acc + x)
    full_score = self_score * F.least(F.lit(1.0), _FULL_SCORE_TERMS / F.size("weights"))
    item_weights = term_weights.groupBy("item").agg(ordered_weights.alias("weights"))
    item_weights = item_weights.select(
        "item", F.col("weights.weight"), full_score.alias("full_score")
    )
    return stored(items.join(item_weights, "item")), totals.n_terms


def _terms(texts: pa.Array) -> pa.ListArray:
    words = split_alphanumeric(texts)
    ngram_counts = np.maximum(words.counts - NGRAM_SIZE + 1, 0)
    positions = np.repeat(words.bounds[:-1], ngram_counts) + positions_in_groups(
        ngram_counts
    )
    return to_list_array(
        words.grams(NGRAM_SIZE)[positions].view(np.int64), ngram_counts
    )


class _LeakFinder:
    """Searches texts for the benchmark items in one shard."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        terms = items["terms"].combine_chunks()
        item_indices = terms.value_parent_indices().to_numpy()
        weights = items["weight"].combine_chunks().flatten().to_numpy()
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        self._question_words = items["question_words"].to_numpy()
        self._terms = terms.flatten().to_numpy()
        self._bounds = terms.offsets.to_numpy()
        impacts = weights / items["full_score"].to_numpy()[item_indices]
        self._index = BlockMaxIndex(self._terms, item_indices, impacts)

    def __call__(self, texts: pa.Array) -> list[list[tuple]]:
        words = split_alphanumeric(texts)
        hashes = words.grams(NGRAM_SIZE).view(np.int64)
        positions, terms = self._index.look_up(hashes)
        text_indices = words.text_of(positions)
        in_bounds = positions + NGRAM_SIZE <= words.bounds[text_indices + 1]
        positions = positions[in_bounds]
        terms = terms[in_bounds]
        text_starts = words.bounds[text_indices[in_bounds]]

        passage_starts = positions - (positions - text_starts) % PASSAGE_STRIDE
        passages = np.concatenate(
            [passage_starts, np.maximum(passage_starts - PASSAGE_STRIDE, text_starts)]
        )
        candidates = defaultdict(list)
        for passage, query in self._promising(passages, np.tile(terms, 2)):
            for item_idx, score in self._index.search(query, self._rule.min_score):
                candidates[int(words.text_of(passage)), item_idx].append(
                    (passage, score)
                )

        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), hits in candidates.items():
            starts, scores = zip(*hits)
            window = np.unique(np.add.outer(starts, np.arange(2 * PASSAGE_STRIDE)))
            window = window[window + NGRAM_SIZE <= words.bounds[text_idx + 1]]
            if leak := self._verified(
                item_idx, hashes[window], window - words.bounds[text_idx]
            ):
                leaks[text_idx].append((self._item_ids[item_idx], max(scores), *leak))
        return leaks

    def _promising(
        self, passages: np.ndarray, terms: np.ndarray
    ) -> list[tuple[int, list[int]]]:
        """Return (passage, terms) for the passages whose score upper bound reaches ``min_score``.

        This vectorizes the first step of WAND. Most passages have no pivot and are pruned here.
        """
        passages, terms = np.divmod(np.unique(passages << 32 | terms), 1 << 32)
        _, passage_indices = np.unique(passages, return_inverse=True)
        upper_bounds = np.bincount(passage_indices, self._index.highest[terms])
        has_pivot = upper_bounds[passage_indices] >= self._rule.min_score
        passages, terms = passages[has_pivot], terms[has_pivot]
        return [
            (int(passages[run.start]), terms[run].tolist())
            for run in equal_key_slices(passages)
        ]

    def _verified(
        self, item_idx: int, hashes: np.ndarray, positions: np.ndarray
    ) -> tuple | None:
        """Check whether the n-grams at ``positions`` leak the item.

        Returns the question and answer overlaps, the number of matched words and the position of
        the first match, or None if there is no leak.
        """
        terms = self._terms[self._bounds[item_idx] : self._bounds[item_idx + 1]]
        rule = self._rule
        is_term_matched = np.isin(terms, hashes, kind="sort")
        is_word_matched = np.convolve(is_term_matched, np.ones(NGRAM_SIZE)) > 0
        parts = np.split(is_word_matched, [self._question_words[item_idx]])
        overlaps = [float(part.mean()) if len(part) else 0.0 for part in parts]
        gaps = np.flatnonzero(~np.pad(is_term_matched, 1))
        longest_run = np.diff(gaps).max() + NGRAM_SIZE - 2
        n_matched = int(is_word_matched.sum())
        meets_threshold = (
            max(overlaps) >= rule.min_overlap or longest_run >= rule.min_run
        )
        if n_matched < rule.min_words or not meets_threshold:
            return None
        return (
            *overlaps,
            n_matched,
            int(positions[np.isin(hashes, terms, kind="sort")][0]),
        )

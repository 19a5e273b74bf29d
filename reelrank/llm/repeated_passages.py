"""Passage-level deduplication: find exact matches across documents and keep each in one document.

Most suffixes start with a seed that no other document contains, so the first pass shuffles only
seed hashes. The remaining suffixes are sorted with their context, and matches are extended between
adjacent suffixes (see ``suffixes``). Text is shuffled only for documents with a shared seed, unless
there are too many of them to broadcast their ids.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import (
    equal_key_slices,
    split_batches,
    make_text_udf,
    rebatch_by_key,
)
from reelrank.llm.corpus import id_column, sanitize_text
from reelrank.llm.id_sets import IdSet
from reelrank.llm.suffixes import MATCH_SCHEMA, SUFFIX_SCHEMA, SparseSuffixes
from reelrank.llm.words import split_on_whitespace
from reelrank.operators.skew import lookup_join
from reelrank.session import get_shuffle_partitions
from reelrank.workspace import stored

_SPANS_TYPE = "array<struct<start: long, end: long, n_words: long, removed: boolean>>"
_UNIQUE, _FIRST, _LATER = range(3)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, seed_words: int = 16, part_docs: int = 500
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur under a lower doc_id.

    Words are split on any run of ASCII whitespace, and matching is case-insensitive for A-Z.
    Returns one row per input row with its doc_id, the remaining ``text``, and the ``spans`` it
    shares with any other document. Each span has start and end offsets (in code points of the
    original text), n_words and a ``removed`` flag. The other two parameters only affect
    performance: ``seed_words`` is the seed length used to select suffixes, and ``part_docs`` limits
    how many documents with the same seed are compared in one task.

    Null text becomes an empty string. Passages repeated only within one document are kept. Rows
    with the same id count as one document, and rows with a null id are excluded from matching.
    """
    suffixes = SparseSuffixes(min_words, min(seed_words, min_words))
    texts = docs.select(id_column(), sanitize_text().alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    shared_seeds = _find_shared_seeds(
        texts.dropna(subset="doc_id"), suffixes, part_docs
    )
    candidate_ids = IdSet(shared_seeds)
    candidates = stored(candidate_ids.keep(texts).join(shared_seeds, "doc_id"))

    matches = _find_matches(candidates, suffixes).select(
        "doc_id",
        "text_hash",
        "is_later",
        "left",
        "right",
        F.explode("places").alias("place"),
    )
    match_range = F.struct(
        (F.col("place") - F.col("left")).alias("first"),
        (F.col("place") + F.col("right")).alias("end"),
        "is_later",
    )
    ranges = matches.groupBy("doc_id", "text_hash").agg(
        F.collect_list(match_range).alias("reaches")
    )
    dedup_col = make_text_udf(
        _remove_matches, f"struct<text: string, spans: {_SPANS_TYPE}>"
    )("text", "reaches")
    deduped = candidates.join(ranges, ["doc_id", "text_hash"], "left").withColumn(
        "cut", dedup_col
    )
    unchanged = candidate_ids.drop(texts)
    empty_spans = F.array().cast(_SPANS_TYPE).alias("spans")
    return deduped.select("doc_id", "cut.*").union(
        unchanged.select("doc_id", "text", empty_spans)
    )


def _find_shared_seeds(
    texts: DataFrame, suffixes: SparseSuffixes, part_docs: int
) -> DataFrame:
    """Return the seeds each doc_id shares with others, with each seed's number of salt buckets."""
    doc_seeds = stored(
        texts.select(
            "doc_id",
            make_text_udf(suffixes.seeds, "array<long>")("text").alias("seeds"),
        )
    )
    seeds = doc_seeds.select("doc_id", F.explode("seeds").alias("seed"))
    counts = seeds.groupBy("seed").count().filter(F.col("count") > 1)
    bucket_counts = counts.select(
        "seed", F.ceil(F.col("count") / part_docs).alias("n_parts")
    )
    shared_agg = F.collect_set(F.struct("seed", "n_parts")).alias("shared")
    return stored(
        lookup_join(seeds, bucket_counts, ["seed"]).groupBy("doc_id").agg(shared_agg)
    )


def _find_matches(candidates: DataFrame, suffixes: SparseSuffixes) -> DataFrame:
    """Find cross-document matches, as word counts to the ``left`` and ``right`` of ``places``."""

    def extract_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(suffixes.retained, split_batches(batches))

    def match_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "part"):
            yield pa.concat_batches(list(suffixes.matches(batch)))

    salted_key = F.xxhash64(
        "seed", F.pmod(F.xxhash64("doc_id", "text_hash"), "n_parts")
    )
    sorted_suffixes = (
        candidates.mapInArrow(extract_suffixes, SUFFIX_SCHEMA)
        .withColumn("part", salted_key)
        .drop("seed")
        .repartition(get_shuffle_partitions(candidates.sparkSession), "part")
        .sortWithinPartitions("part", "after")
    )
    matches = stored(sorted_suffixes.mapInArrow(match_suffixes, MATCH_SCHEMA))

    unresolved = matches.dropna(subset="window")
    windows = unresolved.groupBy("window").agg(
        F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest")
    )
    cross_bucket = lookup_join(
        unresolved, windows.filter("lowest < highest"), ["window"]
    )
    cross_bucket = cross_bucket.withColumn(
        "is_later", F.col("doc_id") > F.col("lowest")
    )
    return matches.filter(F.isnull("window")).union(
        cross_bucket.select(matches.columns)
    )


def _remove_matches(texts: pa.Array, reaches: pa.ListArray) -> list[tuple[str, list]]:
    """Merge each text's overlapping matches into spans and remove those found in a lower doc_id."""
    words = split_on_whitespace(texts)
    match_starts, ends, is_later = (
        np.asarray(field) for field in reaches.flatten().flatten()
    )
    text_offsets = np.repeat(
        words.bounds[:-1], reaches.value_lengths().fill_null(0).to_numpy()
    )
    states = np.full(len(words.hashes), _UNIQUE)
    for state, mask in ((_FIRST, ~is_later), (_LATER, is_later)):
        start_counts = np.bincount(
            (text_offsets + match_starts)[mask], minlength=len(states) + 1
        )
        end_counts = np.bincount((text_offsets + ends)[mask], minlength=len(states) + 1)
        states[np.cumsum(start_counts - end_counts)[:-1] > 0] = state

    results = []
    for i, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        word_slice = slice(words.bounds[i], words.bounds[i + 1])
        starts = words.starts[word_slice] - words.origins[i]
        ends = words.ends[word_slice] - words.origins[i]
        results.append(_apply_spans(text, states[word_slice], starts, ends))
    return results


def _apply_spans(
    text: bytes, states: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    segments = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for run in equal_key_slices(states):
        if (state := states[run.start]) != _UNIQUE:
            start, end = starts[run.start], ends[run.stop - 1]
            gap = text[byte_offset:start].decode()
            passage = text[start:end].decode()
            byte_offset = end
            char_offset = char_offset + len(gap) + len(passage)
            removed = bool(state == _LATER)
            spans.append(
                (char_offset - len(passage), char_offset, run.stop - run.start, removed)
            )
            segments += [gap] if removed else [gap, passage]
    return "".join([*segments, text[byte_offset:].decode()]), spans

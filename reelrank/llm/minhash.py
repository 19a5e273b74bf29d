"""Shingling, MinHash LSH banding, and sequential Bayesian pruning of candidate pairs.

The pruning test is from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012), using the variant that prunes by signature and then verifies exactly.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from reelrank.llm.batches import to_list_array, offsets, positions_in_groups
from reelrank.llm.words import mix64, split_on_whitespace

SKETCH_TYPE = "struct<n_shingles: long, fingerprint: binary, buckets: array<long>>"

_BATCH_HASHES, _N_BATCHES = 32, 8


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Words are split on ASCII whitespace, and ASCII letters are case-insensitive. A text shorter
    than one shingle is treated as a single shingle, and a text with no words never matches.

    Attributes:
        shingle_words: The number of consecutive words in a shingle.
        percent: The minimum Jaccard similarity of two shingle sets, as a percentage from 1 to 99.
        miss_probability: The maximum false negative rate for a pair exactly at the threshold, split
            evenly between banding and pruning. More similar pairs are missed far less often.
        band_hashes: The number of hashes per band. Higher values produce fewer false positive
            candidates but require more bands.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6
    band_hashes: int = 5

    def __post_init__(self):
        if not (0 < self.percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "percent and miss_probability must lie strictly between their ends"
            )

    @property
    def n_bands(self) -> int:
        """The minimum number of bands for a pair at the threshold to meet the recall target."""
        collision_prob = (self.percent / 100) ** self.band_hashes
        return math.ceil(
            math.log(self.miss_probability / 2) / math.log1p(-collision_prob)
        )

    def fewest_agreements(self) -> list[int]:
        """Return the minimum cumulative hash matches a candidate pair needs after each batch.

        With a uniform prior, the posterior similarity after m matches in n hashes is
        Beta(m+1, n-m+1). Its mass above the threshold t equals the probability of at most m
        successes in n+1 Bernoulli trials with success probability t.
        """
        t = self.percent / 100
        min_mass = self.miss_probability / 2 / _N_BATCHES * (1 - t)
        min_matches = []
        for trials in (_BATCH_HASHES * batch + 1 for batch in range(1, _N_BATCHES + 1)):
            pmf = (
                math.comb(trials, m) * t**m * (1 - t) ** (trials - m)
                for m in range(trials)
            )
            min_matches.append(sum(mass < min_mass for mass in accumulate(pmf)))
        return min_matches

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        words = split_on_whitespace(texts)
        ngrams = words.grams(self.shingle_words)
        bounds = words.bounds.tolist()
        sets = []
        for start, end in zip(bounds, bounds[1:]):
            if end - start >= self.shingle_words:
                shingles = np.sort(ngrams[start : end - self.shingle_words + 1])
                sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
            else:
                text_hash = xxhash.xxh3_64_intdigest(words.hashes[start:end].tobytes())
                sets.append(np.array([text_hash] if end > start else [], np.uint64))
        return sets

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, 128-bit shingle set fingerprint and LSH buckets."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        first_hash_id = _BATCH_HASHES * _N_BATCHES
        hash_ids = range(first_hash_id, first_hash_id + self.n_bands * self.band_hashes)
        signatures = _compute_signatures(
            [shingles for shingles in sets if len(shingles)], hash_ids
        ).astype(np.uint64)
        buckets = mix64(np.arange(self.n_bands, dtype=np.uint64))
        for signature_slice in np.split(signatures, self.band_hashes, axis=1):
            buckets = mix64(buckets + signature_slice)
        fingerprints = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        bucket_lists = to_list_array(
            buckets.ravel().view(np.int64), self.n_bands * (sizes > 0)
        )
        field_names = ["n_shingles", "fingerprint", "buckets"]
        return pa.StructArray.from_arrays(
            [sizes, fingerprints, bucket_lists], field_names
        )


class SequentialTest:
    """Prunes candidate pairs of non-empty sets by comparing their signatures batch by batch.

    It uses different hash functions from the LSH bands, on which candidates are biased towards
    matching. Only one byte of each hash is compared, which can add matches but never lose any.
    """

    def __init__(self, sets: list[np.ndarray], min_matches: list[int]):
        signatures = (
            _compute_signatures(sets, range(_BATCH_HASHES * _N_BATCHES)) >> 1
        ).astype(np.uint8)
        self._batches = [
            batch.copy() for batch in np.split(signatures, _N_BATCHES, axis=1)
        ]
        self._fewest_agreements = min_matches

    def survivors(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that may still be similar enough to ``query`` after all batches."""
        match_counts = np.zeros(len(candidates), np.int16)
        for batch, min_matches in zip(self._batches, self._fewest_agreements):
            is_match = batch.take(candidates, axis=0) == batch[query]
            for popcounts in np.bitwise_count(is_match.view(np.uint64)).T:
                match_counts += popcounts
            keep_mask = match_counts >= min_matches
            candidates = candidates[keep_mask]
            match_counts = match_counts[keep_mask]
            if not len(candidates):
                break
        return candidates


class ExactTest:
    """Verifies exact Jaccard similarity, optimized for groups of highly similar sets.

    Each set is stored as a delta (``_departures``): its symmetric difference from the shingles
    found in a majority of the sets. Two sets differ in exactly the delta entries they do not
    share, and deltas are small, so they are cheap to look up in an inverted index.
    """

    def __init__(self, sets: list[np.ndarray], threshold_percent: int):
        self._percent = threshold_percent
        self._sizes = np.array([len(shingles) for shingles in sets])
        hashes = np.concatenate(sets)
        _, shingle_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        set_ids = np.repeat(np.arange(len(sets)), self._sizes)
        is_majority = 2 * counts > len(sets)
        entry_is_majority = is_majority[shingle_ids]
        is_missing = np.ones((len(sets), is_majority.sum()), bool)
        is_missing[
            set_ids[entry_is_majority],
            np.cumsum(is_majority)[shingle_ids[entry_is_majority]] - 1,
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        set_ids = np.concatenate([set_ids[~entry_is_majority], missing_rows])
        deltas = np.concatenate(
            [shingle_ids[~entry_is_majority], np.flatnonzero(is_majority)[missing_cols]]
        )

        self._n_departures = np.bincount(set_ids, minlength=len(sets))
        self._departures = deltas[np.argsort(set_ids, kind="stable")]
        self._first_departure = offsets(self._n_departures)
        self._n_sharers = np.bincount(deltas, minlength=1)
        self._sharers, self._first_sharer = set_ids[np.argsort(deltas)], offsets(
            self._n_sharers
        )

    def confirmed(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to ``query`` meets the threshold."""
        query_delta = self._departures[
            self._first_departure[query] : self._first_departure[query + 1]
        ]
        n_postings = self._n_sharers[query_delta]
        postings = self._sharers[
            np.repeat(self._first_sharer[query_delta], n_postings)
            + positions_in_groups(n_postings)
        ]
        n_shared = np.bincount(postings, minlength=len(self._sizes))[candidates]
        sym_diff_size = len(query_delta) + self._n_departures[candidates] - 2 * n_shared
        total_size = self._sizes[query] + self._sizes[candidates]
        return candidates[
            100 * (total_size - sym_diff_size)
            >= self._percent * (total_size + sym_diff_size)
        ]


def _compute_signatures(sets: list[np.ndarray], hash_ids: range) -> np.ndarray:
    """Compute MinHash signatures of non-empty sets: a row per set, a column per hash function."""
    signatures = np.empty((len(hash_ids), len(sets)), np.uint32)
    if sets:
        multipliers = (
            mix64(np.array(hash_ids, np.uint64) + np.uint64(1)).astype(np.uint32) | 1
        )
        values = np.concatenate(sets).astype(np.uint32) | 1
        starts = offsets([len(shingles) for shingles in sets])[:-1]
        permuted = np.empty_like(values)
        for multiplier, row in zip(multipliers, signatures):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
    return signatures.T

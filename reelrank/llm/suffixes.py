"""Task-local operations on a word-level sparse suffix array.

A *window* is a sequence of ``min_words`` words. Its *minimiser* is the position in it where the
next ``seed_words`` words have the lowest hash (Roberts et al., "Reducing storage requirements for
biological sequence comparison", 2004). Identical windows have their minimisers at the same offset,
so only suffixes that start at a minimiser need to be sorted: about one in eighteen by default.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.batches import to_binary_array, to_list_array, positions_in_groups
from reelrank.llm.words import Words, mix64, split_on_whitespace

SUFFIX_SCHEMA = (
    "doc_id long, text_hash long, seed long, n_parts long, places array<int>, "
    "before binary, after binary"
)
MATCH_SCHEMA = (
    "doc_id long, text_hash long, places array<int>, left int, right int, is_later boolean, "
    "window long"
)

_CODE_DTYPE = np.dtype(np.uint32)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class SparseSuffixes:
    """Selects and compares suffixes to find every window shared by two documents."""

    min_words: int
    seed_words: int

    def seeds(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's distinct seeds: hashes of the n-grams starting at its minimisers."""
        words = split_on_whitespace(texts)
        positions, seeds, _, _ = self._minimisers(words)
        text_idx = words.text_of(positions)
        order, group_starts = _sort_and_group(text_idx, seeds)
        unique_idx = order[group_starts]
        return to_list_array(
            seeds[unique_idx], np.bincount(text_idx[unique_idx], minlength=len(texts))
        )

    def retained(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Extract the suffixes of each ``text`` that start with one of its ``shared`` seeds.

        ``after`` holds the words from the suffix position onward and ``before`` the preceding words
        in reverse order. Together they cover all windows with that minimiser. Words are encoded as
        32-bit hashes. Duplicate suffixes within a text become one row with multiple ``places``.
        """
        words = split_on_whitespace(batch["text"])
        minimisers = self._minimisers(words)
        shared = batch["shared"].flatten()
        shared_idx = pc.index_in(minimisers[1], shared.field("seed"))
        is_shared = np.asarray(shared_idx.is_valid())
        positions, seeds, n_before, n_after = (array[is_shared] for array in minimisers)

        # A suffix's first and last windows overlap, so together they cover its entire context.
        text_idx = words.text_of(positions)
        window_hashes = words.grams(self.min_words)
        packed_lengths = (n_before << 32 | n_after).view(np.uint64)
        first_hash = window_hashes[positions - n_before]
        last_hash = window_hashes[positions + n_after - self.min_words]
        order, group_starts = _sort_and_group(
            text_idx, mix64(first_hash + packed_lengths) + last_hash
        )
        rows = order[group_starts]
        codes = words.hashes.astype(_CODE_DTYPE)
        local_positions = (positions - words.bounds[text_idx]).astype(np.int32)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_idx[rows]),
                "text_hash": batch["text_hash"].take(text_idx[rows]),
                "seed": seeds[rows],
                "n_parts": shared.field("n_parts").take(
                    shared_idx.drop_null().take(rows)
                ),
                "places": to_list_array(
                    local_positions[order], np.diff(group_starts, append=len(order))
                ),
                "before": _pack_codes(codes, positions[rows] - 1, n_before[rows], -1),
                "after": _pack_codes(codes, positions[rows], n_after[rows], 1),
            }
        )

    def matches(self, suffixes: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Extend sorted suffixes ``left`` and ``right`` for as long as they match another document.

        Longest common prefixes (LCP) of adjacent rows are computed once in suffix order and once in
        ``before`` order. Two windows are equal if their suffixes fall in the same LCP interval in
        both orders. ``is_later`` is true if the match also occurs under a lower doc_id.

        A seed salted across several buckets cannot be resolved within one. For such seeds, the
        first document containing each window is also emitted with the ``window`` hash, so that it
        can be compared across buckets later.
        """
        doc_ids = suffixes["doc_id"].to_numpy()
        is_salted = suffixes["n_parts"].to_numpy() > 1
        after, n_after = _unpack_codes(suffixes["after"], self.min_words)
        before, n_before = _unpack_codes(
            suffixes["before"], self.min_words - self.seed_words
        )
        before_order = pc.sort_indices(suffixes["before"]).to_numpy()
        lcp_after = _common_prefix_lengths(after)
        lcp_before = _common_prefix_lengths(before[before_order])
        before_rank = np.argsort(before_order)

        is_repeated = np.zeros((len(doc_ids), before.shape[1] + 1), bool)
        is_later = is_repeated.copy()
        for left in range(before.shape[1] + 1):
            right = self.min_words - left
            rows = np.flatnonzero((left <= n_before) & (right <= n_after))
            after_group = np.cumsum(lcp_after < right)[rows]
            before_group = np.cumsum(lcp_before < left)[before_rank[rows]]
            min_ids, max_ids = _group_min_max(
                after_group << 32 | before_group, doc_ids[rows]
            )
            is_repeated[rows, left], is_later[rows, left] = (
                min_ids < max_ids,
                min_ids < doc_ids[rows],
            )
            if len(unresolved := rows[is_salted[rows] & ~is_later[rows, left]]):
                codes = np.hstack(
                    [before[unresolved, :left][:, ::-1], after[unresolved, :right]]
                )
                yield _build_match_batch(
                    suffixes, unresolved, left, right, False, _hash_rows(codes)
                )
        for mask, later_flag in ((is_repeated & ~is_later, False), (is_later, True)):
            rows = np.flatnonzero(mask.any(axis=1))
            left = mask.shape[1] - 1 - mask[rows, ::-1].argmax(axis=1)
            right = self.min_words - mask[rows].argmax(axis=1)
            yield _build_match_batch(suffixes, rows, left, right, later_flag)

    def _minimisers(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return each minimiser's position, seed, and left and right context lengths in words."""
        seeds = words.grams(self.seed_words)
        rolling_min = seeds & ~_LOW_32_BITS_MASK | np.arange(
            len(seeds), dtype=np.uint64
        )
        width = self.min_words - self.seed_words + 1
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered = covered + step
        n_windows = np.maximum(words.counts - self.min_words + 1, 0)
        window_starts = np.repeat(words.bounds[:-1], n_windows) + positions_in_groups(
            n_windows
        )
        min_positions = (rolling_min[window_starts] & _LOW_32_BITS_MASK).view(np.int64)
        first_idx = np.flatnonzero(np.diff(min_positions, prepend=-1))
        last_idx = np.flatnonzero(np.diff(min_positions, append=-1))
        positions = min_positions[first_idx]
        n_after = window_starts[last_idx] + self.min_words - positions
        return (
            positions,
            seeds[positions].view(np.int64),
            positions - window_starts[first_idx],
            n_after,
        )


def _sort_and_group(
    primary_key: np.ndarray, secondary_key: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the key pairs, and where each distinct pair starts in them."""
    order = np.lexsort((secondary_key, primary_key))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(primary_key[order]) != 0) | (
        np.diff(secondary_key[order]) != 0
    )
    return order, np.flatnonzero(is_first)


def _pack_codes(
    codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, step: int
) -> pa.Array:
    return to_binary_array(
        codes[np.repeat(starts, sizes) + step * positions_in_groups(sizes)], sizes
    )


def _unpack_codes(packed: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix with one row of word codes per value, and each row's length."""
    sizes = pc.binary_length(packed).to_numpy() // _CODE_DTYPE.itemsize
    codes = np.zeros((len(sizes), width), _CODE_DTYPE)
    buffer = b"".join(packed.to_numpy(zero_copy_only=False))
    codes[np.arange(width) < sizes[:, None]] = np.frombuffer(buffer, _CODE_DTYPE)
    return codes, sizes


def _common_prefix_lengths(codes: np.ndarray) -> np.ndarray:
    """Return the length in words of each row's longest common prefix with the previous row."""
    return np.append(
        0, np.logical_and.accumulate(codes[1:] == codes[:-1], axis=1).sum(axis=1)
    )


def _group_min_max(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each value, the minimum and maximum of all values with the same key."""
    _, first_idx, group_ids = np.unique(keys, return_index=True, return_inverse=True)
    group_min = values[first_idx]
    group_max = values[first_idx]
    np.minimum.at(group_min, group_ids, values)
    np.maximum.at(group_max, group_ids, values)
    return group_min[group_ids], group_max[group_ids]


def _hash_rows(codes: np.ndarray) -> np.ndarray:
    column_salts = np.arange(codes.shape[1], dtype=np.uint64) << np.uint64(32)
    return mix64(codes + column_salts).sum(axis=1).view(np.int64)


def _build_match_batch(
    suffixes: pa.RecordBatch,
    rows: np.ndarray,
    left: np.ndarray | int,
    right: np.ndarray | int,
    is_later: bool,
    window_hashes: np.ndarray | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: suffixes[name].take(rows) for name in ("doc_id", "text_hash", "places")}
        | {
            "left": np.full(len(rows), left, np.int32),
            "right": np.full(len(rows), right, np.int32),
            "is_later": np.full(len(rows), is_later),
            "window": (
                pa.nulls(len(rows), pa.int64())
                if window_hashes is None
                else window_hashes
            ),
        }
    )

"""An inverted index that uses block-max WAND to find all items that meet a score threshold.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011), with a
fixed threshold instead of the k-th best score.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from reelrank.llm.batches import offsets, positions_in_groups


class _Cursor(NamedTuple):
    item: int
    posting: int
    term: int


class BlockMaxIndex:
    """Posting lists sorted by term and item, with the maximum impact per term and per block.

    An item's score is the sum of its impacts over the distinct query terms.

    Attributes:
        highest: The maximum impact of each term, indexed by term id.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        block: int = 64,
    ):
        """Index (64-bit term hash, item, impact) triples, deduplicated by term and item."""
        order = np.lexsort((items, hashes))
        order = order[
            np.append(
                True, (np.diff(hashes[order]) != 0) | (np.diff(items[order]) != 0)
            )
        ]
        self._items = items[order]
        self._impacts = impacts[order]
        self._hashes, n_postings = np.unique(hashes[order], return_counts=True)
        self._postings = offsets(n_postings)
        self.highest = np.maximum.reduceat(self._impacts, self._postings[:-1])

        n_blocks = -(-n_postings // block)
        block_starts = np.repeat(
            self._postings[:-1], n_blocks
        ) + block * positions_in_groups(n_blocks)
        self._blocks = offsets(n_blocks)
        self._block_highest = np.maximum.reduceat(self._impacts, block_starts)
        self._block_last = self._items[np.append(block_starts[1:], len(order)) - 1]

        self._slot_mask = (1 << (16 * len(self._hashes)).bit_length()) - 1
        self._slot_is_used = np.zeros(self._slot_mask + 1, bool)
        self._slot_is_used[self._hashes & self._slot_mask] = True

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the ``hashes`` found in the index, and their term ids."""
        positions = np.flatnonzero(self._slot_is_used[hashes & self._slot_mask])
        term_ids = np.searchsorted(self._hashes[:-1], hashes[positions])
        is_match = self._hashes[term_ids] == hashes[positions]
        return positions[is_match], term_ids[is_match]

    def search(
        self, term_ids: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield (item, score) for each item scoring at least ``threshold``, which must be > 0."""
        cursors = self._moved(
            (_Cursor(0, self._postings[term], term) for term in term_ids), 0
        )
        while True:
            cursors.sort()
            upper_bounds = list(
                accumulate(self.highest[cursor.term] for cursor in cursors)
            )
            if (pivot_idx := bisect_left(upper_bounds, threshold)) == len(cursors):
                return
            pivot = cursors[pivot_idx].item
            n_leading = bisect_right(cursors, pivot, key=lambda cursor: cursor.item)
            leading, remaining = cursors[:n_leading], cursors[n_leading:]

            blocks = self._blocks_at(leading, pivot)
            if self._block_highest[blocks].sum() < threshold:
                block_boundary = self._block_last[blocks].min() + 1
                target = (
                    min(block_boundary, remaining[0].item)
                    if remaining
                    else block_boundary
                )
            elif leading[0].item < pivot:
                target = pivot
            else:
                score = float(
                    self._impacts[[cursor.posting for cursor in leading]].sum()
                )
                if score >= threshold:
                    yield pivot, score
                target = pivot + 1
            cursors = self._moved(leading, target) + remaining

    def _blocks_at(self, cursors: list[_Cursor], item: int) -> list[int]:
        """Return the block that would contain ``item`` for each term with a posting >= ``item``."""
        blocks = []
        for cursor in cursors:
            start = self._blocks[cursor.term]
            end = self._blocks[cursor.term + 1]
            if (block := bisect_left(self._block_last, item, start, end)) < end:
                blocks.append(block)
        return blocks

    def _moved(self, cursors: Iterable[_Cursor], item: int) -> list[_Cursor]:
        """Advance each cursor to its first posting >= ``item``, dropping exhausted cursors."""
        advanced = []
        for _, posting, term in cursors:
            end = self._postings[term + 1]
            if (posting := bisect_left(self._items, item, posting, end)) < end:
                advanced.append(_Cursor(int(self._items[posting]), posting, term))
        return advanced

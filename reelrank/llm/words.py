"""Vectorized word tokenization and hashing for batches of texts, with no per-word Python loop."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.batches import offsets, positions_in_groups

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _build_byte_map(separators: str) -> bytes:
    """Build a translation table that maps separators to spaces and lowercases ASCII letters."""
    return bytes(
        _SPACE if chr(code) in separators else code for code in range(256)
    ).lower()


_WHITESPACE_BYTE_MAP = _build_byte_map(string.whitespace)
_PUNCTUATION_BYTE_MAP = _build_byte_map(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in flat arrays.

    Attributes:
        hashes: 64-bit hash of each word.
        bounds: Index of each text's first word, followed by the total word count.
        starts: Start byte offset of each word in the concatenated texts.
        ends: End byte offset of each word (exclusive).
        origins: Start byte offset of each text in the same buffer.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indexes: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.bounds, word_indexes, "right") - 1

    def grams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, including n-grams that cross text boundaries."""
        ngram_hashes, ngram_size = self.hashes, 1
        while ngram_size < n:
            step = min(ngram_size, n - ngram_size)
            ngram_hashes = mix64(
                ngram_hashes[:-step] * np.uint64(3) + ngram_hashes[step:]
            )
            ngram_size += step
        return ngram_hashes


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, lowercasing ASCII letters only."""
    return _split(texts, _WHITESPACE_BYTE_MAP)


def split_alphanumeric(texts: pa.Array) -> Words:
    """Tokenize into lowercase runs of Unicode letters and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7f]", " "
    )
    return _split(normalized, _PUNCTUATION_BYTE_MAP)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def _split(texts: pa.Array, byte_map: bytes) -> Words:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    joined = b" ".join([b"", *encoded, b" " * 8]).translate(byte_map)
    in_word = np.frombuffer(joined, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    text_offsets = offsets(np.array([len(text) + 1 for text in encoded])) + 1
    hashes = _hashes(joined, starts, ends - starts)
    return Words(
        hashes, np.searchsorted(starts, text_offsets), starts, ends, text_offsets
    )


def _hashes(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash slices of ``data`` in 8-byte chunks. Requires 7 padding bytes after the last slice."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        content_hashes = mix64(
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        )
        return mix64(content_hashes + bytes_left.view(np.uint64))

    hashes = hash_chunks(starts, sizes)
    long_word_ids = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_word_ids] - 1) // 8
    word_ids = np.repeat(long_word_ids, n_extra_chunks)
    chunk_offsets = 8 * (positions_in_groups(n_extra_chunks) + 1)
    np.add.at(
        hashes,
        word_ids,
        hash_chunks(starts[word_ids] + chunk_offsets, sizes[word_ids] - chunk_offsets),
    )
    return hashes

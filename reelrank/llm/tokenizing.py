"""Text encoding with the ``tokenizers`` library, cached so each distinct word is encoded once."""

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelrank.llm.batches import to_binary_array, offsets

# The first words seen are mostly the frequent ones, so the cache never evicts once it is full.
_CACHE_BYTES = 32 << 20
_WORDS_PER_BATCH = 500
# Letters that are safe to lowercase under any Unicode normalization, and trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = "!#$%&*,.:;?"
_PROBE_TEXT = (
    f"{_LETTERS}{_PUNCTUATION} "
    "It's 42 o'clock, New York!\n\n\tΟΔΟΣ  e\u0301 \u0301a\r\n\x0b\x0c( x ) 's 1 2 … 東 京 "
)


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    Attributes:
        dtype: The smallest dtype that fits every token id, including ``end_id``.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.dtype = np.dtype(np.uint16 if max_id < 1 << 16 else np.uint32)
        self._end_id = end_id
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        word_level_ids = b"".join(
            self._assembled(pa.array(_PROBE_TEXT.split())).to_pylist()
        )
        self._is_word_based = word_level_ids == self._text_ids(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and per-text counts.

        If the tokenizer ignores case and whitespace and splits punctuation from letters, the ids
        are assembled from per-word encodings. Otherwise each text is encoded in full.
        """
        pa.default_memory_pool().release_unused()
        if self._is_word_based:
            word_lists = pc.ascii_split_whitespace(texts)
            words = word_lists.flatten().dictionary_encode()
            chunks = self._assembled(words.dictionary).take(words.indices)
            chunk_offsets = word_lists.offsets.to_numpy()
        else:
            chunks = pa.array(map(self._text_ids, texts.to_pylist()), pa.large_binary())
            chunk_offsets = np.arange(len(texts) + 1)
        token_offsets = (
            offsets(pc.binary_length(chunks).to_numpy())[chunk_offsets]
            // self.dtype.itemsize
        )
        ids = np.frombuffer(chunks.buffers()[2] or b"", self.dtype, token_offsets[-1])
        return (
            np.insert(ids, token_offsets[1:], self._end_id),
            np.diff(token_offsets) + 1,
        )

    def _assembled(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. ``Word,`` is encoded as ``word`` plus ``,``."""
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        punctuation = pc.utf8_ltrim(words, _LETTERS)
        is_splittable = pc.equal(
            pc.binary_join_element_wise(stems, punctuation, ""), words
        )
        stems = pc.if_else(is_splittable, pc.utf8_lower(stems), words)
        pieces = pa.concat_arrays(
            [stems, pc.if_else(is_splittable, punctuation, "")]
        ).dictionary_encode()
        ids = self._looked_up(pieces.dictionary).take(pieces.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _looked_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words`` as bytes, encoding only the cache misses."""
        word_idx = pc.index_in(self._known["word"], words)
        hits = word_idx.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        starts = range(0, len(misses), _WORDS_PER_BATCH)
        batches = [
            self._words_ids(new_words[i : i + _WORDS_PER_BATCH].to_pylist())
            for i in starts
        ]
        new_ids = pa.chunked_array(batches, pa.binary()).combine_chunks()
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(word_idx.is_valid()).chunks, new_ids]
        )
        if self._known.nbytes < _CACHE_BYTES and len(new_words):
            new_entries = pa.table([new_words, new_ids], schema=self._known.schema)
            self._known = pa.concat_tables([self._known, new_entries])
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _words_ids(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_binary_array(np.array(encoding.ids, self.dtype), counts)

    def _text_ids(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, self.dtype).tobytes()

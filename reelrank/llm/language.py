"""Compression-based language identification.

A text compresses best with a raw-content Zstandard dictionary in its own language. The dictionary
with the smallest output gives the prediction, and its margin over the runner-up is the confidence.
"""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import make_text_udf
from reelrank.llm.corpus import sanitize_text
from reelrank.llm.sampling import sample_by_label

UNDETERMINED = "und"
MAX_LANGUAGES = 250

# Compress in independent chunks, or a long text would match itself instead of the dictionary.
_CHUNK_BYTES = 2048
# Zstandard stores a chunk uncompressed if compression saves only a few bytes, which makes all
# languages tie. Appending this padding makes even a two-word text worth compressing.
_PADDING = bytes(64)
# The lowest level that searches multiple dictionary positions for each match.
_COMPRESSION_LEVEL = 5
_WHITESPACE = string.whitespace.encode()
_WHITESPACE_TO_SPACE = bytes.maketrans(_WHITESPACE, b" " * len(_WHITESPACE))
_IGNORED_BYTES = (string.punctuation + string.digits).encode()


def train_language_dictionaries(
    labelled_docs: DataFrame, docs_per_language: int = 1000, excerpt_chars: int = 256
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang``, with the most frequent language first.

    Each uses a bounded, hash-based sample of at most ``docs_per_language`` documents, taking
    ``excerpt_chars`` characters from the middle of each. Rows with no language or no letters are
    ignored, and excerpts are deduplicated.

    Raises:
        ValueError: If there are more than ``MAX_LANGUAGES`` labels. This bounds the model size.
    """
    text = sanitize_text()
    excerpt_start = (
        F.greatest(((F.length(text) - excerpt_chars) / 2).cast("int"), F.lit(0)) + 1
    )
    excerpt = F.when(
        text.rlike(r"\p{L}"), F.substring(text, excerpt_start, excerpt_chars)
    )
    candidates = labelled_docs.select("doc_id", "text", F.col("lang").alias("label"))
    sample_key = F.xxhash64("doc_id", "text")
    samples = sample_by_label(
        candidates, excerpt, sample_key, docs_per_language, MAX_LANGUAGES
    )
    return {
        lang: b"".join(_normalize_texts(pa.array(texts)))
        for lang, texts in samples.items()
    }


def detect_language(
    text: Column | str, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> Column:
    """Detect the language of a full text, returning ``struct<lang, score, accepted>``.

    ``score``, from 0 to 1, is the fraction of bytes the best dictionary saves over the runner-up,
    or over an empty dictionary if there is only one. ``accepted`` is true when the score is at
    least ``min_margin``. Ties go to the first dictionary, with a score of 0. The result is ``und``
    and not accepted if the text is null or has no letters, or if ``dictionaries`` is empty.
    """
    classifier = _Classifier(dict(dictionaries), min_margin)
    return make_text_udf(
        classifier, "struct<lang: string, score: double, accepted: boolean>"
    )(text)


def filter_known_languages(docs: DataFrame, min_margin: float = 0.02) -> DataFrame:
    """Train a language model on ``docs`` and return the rows it accepts, unchanged.

    Duplicate rows are kept or dropped together. If no row has a label, the result is empty.
    """
    return docs.filter(
        detect_language("text", train_language_dictionaries(docs), min_margin)[
            "accepted"
        ]
    )


class _Classifier:
    """Language classifier that creates its compressors lazily per task, as they are unpicklable."""

    def __init__(self, dictionaries: dict[str, bytes], min_margin: float):
        self._dictionaries = dictionaries
        self._min_margin = min_margin
        self._compressors: list[zstandard.ZstdCompressor] = []

    def __call__(self, texts: pa.Array) -> list[tuple[str, float, bool]]:
        languages = list(self._dictionaries)
        has_letters = pc.match_substring_regex(texts, r"\pL").to_pylist()
        predictions = []
        for text, has_letter in zip(_normalize_texts(texts), has_letters):
            if has_letter and languages:
                sizes = self._encoded_sizes(text)
                best_idx = int(np.argmin(sizes[: len(languages)]))
                margin = max(1 - sizes.pop(best_idx) / min(sizes), 0.0)
                predictions.append(
                    (languages[best_idx], margin, margin >= self._min_margin)
                )
            else:
                predictions.append((UNDETERMINED, 0.0, False))
        return predictions

    def _encoded_sizes(self, text: bytes) -> list[int]:
        if not self._compressors:
            contents = list(self._dictionaries.values())
            self._compressors = list(
                map(_make_compressor, contents + [b""] * (len(contents) == 1))
            )
        starts = range(0, len(text), _CHUNK_BYTES)
        chunks = [text[start : start + _CHUNK_BYTES] + _PADDING for start in starts]
        return [
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in self._compressors
        ]


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Remove language-independent variation: case, digits, punctuation and whitespace type."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [
        b" %b " % text.translate(_WHITESPACE_TO_SPACE, _IGNORED_BYTES)
        for text in lowercased
    ]

"""Main text extraction from web pages with a recurrent block classifier.

A page is modelled as a sequence of text blocks. Each block is encoded as a vector of tag path,
hashed bag-of-words and shape features, and a bidirectional LSTM classifies it using the whole page
as context. The approach is from Leonhardt et al., "Boilerplate Removal using a Neural Sequence
Labeling Model" (2020).
"""

import io
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import offsets, make_text_udf
from reelrank.llm.corpus import sanitize_text
from reelrank.llm.lstm import Batch, Weights, init_weights, log_odds, trained
from reelrank.llm.page_blocks import (
    FEATURE_NAMES,
    ParsedPages,
    feature_mask,
    parse_pages,
)
from reelrank.llm.page_layouts import MAIN_TEXT_MARKER, SyntheticPageGenerator
from reelrank.llm.sampling import sample_by_label
from reelrank.llm.words import split_alphanumeric

_WORD_BUCKETS, _ANCESTORS = 64, 4
_N_DENSE, _N_HIDDEN = 48, 24
_BATCH_PAGES, _EPOCHS = 24, 4
_MAX_SAMPLE_PAGE_BYTES = 1 << 18
_BOILERPLATE_MASK = feature_mask(
    *"nav aside footer form dialog menu bottom side notice advert signup comment meta".split()
)


def train_block_classifier(
    pages: DataFrame,
    sample_size: int = 200,
    n_synthetic_pages: int = 4000,
    n_networks: int = 3,
) -> list[Weights]:
    """Train an ensemble of block classifiers without manual labels, one network per task.

    Training uses a bounded, hash-based sample of ``sample_size`` pages of up to 256 KiB each. Their
    words are used to generate ``n_synthetic_pages`` pages with known main text. Sampled pages with
    exactly one ``<article>`` also serve as weakly labelled examples. If the sample is empty, the
    generator falls back to built-in phrases.
    """
    html = F.when(
        F.octet_length("html").between(1, _MAX_SAMPLE_PAGE_BYTES), sanitize_text("html")
    )
    candidates = pages.select("page_id", "html", F.lit("page").alias("label"))
    samples = sample_by_label(
        candidates, html, F.xxhash64("page_id", "html"), sample_size, max_labels=1
    )
    sample = samples.get("page", [])

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seed in (seed for batch in batches for seed in batch["id"].to_pylist()):
            buffer = io.BytesIO()
            np.savez(buffer, **train_network(sample, n_synthetic_pages, seed))
            yield pa.record_batch({"weights": [buffer.getvalue()]})

    seeds = pages.sparkSession.range(n_networks, numPartitions=n_networks)
    networks = seeds.mapInArrow(train_partition, "weights binary").collect()
    return [dict(np.load(io.BytesIO(network.weights))) for network in networks]


def train_network(sample: list[str], n_synthetic_pages: int, seed: int) -> Weights:
    """Train one network of the ensemble. The seed sets its initial weights and synthetic pages."""
    generator = SyntheticPageGenerator(
        " ".join(parse_pages(sample).texts).split(), seed
    )
    synthetic_pages = [generator.page() for _ in range(n_synthetic_pages)]
    article_pages = [page for page in sample if page.lower().count("<article") == 1]
    batches = [
        *map(_build_synthetic_batch, _batch_by_length(synthetic_pages)),
        *map(_build_weakly_labelled_batch, _batch_by_length(article_pages)),
    ]
    batches = [
        batches[i] for i in np.random.default_rng(seed).permutation(len(batches))
    ]
    batches = [batch for batch in batches if len(batch[0])]
    weights = init_weights(batches[0][0].shape[1], _N_DENSE, _N_HIDDEN, seed)
    return trained(weights, batches, _EPOCHS)


def extract_main_text(html: Column | str, ensemble: Sequence[Weights]) -> Column:
    """Return the blocks of a full HTML page that are classified as main text, joined by spaces.

    Character references are decoded and whitespace is collapsed. Malformed markup is parsed on a
    best-effort basis. A null page, or one without main text, yields an empty string.
    """

    def extract_batch(pages: pa.Array) -> list[str]:
        parsed = parse_pages(pages.to_pylist())
        if not parsed.texts:
            return [""] * len(pages)
        is_main = predict_main_blocks(parsed, ensemble)
        page_spans = (slice(*bounds) for bounds in pairwise(offsets(parsed.lengths)))
        return [
            " ".join(compress(parsed.texts[span], is_main[span])) for span in page_spans
        ]

    return make_text_udf(extract_batch, "string")(html)


def predict_main_blocks(parsed: ParsedPages, ensemble: Sequence[Weights]) -> np.ndarray:
    """Return a boolean mask of the blocks that the ensemble classifies as main text."""
    features = build_block_features(parsed)
    lengths = np.array(parsed.lengths)
    return sum(log_odds(weights, features, lengths) for weights in ensemble) > 0


def build_block_features(parsed: ParsedPages) -> np.ndarray:
    """Build a matrix of tag path, hashed bag-of-words and shape features, one row per block."""
    blocks = np.array(parsed.blocks, np.int64).reshape(-1, 4).T
    boxes = np.array(parsed.boxes, np.int64).T
    texts = pa.array(parsed.texts, pa.large_string())
    shape_features = np.stack(
        _shape_features(texts, blocks, boxes, np.array(parsed.lengths)), axis=1
    )
    feature_groups = [
        _tag_path_features(blocks, boxes),
        _bag_of_words_features(texts),
        np.minimum(shape_features, 1.5),
    ]
    return np.concatenate(feature_groups, axis=1, dtype=np.float32)


def _tag_path_features(blocks: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """Multi-hot encode the flags of each block's box, parent, full tag path and inline tags."""
    (box, hints, inline_tags, _), (parents, flags, paths, *_) = blocks, boxes
    masks = np.stack(
        [flags[box] | hints, flags[parents[box]], paths[box] | hints, inline_tags], 1
    )
    bits = np.unpackbits(
        masks[..., None].view(np.uint8), 2, len(FEATURE_NAMES), "little"
    )
    return bits.reshape(len(box), 4 * len(FEATURE_NAMES))


def _bag_of_words_features(texts: pa.Array) -> np.ndarray:
    words = split_alphanumeric(texts)
    flat_indices = np.repeat(np.arange(len(texts)), words.counts) * _WORD_BUCKETS
    flat_indices += (words.hashes % _WORD_BUCKETS).view(np.int64)
    bucket_counts = np.bincount(
        flat_indices, minlength=len(texts) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)
    return bucket_counts / np.maximum(words.counts, 4)[:, None]


def _shape_features(
    texts: pa.Array, blocks: np.ndarray, boxes: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Compute size, link density and position features of each block and its enclosing boxes.

    The boxes are visited from the innermost outwards.
    """
    (block_box, *_, link_chars), (parents, _, paths, depths, starts, ends) = (
        blocks,
        boxes,
    )
    chars = pc.utf8_length(texts).to_numpy()
    non_link_chars = chars - np.minimum(link_chars, chars)
    is_headline = paths[block_box] & feature_mask("h1") != 0
    cum_chars, cum_non_link, cum_headlines = map(
        offsets, (chars, non_link_chars, is_headline)
    )
    page_idx = np.repeat(np.arange(len(lengths)), lengths)
    block_idx = np.arange(len(chars))
    page_non_link = np.bincount(page_idx, non_link_chars)[page_idx] + 1

    # Score each box by the number of non-link characters in its direct child paragraphs.
    container = np.where(
        ends[block_box] - starts[block_box] == 1, parents[block_box], block_box
    )
    scores = np.bincount(container, non_link_chars, len(parents))
    max_scores = np.ones(len(lengths))
    np.maximum.at(max_scores, page_idx, scores[container])

    features = [
        np.log(chars) / 5,
        non_link_chars / chars,
        np.log1p(depths[block_box]) / 2,
        np.asarray(pc.is_in(pc.utf8_slice_codeunits(texts, -1), pa.array(list(".!?")))),
        np.diff(container, prepend=-1) == 0,
        np.diff(container, append=-1) == 0,
        scores[container] == max_scores[page_idx],
    ]
    box = block_box
    for _ in range(_ANCESTORS):
        start, end = starts[box], ends[box]
        box_non_link = cum_non_link[end] - cum_non_link[start]
        features += [
            box_non_link / page_non_link,
            box_non_link / (cum_chars[end] - cum_chars[start]),
            scores[box] / max_scores[page_idx],
            np.log(end - start) / 2,
            cum_headlines[end] > cum_headlines[start],
            start == block_idx,
            end == block_idx + 1,
        ]
        box = parents[box]
    return features


def _batch_by_length(pages: Sequence[str]) -> list[list[str]]:
    """Batch pages with similar tag counts, so that few time steps process only a single page."""
    sorted_pages = sorted(pages, key=lambda page: page.count("<"))
    return [
        sorted_pages[i : i + _BATCH_PAGES]
        for i in range(0, len(sorted_pages), _BATCH_PAGES)
    ]


def _build_synthetic_batch(pages: list[str]) -> Batch:
    parsed = parse_pages(pages)
    labels = np.array([MAIN_TEXT_MARKER in text for text in parsed.texts], np.float32)
    parsed.texts = [text.replace(MAIN_TEXT_MARKER, "") for text in parsed.texts]
    return build_block_features(parsed), np.array(parsed.lengths), labels


def _build_weakly_labelled_batch(pages: list[str]) -> Batch:
    """Label blocks inside the article as main text, excluding nested boilerplate elements."""
    parsed, in_article = parse_pages(pages), []
    for box, (parent, flags, *_) in enumerate(parsed.boxes):
        inherits_label = (
            parent != box and in_article[parent] and not flags & _BOILERPLATE_MASK
        )
        in_article.append(inherits_label or bool(flags & feature_mask("article")))
    labels = [
        in_article[box] and not hints & _BOILERPLATE_MASK
        for box, hints, *_ in parsed.blocks
    ]
    return (
        build_block_features(parsed),
        np.array(parsed.lengths),
        np.array(labels, np.float32),
    )

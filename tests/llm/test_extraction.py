"""Tests for main text extraction. The HTML pages defined in this file are synthetic."""

import html
import re
import time

import numpy as np
import pytest

from reelrank.llm.corpus import read_table
from reelrank.llm.extraction import (
    train_block_classifier,
    predict_main_blocks,
    extract_main_text,
)
from reelrank.llm.lstm import ForwardPass, init_weights, log_odds
from reelrank.llm.page_blocks import parse_pages
from reelrank.llm.page_layouts import MAIN_TEXT_MARKER, SyntheticPageGenerator
from reelrank.llm.queries import extract_main_texts
from tests.llm.samples import by_id, documents, generate_text, read_table_rows

MENU_HTML = "<a href=/>Start</a> <a href=/a>World</a> <a href=/b>Culture</a>"
LINK_LIST_HTML = f"<ul>{'<li><a href=/1>Old post</a>' * 3}</ul>"
PAGE_TEMPLATES = [
    """<header><h1>The Daily</h1><nav>{menu}</nav></header><main><article><h1>{title}</h1>{text}
    </article><section id="comments"><h2>Comments</h2><article><p>{other}</p></article></section>
    </main><aside><p>{other}</p></aside><footer><p>{short}</p></footer>""",
    """<div id="cookieBar">{short}</div><div class="topnav">{menu}</div><div class="wrap"><div
    class="post"><h2>{title}</h2>{text}</div><div class="sidebar"><p>{other}</p>{list}</div></div>
    <div class="user-comments"><div class=c><p>{other}</p></div></div><div id=foot>{short}</div>""",
    """<table><tr><td colspan=2>{menu}<tr><td>{list}<td><h1>{title}</h1>{text}<tr><td colspan=2>
    &copy; 2020 {menu}</table>""",
    """<div>{menu}</div><div><div><h1>{title}</h1>{text}</div><div><h3>More</h3>{list}</div></div>
    <div>Copyright 2022. {menu}</div>""",
    """<body class="has-sidebar"><nav>{list}</nav><article><header><h1>{title}</h1></header><div
    class="ad-slot">{short}</div>{text}<aside>{other}</aside><form><p>{short}</p><input></form>
    <div class="comments"><p>{other}</p></div></article>""",
    """<font><div id=story><h1>{title}</h1></font>{text}<span class="sponsored">{short}</span></div>
    <site-part class="sidebar"><div><p>{other}</p></div></site-part>""",
    "<h1>{title}</h1>{text}",
]


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return train_block_classifier(read_table(spark, small_dir, "pages"))


def extract_page_texts(spark, pages, classifier) -> list[str]:
    rows = by_id(
        documents(spark, pages).select("doc_id", extract_main_text("text", classifier))
    )
    return [rows[doc_id][1] for doc_id in range(len(pages))]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a<b>b</b>\n c<br>d<p>&lt;e&gt;&nbsp;&#233;&amp;amp;",
            ["ab c", "d", "<e> é&amp;"],
        ),
        (
            "<title>t</title><script>a='</p>'</script><STYLE>p{}</style >x<!-- <p>y -->z",
            ["xz"],
        ),
        ("<a title='1 > 0'>a</a> 1 < 2 <3", ["a 1 < 2 <3"]),
        (
            "<div>a<div hidden>b<p>c</div>d<i style='display: none'>e</i></div>",
            ["a", "d"],
        ),
        ("<b><p>a</b>b<a href=x><p>c</a>d", ["ab", "cd"]),
        ("<svg/>a<select><option>b</select><script src=c />d<!-- never closed", ["ad"]),
        (
            "</div></p>a<![CDATA[b]]><?c?><li>d<li>e<div class='never closed",
            ["a", "d", "e"],
        ),
    ],
)
def test_parses_pages_into_visible_text_blocks(page, blocks):
    assert parse_pages([page]).texts == blocks


@pytest.mark.parametrize(
    "piece", ["<a ", "<div>", "</b>", "<!--", "<a b='", "<b><p>x", "<script "]
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    parse_pages(["<i>" + piece * 50_000])
    assert time.process_time() - start_time < 3


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5])
    features = rng.normal(size=(14, 6))
    labels = rng.integers(0, 2, 14)
    weights = {
        name: weight.astype(float) for name, weight in init_weights(6, 5, 3).items()
    }

    def loss(name, delta):
        logits = log_odds(weights | {name: weights[name] + delta}, features, lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in (
        ForwardPass(weights, features, lengths).gradients(labels).items()
    ):
        delta = rng.normal(size=gradient.shape) * 1e-6
        finite_diff = (loss(name, delta) - loss(name, -delta)) / 2
        assert (gradient * delta).sum() == pytest.approx(
            finite_diff, rel=1e-4, abs=1e-14
        )


def test_block_context_is_bidirectional_and_limited_to_its_page():
    features = np.random.default_rng(0).normal(size=(8, 6))
    lengths = np.array([3, 5])
    weights = init_weights(6, 8, 3)
    for block_index in (3, 7):
        perturbed = features + 3 * (np.arange(8) == block_index)[:, None]
        changed = log_odds(weights, perturbed, lengths) != log_odds(
            weights, features, lengths
        )
        assert changed.tolist() == [False] * 3 + [True] * 5


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    rows = by_id(extract_main_texts(spark, medium_dir))
    for page in read_table_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert rows[page["page_id"]][1:] == (page["url"], text, len(text))


def test_classifier_is_accurate_on_held_out_layouts(labeller):
    generator = SyntheticPageGenerator(
        generate_text(5000, "unseen", "fr").split(), seed=7
    )
    parsed = parse_pages([generator.page() for _ in range(400)])
    labels = np.array([MAIN_TEXT_MARKER in text for text in parsed.texts])
    parsed.texts = [text.replace(MAIN_TEXT_MARKER, "") for text in parsed.texts]
    assert (predict_main_blocks(parsed, labeller) == labels).mean() > 0.985


def test_extracts_articles_from_handwritten_layouts(spark, labeller):
    title = generate_text(5, "t")
    paragraphs = [generate_text(size, size) + "." for size in (40, 3, 70, 25)]
    boilerplate = {
        "menu": MENU_HTML,
        "list": LINK_LIST_HTML,
        "other": generate_text(45, "o") + ".",
        "short": generate_text(9, "s"),
    }
    text = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    pages = [
        template.format(title=title, text=text, **boilerplate)
        for template in PAGE_TEMPLATES
    ]
    assert extract_page_texts(spark, pages, labeller) == [
        " ".join([title, *paragraphs])
    ] * len(pages)


def test_extracts_very_long_article_in_full(spark, labeller):
    paragraphs = [generate_text(1 + n % 40, n) for n in range(5000)]
    page = f"<nav>{MENU_HTML}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>x</footer>"
    assert extract_page_texts(spark, [page], labeller) == [" ".join(paragraphs)]


def test_pages_without_an_article_return_empty_text(spark, labeller):
    pages = [
        None,
        "",
        "<html></html>",
        f"<nav>{LINK_LIST_HTML}</nav><footer>{generate_text(12, 1)}</footer>",
    ]
    assert extract_page_texts(spark, pages, labeller) == [""] * 4

"""Synthetic web pages with labeled main text, used to train the block classifier.

Articles and boilerplate share the same vocabulary, so the classifier must learn from structure. A
page may use semantic tags, descriptive class names, or neither.
"""

import html
import random
from collections.abc import Callable, Sequence

# Prefix that labels each main text block in a synthetic page.
MAIN_TEXT_MARKER = "\ue000"

# Semantic tags and common class names for each page section.
_PAGE_SECTIONS = {
    "article": (
        "article article main",
        "post entry story article content main-content page",
    ),
    "body": (
        "div section",
        "entry-content article-body post-body text prose story-body content",
    ),
    "title": ("header div", "entry-header article-header post-head title headline"),
    "top": ("header", "header site-header masthead topbar top banner brand"),
    "menu": ("nav", "nav navbar menu main-menu breadcrumbs pagination links topnav"),
    "side": (
        "aside aside section",
        "sidebar side widget related popular rail related-posts more",
    ),
    "notice": (
        "div dialog aside",
        "cookie-banner consent notice alert modal gdpr disclaimer",
    ),
    "advert": (
        "div aside",
        "ad ads advert ad-slot sponsor promo sponsored-content banner",
    ),
    "signup": ("form", "newsletter subscribe signup login search form"),
    "comments": (
        "section div",
        "comments comment-list discussion responses replies thread",
    ),
    "comment": (
        "article div li",
        "comment comment-body reply comment-content response item",
    ),
    "meta": ("div footer p", "byline meta share social tags author post-meta"),
    "bottom": ("footer", "footer site-footer foot bottom copyright legal"),
    "frame": (
        "div",
        "wrapper container row col has-sidebar content-sidebar-wrap main content",
    ),
}
# Typical boilerplate text for each section.
_BOILERPLATE_PHRASES = {
    "menu": "Home|About us|Contact|News|Sport|Privacy policy|Terms of use|Log in|Next|Previous",
    "side": "Related articles|Most read|You may also like|Recent posts|Categories|About the author",
    "notice": "We use cookies to improve your experience. By continuing you accept our policy.|"
    "This site uses cookies.|Please enable JavaScript to view this site.|Accept all cookies",
    "advert": "Advertisement|Sponsored|Buy now and save 50% today!|Special offer: free shipping",
    "signup": "Subscribe to our newsletter|Your email address|Sign up|Search|Leave a reply|Name",
    "comments": "Comments|3 comments|12 responses|Join the discussion|Reader comments",
    "comment": "user42 says:|Anonymous wrote:|2 hours ago|Guest on 3 May 2021|Reply",
    "meta": "Share this article|Posted on 12 March 2020|By our staff|Tags:|5 min read|Follow us",
    "bottom": "© 2021 Example Ltd. All rights reserved.|Copyright 2019|Powered by Example",
}
# Page styles, as per-section probabilities of (a semantic tag, a descriptive class name).
_MARKUP_PROBABILITIES = (
    (1, 0),
    (1, 1),
    (0, 1),
    (0.5, 0.8),
    (0.7, 0.3),
    (0, 0),
    (0, 0),
    (0, 0),
)
_LINK_TEMPLATES = ["{} | ", "{} ", "{}<br>", "<p>{}</p>", "<div>{}</div>"]


class SyntheticPageGenerator:
    """Generates randomly styled HTML pages from contiguous spans of the given ``words``."""

    def __init__(self, words: Sequence[str], seed: int = 0):
        fallback_words = (
            " ".join(_BOILERPLATE_PHRASES.values()).replace("|", " ").split()
        )
        self._words = [
            html.escape(word.replace(MAIN_TEXT_MARKER, "x")) for word in words
        ] or fallback_words
        self._draws = random.Random(seed)
        self._tagged = self._named = self._stock = 0.0
        self._paragraph, self._paragraph_words = "", 0

    def page(self) -> str:
        """Generate the HTML for a new page."""
        choice = self._draws.choice
        self._tagged, self._named = choice(_MARKUP_PROBABILITIES)
        self._stock, self._paragraph_words = choice([0, 0, 0.5, 1]), choice(
            [10, 40, 60, 90, 150]
        )
        self._paragraph = choice(["<p>{}</p>"] * 4 + ["<div>{}</div>", "{}<br><br>"])
        before_article = self._some(0.15, self._menu, self._advert, self._notice)
        after_article = self._some(
            0.2, self._meta, self._side, self._advert, self._signup
        )
        after_article += self._some(0.5, self._comments)
        if self._chance(0.3):
            main_column = (
                before_article + self._main_frame(self._article()) + after_article
            )
        else:
            main_column = self._main_frame(
                before_article + self._article() + after_article
            )
        left = self._some(0.2, self._side, self._menu)
        right = self._some(0.5, self._side) + self._some(0.1, self._advert)
        header = self._some(0.6, self._top, self._menu) + self._some(
            0.2, self._advert, self._notice
        )
        footer = self._some(0.85, self._bottom)
        if self._chance(0.12):
            cells = (
                [header],
                [left, choice([main_column, self._article_content()]), right],
                [footer],
            )
            rows = (
                "".join(f"<td>{self._unwrapped(cell)}" for cell in row) for row in cells
            )
            body = f"<table><tr>{'<tr>'.join(rows)}</table>"
        else:
            body = self._frame(
                header + self._frame(left + main_column + right) + footer
            )
        body = (
            self._some(0.2, self._notice)
            + body
            + self._some(0.1, self._notice, self._advert)
        )
        if self._chance(0.05):
            body = choice([self._article, self._article_content])()
        elif self._chance(0.02):
            body = f"<form>{body}</form>"
        elif self._is_marked() and self._chance(0.06):
            body = header + choice(["", self._article_content()]) + right + footer
        body_class = (
            choice(["", "", "", "single-post", "has-sidebar", "nav-open"])
            if self._named
            else ""
        )
        return (
            f'<html><body class="{body_class}">{body}</body></html>'
            if self._chance(0.95)
            else body
        )

    def _article(self) -> str:
        boilerplate = self._some(
            0.12, self._meta, self._side, self._comments, self._signup
        )
        return self._part(
            "article", self._article_content() + boilerplate * self._is_marked()
        )

    def _article_content(self) -> str:
        tag = self._draws.choice(["h1"] * 6 + ["h2"])
        title = f"<{tag}>{self._main(1, 12)}</{tag}>" if self._chance(0.75) else ""
        title += self._some(0.2 * self._is_marked(), self._meta)
        if title and self._chance(0.2):
            title = self._part("title", title)
        text = self._article_text() if not title or self._chance(0.98) else ""
        return title + (self._part("body", text) if self._chance(0.3) else text)

    def _article_text(self) -> str:
        """Generate the article body.

        Without semantic tags or class names, length is the only signal that identifies an article,
        and links are the only boilerplate inserted into it.
        """
        blocks = []
        paragraph_counts = [1, 1, 2, 3, 4, 5, 6, 8, 12, 20]
        for _ in range(
            self._draws.choice(
                paragraph_counts
                if self._is_marked()
                else paragraph_counts[1:] + paragraph_counts[4:]
            )
        ):
            blocks.append(self._paragraph.format(self._main(1, self._paragraph_words)))
            if self._chance(0.15):
                blocks.insert(-self._draws.randint(0, 1) or len(blocks), self._insert())
            if self._is_marked():
                boilerplate_builders = (
                    self._advert,
                    self._side,
                    self._signup,
                    self._notice,
                )
                blocks[-1] += self._some(0.025, *boilerplate_builders)
            else:
                blocks[-1] += self._some(0.03, self._plug)
        if not self._chance(0.2):
            return "".join(blocks)
        tag = self._draws.choice(["section", "div"])
        group_size = self._draws.randint(1, 5)
        groups = (
            "".join(blocks[i : i + group_size])
            for i in range(0, len(blocks), group_size)
        )
        return self._some(0.5, self._plug).join(
            f"<{tag}>{group}</{tag}>" for group in groups
        )

    def _plug(self) -> str:
        return self._part("advert", self._link(self._saying("advert", 14)))

    def _insert(self) -> str:
        """Generate a non-paragraph main text element, such as a heading, list or table."""
        tag = self._draws.choice(
            "h2 h2 h3 ul ol dl table blockquote pre figure".split()
        )
        if tag in ("ul", "ol", "dl"):
            item_tag = "dd" if tag == "dl" else "li"
            content = self._times(
                2, 5, lambda: f"<{item_tag}>{self._main(1, 25)}</{item_tag}>"
            )
        elif tag == "table":
            row_template = "<tr><td>{}</td><td>{}</td></tr>"
            content = self._times(
                1, 3, lambda: row_template.format(self._main(1, 3), self._main(1, 12))
            )
        elif tag == "figure":
            content = f"<img src=a><figcaption>{self._main(2, 14)}</figcaption>"
        elif tag == "blockquote" and self._chance(0.5):
            content = f"<p>{self._main(3, 60)}</p>"
        else:
            content = self._main(1, 8 if tag.startswith("h") else 60)
        return f"<{tag}>{content}</{tag}>"

    def _top(self) -> str:
        tag = self._draws.choice(["h1", "div", "div", "p", "span"])
        site_name = (
            self._link(self._text(1, 3)) if self._chance(0.6) else self._text(1, 4)
        )
        tagline = self._lines("menu", 0, 1, 14)
        widgets = self._some(0.4, self._menu) + self._some(0.15, self._signup)
        return self._part("top", f"<{tag}>{site_name}</{tag}>{tagline}{widgets}")

    def _menu(self) -> str:
        return self._part("menu", self._links("menu", 2))

    def _side(self) -> str:
        def build_teaser() -> str:
            tag = "article" if self._chance(self._tagged / 2) else "div"
            title = self._link(self._text(2, 9))
            return f"<{tag}><h4>{title}</h4><p>{self._text(5, 30)}</p></{tag}>"

        build_content = self._draws.choice(
            [
                lambda: self._links("menu", 10),
                lambda: self._lines("side", 1, 2, 40) + self._links("menu", 6),
                lambda: self._times(1, 3, build_teaser),
                lambda: self._lines("side", 1, 3, 60),
            ]
        )
        return self._part("side", self._heading("side") + build_content())

    def _notice(self) -> str:
        action = self._draws.choice(
            ["", "<button>OK</button>", self._link(self._text(1, 2))]
        )
        return self._part("notice", self._lines("notice", 1, 1, 35) + action)

    def _advert(self) -> str:
        if self._chance(self._named / 8):
            return f'<p><span class="ad">{self._saying("advert", 20)}</span></p>'
        text = self._lines("advert", 1, 2, 25)
        return self._part("advert", self._link(text) if self._chance(0.4) else text)

    def _signup(self) -> str:
        field_template = "<label>{} <input name=a></label>"
        fields = self._times(
            0, 2, lambda: field_template.format(self._saying("signup", 3))
        )
        content = self._lines("signup", 0, 2, 20) + fields + "<button>Go</button>"
        form = f"<form>{content}</form>"
        return (
            self._part("signup", self._heading("signup") + form)
            if self._chance(0.4)
            else form
        )

    def _comments(self) -> str:
        start_tag, end_tag = self._part("comment", "\0", may_be_plain=True).split("\0")
        author_template = self._draws.choice(
            [
                "",
                "<b>{}</b> ",
                "<div>{}</div>",
                "<h4>{}</h4>",
                "<p><a href=a>{}</a></p>",
            ]
        )
        reply = self._draws.choice(
            ["", "", f"<div>{self._link(self._saying('comment', 1))}</div>"]
        )
        tag = self._draws.choice(["p", "p", "div", "span"])
        max_words = self._draws.choice([15, 40, 90])

        def build_comment() -> str:
            text = self._times(
                1, 2, lambda: f"<{tag}>{self._text(2, max_words)}</{tag}>"
            )
            return (
                start_tag
                + author_template.format(self._saying("comment", 3))
                + text
                + reply
                + end_tag
            )

        comments = self._times(1, 6, build_comment) + self._some(0.25, self._signup)
        return self._part("comments", self._heading("comments") + comments)

    def _meta(self) -> str:
        links = self._times(0, 4, lambda: " " + self._link(self._text(1, 2)))
        return self._part("meta", self._saying("meta", 5) + links)

    def _bottom(self) -> str:
        links = self._links("menu", 3) if self._chance(0.5) else ""
        parts = [links, self._lines("bottom", 1, 2, 30)]
        return self._part("bottom", "".join(self._draws.sample(parts, 2)))

    def _main_frame(self, content: str) -> str:
        return (
            f"<main>{content}</main>"
            if self._chance(self._tagged / 2)
            else self._frame(content)
        )

    def _unwrapped(self, content: str) -> str:
        """Unwrap a single <div> on pages without semantic markup, as a table cell needs none."""
        is_single_div = content.startswith("<div") and content.count("<div") == 1
        return (
            content.partition(">")[2]
            if is_single_div and not self._is_marked()
            else content
        )

    def _is_marked(self) -> bool:
        return bool(self._tagged or self._named)

    def _frame(self, content: str) -> str:
        for _ in range(self._draws.choice([0, 0, 1, 1, 2])):
            content = self._part("frame", content, may_be_plain=True)
        return content

    def _part(self, section: str, content: str, may_be_plain: bool = False) -> str:
        """Wrap content in an element for the given page section.

        On pages with any semantic markup, a section with a generic tag usually gets a class name.
        """
        tags, class_names = (choices.split() for choices in _PAGE_SECTIONS[section])
        tag = self._draws.choice(tags) if self._chance(self._tagged) else "div"
        needs_class = tag in ("div", "section", "p") and self._is_marked()
        has_class = self._chance(
            0.9 if needs_class and not may_be_plain else self._named * 0.8
        )
        return f'<{tag} class="{self._draws.choice(class_names) if has_class else ""}">{content}</{tag}>'

    def _heading(self, section: str) -> str:
        tag = self._draws.choice(["h2", "h3", "h4", "div"])
        return f"<{tag}>{self._saying(section, 4)}</{tag}>" if self._chance(0.6) else ""

    def _lines(
        self, section: str, min_lines: int, max_lines: int, max_words: int
    ) -> str:
        template = self._draws.choice(
            ["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{} ", "{} "]
        )
        return self._times(
            min_lines,
            max_lines,
            lambda: template.format(self._saying(section, max_words)),
        )

    def _links(self, section: str, max_words: int) -> str:
        template = self._draws.choice(["<li>{}</li>"] * 3 + _LINK_TEMPLATES)
        links = self._times(
            2, 6, lambda: template.format(self._link(self._saying(section, max_words)))
        )
        return f"<ul>{links}</ul>" if template.startswith("<li>") else links

    def _main(self, min_words: int, max_words: int) -> str:
        link_suffix = (
            f" {self._link(self._text(1, 4))} {self._text(1, 6)}"
            if self._chance(0.15)
            else ""
        )
        return MAIN_TEXT_MARKER + self._text(min_words, max_words) + link_suffix

    def _saying(self, section: str, max_words: int) -> str:
        if self._chance(self._stock):
            return self._draws.choice(_BOILERPLATE_PHRASES[section].split("|"))
        return self._text(1, max_words)

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._draws.randrange(len(self._words))
        words = self._words
        n_words = self._draws.randint(min_words, max_words)
        return " ".join(words[i % len(words)] for i in range(start, start + n_words))

    def _link(self, content: str) -> str:
        return f"<a href=a>{content}</a>"

    def _times(self, min_count: int, max_count: int, builder: Callable[[], str]) -> str:
        return "".join(
            builder() for _ in range(self._draws.randint(min_count, max_count))
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        selected = [builder for builder in builders if self._chance(probability)]
        return "".join(
            builder() for builder in self._draws.sample(selected, len(selected))
        )

    def _chance(self, probability: float) -> bool:
        return self._draws.random() < probability

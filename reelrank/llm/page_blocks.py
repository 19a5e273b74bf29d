"""Parse HTML into visible text blocks and their positions in the DOM tree.

A line break also ends a block. The parser accepts any input and runs in linear time.
"""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

# Void elements (no end tag), block-level elements, and elements not rendered as text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags used as model features. Tags in the same entry share one feature.
_TAG_GROUPS = (
    *"article main section div p h1 h2 li blockquote pre header footer aside a time".split(),
    *(
        "h3 h4 h5 h6",
        "ul ol dl",
        "dd dt",
        "table",
        "td th caption",
        "figure figcaption",
    ),
    *(
        "nav menu",
        "form fieldset label legend input select button",
        "dialog",
        "small address",
    ),
)
# Prefix patterns for class, id and role tokens, keyed by the page section they usually indicate.
_HINT_PATTERNS = {
    "content": r"article|content|entry|post\b|story|main\b|body|text\b|prose",
    "menu": r"nav|\w+nav\b|\w*menu|breadcrumb|crumb|pag(er|ination)|toolbar|tabs|skip|links",
    "top": r"header|hdr|head\b|masthead|top(bar)?\b|banner|logo|brand",
    "bottom": r"foot(er)?\b|ftr|bottom|copyright|legal|colophon|contentinfo|imprint",
    "side": r"side|aside|widget|rail\b|complementary|related|recommend|popular|trend|teaser|more",
    "notice": r"cookie|consent|gdpr|notice|notif|alert|popup|modal|overlay|dialog|disclaim|paywall",
    "advert": r"ads?\b|adv|ad(box|slot|unit|sense|sby)|sponsor|promo|commercial",
    "signup": r"form\b|newsletter|subscri|sign ?up|login|search",
    "comment": r"comment(?!ary)|cmt|repl(y|ies)|respon(d|ses?\b)|discuss|disqus|thread|feedback",
    "meta": r"share|sharing|social|byline|meta\b|author|date|tags?\b",
}
FEATURE_NAMES = (*_TAG_GROUPS, *_HINT_PATTERNS)

_TAG_MASKS = {
    tag: 1 << bit for bit, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}
_HINT_MASKS = {
    re.compile(rf"\b(?:{_HINT_PATTERNS[name]})"): 1 << FEATURE_NAMES.index(name)
    for name in _HINT_PATTERNS
}
_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    | (script|style|title|textarea|noscript|iframe)(?=[\s/>]){_TAG_BODY_PATTERN}
      (?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
    | (/?)([a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>?
    | [!?/][^>]*+>?)""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE_RE = re.compile("class|id|role|style|hidden", re.IGNORECASE)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")


def feature_mask(*names: str) -> int:
    """Return the feature bitmask for the given tag and hint names."""
    return sum(
        {_TAG_MASKS.get(name) or 1 << FEATURE_NAMES.index(name) for name in names}
    )


@dataclass
class ParsedPages:
    """Text blocks from a batch of pages, and the *boxes* (block-level elements) containing them.

    Attributes:
        lengths: The number of blocks in each page.
        texts: The text of each block, with character references decoded and whitespace collapsed.
        blocks: Per block: the box index, the hint mask of the inline elements enclosing all of its
            text, the mask of the inline tags it contains, and its number of link characters.
        boxes: Per box: the parent index, its own feature mask, the combined mask of its path from
            the root, its depth, and its start and end (exclusive) block indices. A page's root is
            its own parent.
    """

    lengths: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    blocks: list[tuple[int, int, int]] = field(default_factory=list)
    boxes: list[list[int]] = field(default_factory=list)


def parse_pages(pages: list[str]) -> ParsedPages:
    """Parse HTML pages, skipping scripts, styles, comments, controls and hidden elements."""
    parsed = ParsedPages()
    attribute_cache = {"": (0, False)}
    for page in pages:
        _Parser(parsed, attribute_cache).parse(page)
    return parsed


class _OpenElement(NamedTuple):
    """An entry on the parser's stack of open elements.

    Attributes:
        box: The index of the nearest enclosing box, which may be the element itself.
        box_at: The stack index of that box.
        hints: The hint mask of the inline elements from that box down to this element.
    """

    name: str
    box: int
    box_at: int
    hints: int
    is_hidden: bool
    is_link: bool


class _Parser:
    def __init__(
        self, parsed: ParsedPages, attribute_cache: dict[str, tuple[int, bool]]
    ):
        self._outline = parsed
        self._known_attributes = attribute_cache
        root = len(parsed.boxes)
        parsed.boxes.append([root, 0, 0, 0, len(parsed.texts), 0])
        self._stack = [_OpenElement("", root, 0, 0, False, False)]
        self._places_by_name = defaultdict(list, {"": [0]})
        self._pieces: list[str] = []
        self._inline_tags = 0
        self._hints = -1
        self._link_chars = 0

    def parse(self, page: str) -> None:
        first_block = len(self._outline.texts)
        parts = [None] * 4 + _MARKUP_RE.split(page.removeprefix("\ufeff"))
        for is_end_tag, name, attributes, text in zip(
            *(parts[n::5] for n in range(1, 5))
        ):
            if name and is_end_tag:
                self._end(name.lower())
            elif name:
                self._start(name.lower(), attributes)
            if text and not (element := self._stack[-1]).is_hidden:
                self._pieces.append(text := html.unescape(text))
                if not text.isspace():
                    self._hints &= element.hints
                    self._link_chars += element.is_link * len(text)
        self._close(0)
        self._outline.lengths.append(len(self._outline.texts) - first_block)

    def _start(self, name: str, attributes: str) -> None:
        if attributes not in self._known_attributes:
            self._known_attributes[attributes] = _parse_attributes(attributes)
        hints, is_hidden = self._known_attributes[attributes]
        stack, boxes = self._stack, self._outline.boxes
        if name in _BLOCK_TAGS:
            self._finish_block()
            tags_to_close = _IMPLIED_END_TAGS.get(name, ())
            while (
                enclosing_tag := stack[stack[-1].box_at].name
            ) == "p" or enclosing_tag in tags_to_close:
                self._close(stack[-1].box_at)
        elif name == "br":
            self._finish_block()
        else:
            self._inline_tags |= _TAG_MASKS.get(name, 0)
        if name in _VOID_TAGS or (name in _NON_TEXT_TAGS and attributes.endswith("/")):
            return
        _, box, box_stack_index, parent_hints, in_hidden, in_link = stack[-1]
        hints |= parent_hints
        if name in _BLOCK_TAGS:
            mask, (_, _, path_mask, depth, _, _) = (
                hints | _TAG_MASKS.get(name, 0),
                boxes[box],
            )
            boxes.append(
                [box, mask, path_mask | mask, depth + 1, len(self._outline.texts), 0]
            )
            box = len(boxes) - 1
            box_stack_index = len(stack)
            hints = 0
        self._places_by_name[name].append(len(stack))
        is_hidden = is_hidden or in_hidden or name in _NON_TEXT_TAGS
        stack.append(
            _OpenElement(
                name, box, box_stack_index, hints, is_hidden, in_link or name == "a"
            )
        )

    def _end(self, name: str) -> None:
        """Handle an end tag. Inline formatting tags do not close boxes opened inside them."""
        if stack_indices := self._places_by_name[name]:
            closes_boxes = (
                name in _BLOCK_TAGS
                or name == "a"
                or self._stack[stack_indices[-1]].is_hidden
            )
            if closes_boxes or stack_indices[-1] > self._stack[-1].box_at:
                self._close(stack_indices[-1])
        elif name in ("p", "br"):
            self._finish_block()

    def _close(self, stack_index: int) -> None:
        """Close the element at ``stack_index`` and all of its open descendants."""
        stack = self._stack
        if stack[-1].box_at >= stack_index:
            self._finish_block()
        while len(stack) > stack_index:
            element = stack.pop()
            self._places_by_name[element.name].pop()
            if element.box_at == len(stack):
                self._outline.boxes[element.box][-1] = len(self._outline.texts)

    def _finish_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._outline.texts.append(text)
            box = self._stack[-1].box
            self._outline.blocks.append(
                (box, self._hints, self._inline_tags, self._link_chars)
            )
        self._pieces.clear()
        self._inline_tags, self._hints, self._link_chars = 0, -1, 0


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the hint mask for an element's class, id and role, and whether it is hidden."""
    if not _RELEVANT_ATTRIBUTE_RE.search(attributes):
        return 0, False
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    tokens = " ".join(_NAME_TOKEN_RE.findall(names)).lower()
    hint_mask = sum(
        mask for pattern, mask in _HINT_MASKS.items() if pattern.search(tokens)
    )
    return hint_mask, "hidden" in values or bool(
        _HIDDEN_STYLE_RE.search(values.get("style", ""))
    )

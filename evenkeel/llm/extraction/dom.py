"""Parse HTML into a tree of block elements with text runs as leaves."""

import re
from dataclasses import dataclass
from html.parser import HTMLParser

TEXT = "#text"
# In training pages, this attribute labels an element and its descendants as "keep" or "drop".
LABEL_ATTRIBUTE = "data-main-text"

# Keywords in an element's tag, class, id and role that hint at its purpose, by category.
HINT_WORDS = {
    "content": "article content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip toc",
    "header": "banner head header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser widget",
    "advert": "ad ads adsense advert advertisement advertising promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "form": "form login newsletter search signup subscribe",
    "comment": "comment comments discussion disqus feedback replies reply respond responses",
    "social": "follow share sharing social tags",
}

# Element categories, based on the HTML standard.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop it.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

_HINT_BITS = {
    word: 1 << bit
    for bit, words in enumerate(HINT_WORDS.values())
    for word in words.split()
}
_HINT_ATTRIBUTES = ("class", "id", "role", "itemprop")
_ATTRIBUTE_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# References far outside the Unicode range. Python rejects integers with thousands of digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """A block element or a text run. ``hints`` is a bitmask of ``HINT_WORDS`` categories."""

    tag: str
    parent: int
    hints: int = 0
    text: str = ""
    link_chars: int = 0
    controls: int = 0
    is_labelled_main: bool = False


def parse(html: str) -> list[Node]:
    """Parse a page into nodes in document order, starting with a root whose parent is -1.

    Any string is accepted. As in browsers, missing end tags are implied and unmatched ones ignored.
    Text runs end at block boundaries and line breaks, with whitespace collapsed to single spaces.
    """
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html))
    builder.close()
    builder.end_run()
    return builder.nodes


@dataclass(slots=True)
class _OpenElement:
    """An open element on the parser stack, with the state that its text inherits."""

    tag: str
    block: int
    inline_hints: int = 0
    in_link: bool = False
    is_hidden: bool = False
    is_main: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", -1)]
        self._stack = [_OpenElement("body", 0)]
        self._depths: dict[str, list[int]] = {}
        self._parts: list[str] = []
        self._run: Node | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS or tag == "hr":
            self._close(self._depth_of(("p",)))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._depth_of, _IMPLIED_END_TAGS[tag])
            self._close(close_depth if close_depth > scope_depth else 0)
        parent = self._stack[-1]
        self.nodes[parent.block].controls += tag in _FORM_CONTROL_TAGS
        if tag not in _VOID_TAGS:
            self._open(tag, dict(attrs), parent)
        elif tag in ("br", "hr") and not parent.is_hidden:
            self.end_run()

    def handle_endtag(self, tag: str) -> None:
        self._close(self._depth_of((tag,)))
        if tag in ("p", "br") and not self._stack[-1].is_hidden:
            self.end_run()

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.is_hidden:
            return
        if not data.isspace():
            if self._run is None:
                self._run = Node(TEXT, element.block, element.inline_hints)
                self._run.is_labelled_main = element.is_main
            self._run.hints &= element.inline_hints
            self._run.link_chars += len(data.strip()) if element.in_link else 0
        self._parts.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_run(self) -> None:
        """Flush any text buffered since the last boundary into a leaf node."""
        if self._run is not None:
            self._run.text = " ".join("".join(self._parts).split())
            if self._run.text:
                self.nodes.append(self._run)
        self._run, self._parts = None, []

    def _open(
        self, tag: str, attributes: dict[str, str | None], parent: _OpenElement
    ) -> None:
        hints = _HINT_BITS.get(tag, 0)
        is_hidden = tag in _NON_PROSE_TAGS
        is_main = parent.is_main
        if attributes:
            hint_text = " ".join(
                attributes.get(name) or "" for name in _HINT_ATTRIBUTES
            )
            for word in _ATTRIBUTE_WORD_PATTERN.findall(hint_text):
                hints |= _HINT_BITS.get(word.lower(), 0)
            style = attributes.get("style") or ""
            is_hidden = (
                is_hidden
                or "hidden" in attributes
                or bool(_HIDDEN_STYLE_PATTERN.search(style))
            )
            if LABEL_ATTRIBUTE in attributes:
                is_main = attributes[LABEL_ATTRIBUTE] == "keep"
        block = parent.block
        is_hidden = is_hidden or parent.is_hidden
        if tag in _BLOCK_TAGS and not is_hidden:
            self.end_run()
            self.nodes.append(Node(tag, block, hints))
            block, hints = len(self.nodes) - 1, 0
        else:
            hints |= parent.inline_hints
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self._depths.setdefault(tag, []).append(len(self._stack))
        self._stack.append(_OpenElement(tag, block, hints, in_link, is_hidden, is_main))

    def _depth_of(self, tags: tuple[str, ...]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none does."""
        max_depth = 0
        for tag in tags:
            if depths := self._depths.get(tag):
                max_depth = max(max_depth, depths[-1])
        return max_depth

    def _close(self, depth: int) -> None:
        while 0 < depth < len(self._stack):
            element = self._stack.pop()
            self._depths[element.tag].pop()
            if element.tag in _BLOCK_TAGS and not element.is_hidden:
                self.end_run()

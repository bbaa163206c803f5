"""Parse an HTML page into block elements and their text, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"""
    r"""|(script|style|title|textarea|noscript|iframe)(?=[\s>])(?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))"""
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE,
)
# These character references are outside the Unicode range and may exceed Python's digit limit for parsing integers.
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")
_NAMING_ATTRIBUTES = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"""(?i)\shidden(?:=|\s*/?$|\s+[\w-]+=)|display\s*:\s*none|aria-hidden\s*=\s*["']?true"""
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_TERMS, _CELLS = {"dd", "dt"}, {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}
# Tags and class, id or role keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``role`` is a hash of the tags, names and sibling indexes along its DOM path."""

    tag: str
    parent: "Element | None"
    role: int
    furniture: bool = False
    header: bool = False
    seen: dict[str, int] = field(default_factory=dict)


class Block(NamedTuple):
    """A run of text between block tags, with the number of characters inside links."""

    element: Element
    text: str
    linked: int

    @property
    def token(self) -> int:
        """Return a deterministic hash of the text and its element's role."""
        return _hash(self.text, self.element.role + 1)


def _hash(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _classify_tag(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return ``(name, is_boilerplate, is_header)``. The name is the tag plus up to two class, id or role words."""
    if not attributes:
        return tag, tag in _BOILERPLATE_TAGS, tag == "header"
    words = [
        word.lower()
        for word in _NAME_WORD.findall(" ".join(_NAMING_ATTRIBUTES.findall(attributes)))
    ]
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(words)
        or bool(_HIDDEN.search(attributes))
    )
    return (
        " ".join([tag, *words[:2]]),
        is_boilerplate,
        tag == "header" or "header" in words,
    )


class Page:
    """A parsed page, with its ``elements`` (parents first) and text ``blocks`` in document order.

    Scripts, styles, comments and inline boilerplate are skipped. Character references are decoded,
    whitespace and single line breaks collapse to one space, and two consecutive line breaks end a block.
    """

    def __init__(self, html: str):
        self.elements = [Element("body", None, 0)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._in_link = False
        self._linked = 0
        self._after_break = False
        self._muted: list[tuple[str, Element]] = []
        parts = _MARKUP.split(html)
        self._text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                self._tag(tag.lower(), bool(closing_slash), attributes)
            if text:
                self._text(text)
        self._end_block()

    def _text(self, text: str) -> None:
        if not self._muted:
            self._parts.append(
                unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._after_break = self._after_break and text.isspace()
            self._linked += len(text) if self._in_link else 0

    def _tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag in ("html", "body", "hr"):
            self._end_block()
        elif tag in _BLOCK_TAGS or "-" in tag:
            self._end_block()
            if not is_closing:
                self._start(tag, attributes)
            elif self._open[tag]:
                while self._close() != tag:
                    pass
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._parts.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._inline(tag, is_closing, attributes)

    def _inline(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_closing
        matches_skipped_tag = bool(self._muted) and self._muted[-1][0] == tag
        if is_closing:
            if matches_skipped_tag:
                self._muted.pop()
        elif not attributes.endswith("/") and (
            matches_skipped_tag or _classify_tag(tag, attributes)[1]
        ):
            self._muted.append((tag, self._current))

    def _start(self, tag: str, attributes: str) -> None:
        while (
            (open_tag := self._current.tag) == "p"
            or open_tag in HEADINGS
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close()
        parent = self._current
        name, is_boilerplate, is_header = _classify_tag(tag, attributes)
        if tag in ("div", "section", "td", "tr"):
            parent.seen[name] = sibling_index = parent.seen.get(name, 0) + 1
            name = f"{name} {sibling_index}"
        self._current = Element(
            tag, parent, _hash(name, parent.role), is_boilerplate, is_header
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _close(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        self._in_link = False
        while self._muted and self._muted[-1][1] is closed:
            self._muted.pop()
        return closed.tag

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(self._current, text, min(self._linked, len(text)))
                )
            self._parts, self._linked = [], 0

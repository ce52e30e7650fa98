"""Parse HTML into text lines annotated with markup flags, and align the lines of two pages."""

import re
from collections import Counter
from collections.abc import Sequence
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

import numpy as np

# Markup bit flags. FURNITURE means boilerplate. A line is BODY if no container lies between it and its <article>.
FURNITURE, IN_MAIN, IN_ARTICLE, BODY, HEADING, TITLE, LINK, _HIDDEN, _IN_HEADER = (
    1 << bit for bit in range(9)
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote br caption dd dl dt figcaption figure hgroup hr li ol p pre summary table td th tr ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "article body center details div fieldset header main section".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS

# Maps a start tag to the elements it implicitly closes when it appears directly inside them.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead menu menubar
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply search
    share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Class names with these words describe a layout or a topic, as in "has-sidebar" or "tag-social".
_MODIFIER_KEYWORDS = frozenset("category has layout no tag with without".split())
_ATTR_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Very long numeric character references can exceed Python's digit limit for int conversion.
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")
_MAX_WRAPPERS = 3


class Line(NamedTuple):
    """A text block with its markup flags (``marks``) and a hash of its containers' tags and classes (``box``)."""

    text: str
    marks: int
    box: int


class _OpenElement(NamedTuple):
    """An open element. ``suspect`` indexes the element that flagged it as boilerplate, if that could be a wrapper."""

    tag: str
    marks: int
    box: int
    suspect: int | None = None


def parse_html_lines(html: str) -> list[Line]:
    """Return a page's visible text blocks in order, with character references decoded and whitespace collapsed.

    Malformed input is accepted. An element that looks like boilerplate but contains the title and most of the text is
    treated as a wrapper, such as a form around the whole page. The page is then reparsed without flagging that element.
    """
    html = _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html)
    wrappers = set()
    for _ in range(_MAX_WRAPPERS + 1):
        parser = _LineParser(wrappers)
        # The <br> flushes the last line. Closing the parser would retry each unfinished tag, in quadratic time.
        parser.feed(f"{html}<br>")
        parser.end_line()
        if (wrapper := parser.wrapper()) is None:
            break
        wrappers.add(wrapper)
    return parser.lines


def find_shared_lines(page: Sequence[str], other: Sequence[str]) -> set[int]:
    """Return the line positions in ``page`` of a longest common subsequence with ``other``.

    Uses Hirschberg's algorithm, so memory is linear in the number of lines.
    """
    codes = {line: code for code, line in enumerate(set(page) & set(other))}
    positions = [position for position, line in enumerate(page) if line in codes]
    a = [codes[page[position]] for position in positions]
    b = [codes[line] for line in other if line in codes]
    shared, spans = [], [(0, len(a), 0, len(b))]
    while spans:
        low, high, other_low, other_high = spans.pop()
        while low < high and other_low < other_high and a[low] == b[other_low]:
            shared.append(low)
            low, other_low = low + 1, other_low + 1
        while (
            low < high and other_low < other_high and a[high - 1] == b[other_high - 1]
        ):
            shared.append(high - 1)
            high, other_high = high - 1, other_high - 1
        rest = b[other_low:other_high]
        if high - low == 1 and a[low] in rest:
            shared.append(low)
        elif high - low > 1 and rest:
            middle = (low + high) // 2
            lengths = (
                _lcs_prefix_lengths(a[low:middle], rest)
                + _lcs_prefix_lengths(a[middle:high][::-1], rest[::-1])[::-1]
            )
            split = other_low + int(lengths.argmax())
            spans += [
                (low, middle, other_low, split),
                (middle, high, split, other_high),
            ]
    return {positions[index] for index in shared}


def _lcs_prefix_lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Return the length of the longest common subsequence of ``a`` and each prefix of ``b``."""
    columns = np.array(b)
    lengths = np.zeros(len(b) + 1, np.int32)
    for code in a:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (columns == code)), out=lengths[1:]
        )
    return lengths


class _LineParser(HTMLParser):
    """An HTML parser that tracks the stack of open elements and handles missing end tags much like a browser."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self, wrappers: set[int]):
        super().__init__()
        self.lines: list[Line] = []
        self._open = [_OpenElement("", 0, 0)]
        self._depths = Counter()
        self._elements = 0
        self._wrappers = wrappers
        self._sizes = Counter()
        self._titled = set()
        self._texts: list[str] = []
        self._marks, self._box = -1, 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag != "br":
                self._close("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1].tag)
        elif tag == "a":
            self._close("a")
        if tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        _, flags, container_hash, wrapper_candidate = self._open[-1]
        if not flags & _HIDDEN:
            self._texts.append(data)
            if not data.isspace():
                self._marks, self._box = self._marks & flags, container_hash
                self._sizes[wrapper_candidate] += len(data)
                if flags & TITLE:
                    self._titled.add(wrapper_candidate)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The standard parser fails on most such sections."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        """Flush the current block as a line, with the flags common to all of its text."""
        if text := " ".join("".join(self._texts).split()):
            is_byline = self._marks & _IN_HEADER and not self._marks & HEADING
            self.lines.append(
                Line(
                    text,
                    self._marks & (_HIDDEN - 1) | (FURNITURE if is_byline else 0),
                    self._box,
                )
            )
        self._texts, self._marks = [], -1

    def wrapper(self) -> int | None:
        """Return the index of the wrapper candidate that contains a title and over half of the text, if any."""
        return next(
            (
                candidate
                for candidate in self._titled
                if 2 * self._sizes[candidate] > self._sizes.total()
            ),
            None,
        )

    def _enter(self, tag: str, attrs: dict) -> None:
        _, parent_flags, container_hash, wrapper_candidate = self._open[-1]
        flags, self._elements = (
            _compute_element_flags(tag, attrs, parent_flags),
            self._elements + 1,
        )
        if self._elements in self._wrappers or not flags & FURNITURE:
            flags = flags & ~FURNITURE
            wrapper_candidate = None
        elif not parent_flags & FURNITURE and tag in (
            "article",
            "div",
            "form",
            "section",
            "table",
        ):
            wrapper_candidate = self._elements
        if tag in _CONTAINER_TAGS:
            container_hash = (
                crc32(f"{tag}.{attrs.get('class')}".encode(), container_hash) >> 1
            )
        self._open.append(_OpenElement(tag, flags, container_hash, wrapper_candidate))
        self._depths[tag] += 1

    def _close(self, tag: str) -> None:
        if depth := self._depths.get(tag):
            while self._depths[tag] == depth:
                self._depths[self._open.pop().tag] -= 1


def _compute_element_flags(tag: str, attrs: dict, flags: int) -> int:
    """Return an element's markup flags, given the ``flags`` of its parent."""
    if (
        tag in _SKIPPED_TAGS
        or attrs
        and (
            "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
        )
    ):
        return flags | _HIDDEN
    if tag not in _BLOCK_TAGS:
        return flags | LINK if tag == "a" and "href" in attrs else flags
    if tag == "main" or attrs.get("role") == "main":
        return flags & ~FURNITURE | IN_MAIN
    if tag == "article":
        # A nested article is a comment or a teaser.
        flags |= FURNITURE if flags & IN_ARTICLE else IN_ARTICLE | BODY
    elif attrs.get("itemprop") == "articleBody":
        flags |= IN_ARTICLE | BODY
    elif tag == "header":
        flags |= _IN_HEADER if flags & (IN_ARTICLE | IN_MAIN) else FURNITURE
    elif tag in _HEADING_TAGS:
        return flags | HEADING | (TITLE if tag == "h1" else 0)
    elif tag in _CONTAINER_TAGS or attrs.get("class"):
        flags &= ~BODY
    has_boilerplate_hint = (
        tag != "body"
        and attrs
        and _has_boilerplate_attrs(attrs, outside=not flags & (IN_ARTICLE | IN_MAIN))
    )
    return (
        flags | FURNITURE if tag in _BOILERPLATE_TAGS or has_boilerplate_hint else flags
    )


def _has_boilerplate_attrs(attrs: dict, outside: bool) -> bool:
    for name in " ".join(
        attrs.get(key) or "" for key in ("class", "id", "role")
    ).split():
        words = [word.lower() for word in _ATTR_WORD_PATTERN.findall(name)]
        if outside and words in (["header"], ["site", "header"], ["page", "header"]):
            return True
        if _MODIFIER_KEYWORDS.isdisjoint(
            words
        ) and not _BOILERPLATE_KEYWORDS.isdisjoint(words):
            return True
    return False

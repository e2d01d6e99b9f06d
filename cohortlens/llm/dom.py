"""Parse HTML into block elements and their text, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Repeatable elements. Such siblings share one node in a site's tree; others are distinguished by sibling index.
TEXT_BLOCK_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr blockquote pre figure figcaption caption address summary".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | frozenset(
    "div section article main nav aside header footer form fieldset ul ol dl menu table td th center details dialog "
    "hgroup".split()
)
# Elements whose content is not markup, and elements whose text is not prose.
RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe"
NON_CONTENT_TAGS = frozenset(
    "template svg select button object canvas audio video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Classes and custom tags of inline elements that contain ads, notices or screen reader text.
INLINE_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adsbygoogle amp-ad sponsored cookie-banner cookie-notice cookie-consent "
    "skip-link sr-only screen-reader-text visually-hidden".split()
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search for them).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}

_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:-->|\Z))
            | ({RAW_TEXT_TAG_PATTERN})(?=[\s/>]).*?(?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
            | [!?/][^>]*(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_DIGITS_PATTERN = re.compile(r"[0-9]+")
_EXCLUSION_HINT_PATTERN = re.compile("class|style|hidden", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def stable_hash(text: str, seed: int = 0) -> int:
    """Return a non-negative hash that fits a signed 64-bit column."""
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``node`` is a hash of its label path from the root, so it is stable across pages."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    node: int
    ranks: dict[str, int] = field(default_factory=dict)

    def child(self, tag: str, attributes: dict[str, str]) -> "Element":
        label = tag
        if attributes:
            first_class = attributes.get("class", "").strip().partition(" ")[0]
            label += _DIGITS_PATTERN.sub(
                "", f"#{attributes.get('id', '')}.{first_class}"
            ).rstrip("#.")
        if tag not in TEXT_BLOCK_TAGS:
            self.ranks[label] = self.ranks.get(label, 0) + 1
            label += f" {self.ranks[label]}"
        return Element(tag, attributes, self, stable_hash(label, self.node))


class Block(NamedTuple):
    """A run of text directly inside an element. ``linked`` is true if at least 80% of it is link text."""

    element: Element
    text: str
    linked: bool


class Page:
    """A parsed HTML page. ``elements`` lists parents before their children, and ``blocks`` is in document order."""

    def __init__(self, html: str):
        self.elements = [Element("", {}, None, 0)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open = dict.fromkeys(BLOCK_TAGS, 0)
        self._pieces: list[str] = []
        self._in_link, self._linked_chars = False, 0
        self._silent_tag = ""
        self._open_in_silence = Counter()

        parts = iter(_MARKUP_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}")))
        self._text(next(parts))
        for _, closing_slash, tag, attributes, text in zip(*[parts] * 5):
            if tag:
                self._tag(tag.lower(), bool(closing_slash), attributes)
            if text and not self._silent_tag:
                self._text(text)
        self._end_block()

    def _text(self, text: str) -> None:
        self._pieces.append(unescape(text))
        if self._in_link:
            self._linked_chars += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._current, text, 5 * self._linked_chars >= 4 * len(text))
                )
            self._pieces, self._linked_chars = [], 0

    def _silences(self, tag: str, is_end_tag: bool) -> bool:
        """Return whether a tag belongs to the element being skipped, and update the nesting state.

        A skipped element that is never closed ends with its enclosing block.
        """
        if not is_end_tag or self._open_in_silence[tag]:
            self._open_in_silence[tag] += -1 if is_end_tag else 1
            if not self._open_in_silence[self._silent_tag]:
                self._silent_tag = ""
        elif self._open.get(tag):
            self._silent_tag = ""
            return False
        return True

    def _tag(self, tag: str, is_end_tag: bool, raw_attributes: str) -> None:
        if self._silent_tag and self._silences(tag, is_end_tag):
            return
        if is_end_tag:
            self._in_link &= tag != "a"
            if self._open.get(tag):
                self._close(tag)
            elif tag == "p":
                self._end_block()
        elif tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
        elif tag in BLOCK_TAGS:
            self._start(tag, _parse_attributes(raw_attributes))
        elif _is_excluded_inline(tag, raw_attributes) and not raw_attributes.endswith(
            "/"
        ):
            self._silent_tag, self._open_in_silence = tag, Counter([tag])
        elif tag == "a":
            self._in_link = "href" in raw_attributes.lower()

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        self._end_block()
        if self._current.tag == "p":
            self._close("p")
        tags_to_close, scope_tags = IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(map(self._open.get, tags_to_close)):
            ancestor = self._current
            while ancestor.tag not in tags_to_close and ancestor.tag not in scope_tags:
                ancestor = ancestor.parent
            if ancestor.tag in tags_to_close:
                self._close(ancestor.tag)
        self._current = self._current.child(tag, attributes)
        self.elements.append(self._current)
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        self._end_block()
        self._in_link = False
        while True:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                return


def _parse_attributes(raw: str) -> dict[str, str]:
    return (
        {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(raw)
        }
        if raw
        else {}
    )


def _is_excluded_inline(tag: str, raw_attributes: str) -> bool:
    """Return whether an inline element's text should be excluded from its block."""
    if tag in NON_CONTENT_TAGS or tag in INLINE_BOILERPLATE_NAMES:
        return True
    # Some pages hide <html> or <body> until their scripts have run.
    if tag in ("html", "body") or not _EXCLUSION_HINT_PATTERN.search(raw_attributes):
        return False
    attributes = _parse_attributes(raw_attributes)
    return is_hidden(attributes) or not INLINE_BOILERPLATE_NAMES.isdisjoint(
        attributes.get("class", "").split()
    )

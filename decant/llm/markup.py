"""A lenient HTML parser that produces text blocks and their enclosing elements."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

# HTML tag categories: void (no content), raw text (content is not parsed as markup) and block-level.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes script style textarea title".split()
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup html main"
    " menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | _CONTAINER_TAGS | {"hr"}

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# A numeric character reference far outside the Unicode range, which could exceed Python's int parsing limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

_TAG = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![\w-])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}


class Element:
    """An HTML element and its scoring metrics. ``block`` is the nearest block-level element, possibly itself."""

    def __init__(self, tag: str, attributes: str, parent: Element | None) -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.depth: int = parent.depth + 1 if parent else 0
        self.in_link: bool = bool(parent and parent.in_link) or (
            tag == "a" and "href" in attributes.lower()
        )
        self._outer_block = (
            None if parent is None or tag in _BLOCK_TAGS else parent.block
        )
        self.page_chars = self.chars = self.link_chars = self.links = 0
        self.points = 0.0
        self.is_furniture = self.holds_content = False

    @property
    def block(self) -> Element:
        return self._outer_block or self


class TextRun(NamedTuple):
    """Text between two tags, with its character references decoded."""

    text: str
    element: Element


class Page:
    """A parsed page. ``elements`` lists parents before children; ``blocks`` has each block's runs in document order."""

    def __init__(self, source: str) -> None:
        self.elements = [Element("", "", None)]
        self.blocks: list[list[TextRun]] = [[]]
        self._open = self.elements.copy()
        self._open_by_tag: defaultdict[str, list[Element]] = defaultdict(list)
        position = 0
        while tag_match := _TAG.search(source, position):
            self._add_text(source[position : tag_match.start()])
            position = tag_match.end()
            closing_slash, tag, attributes = tag_match.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag not in _RAW_TEXT_END_PATTERNS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(source, position).end()
        self._add_text(source[position:])

    def _add_text(self, text: str) -> None:
        if text and (self.blocks[-1] or not text.isspace()):
            self.blocks[-1].append(TextRun(_decode_entities(text), self._open[-1]))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (block := self._open[-1].block).tag in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._close(block)
        elif tag == "br":
            self._end_block()
        elif tag == "a":
            self._end("a")
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            element = Element(tag, attributes, self._open[-1])
            self.elements.append(element)
            self._open.append(element)
            self._open_by_tag[tag].append(element)

    def _end(self, tag: str) -> None:
        open_elements = self._open_by_tag.get(tag)
        if open_elements:
            self._close(open_elements[-1])
        elif tag in ("p", "br"):
            self._end_block()

    def _close(self, element: Element) -> None:
        while len(self._open) > element.depth:
            tag = self._open.pop().tag
            self._open_by_tag[tag].pop()
            if tag in _BLOCK_TAGS:
                self._end_block()

    def _end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )

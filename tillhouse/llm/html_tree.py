"""Lenient HTML parser that builds an element tree in linear time."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "option": (("option",), ()),
}
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])

# Matches a comment, declaration or tag. Each may extend to the end of input, avoiding backtracking.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <[!?][^>]*>?
      | <(?P<slash>/?)(?P<tag>[A-Za-z][^\s/>]*)
         (?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in NON_RENDERED_TAGS
}
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """HTML element. ``number`` is its document-order index; ``children`` are elements and text."""

    number: int
    tag: str
    attributes: dict[str, str]
    parent: Element | None
    children: list[Element | str] = field(default_factory=list)


def parse_html(html: str) -> list[Element]:
    """Return all elements in document order, body first, skipping comments, scripts and styles."""
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        slash, tag, attributes = markup.groups()
        if tag is None or (tag := tag.lower()) in _DOCUMENT_TAGS:
            continue
        if slash:
            builder.end(tag)
        elif tag not in NON_RENDERED_TAGS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            end_tag = _END_TAG_PATTERNS[tag].search(html, pos)
            pos = end_tag.end() if end_tag else len(html)
    builder.add_text(html[pos:])
    return builder.elements


class _TreeBuilder:
    def __init__(self) -> None:
        self.elements = [Element(0, "body", {}, None)]
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
        if text:
            self._open[-1].children.append(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end("p")
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, tags), default=0)
                for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self._close_from(close_depth)
        parsed_attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        element = Element(len(self.elements), tag, parsed_attrs, self._open[-1])
        self.elements.append(element)
        self._open[-1].children.append(element)
        if (
            tag not in VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def end(self, tag: str) -> None:
        if depth := self._depth(tag):
            self._close_from(depth)

    def _depth(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if none is open."""
        depths = self._depths[tag]
        return depths[-1] if depths else 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

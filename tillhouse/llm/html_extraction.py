"""Main content extraction from web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Each node is
scored by characters per tag, penalized by its link ratio. The container with the highest sum of
child densities is the main content container. The minimum density on its path to the body is the
threshold that neighbouring elements must reach to be included.

Elements marked as boilerplate by tag, role, class or id count as link text and are never output.
This handles cases that density alone cannot, such as a long notice next to a short article.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import sliced_udf, sanitize_utf8
from tillhouse.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, Element, parse_html

# Tags, ARIA roles and class/id tokens that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template"
    " video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
    " toolbar".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion replies reply respond".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie"
    " cookies copyright disclaimer footer gdpr header masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo recommended related share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar widget".split()
)
# Classes with these prefixes describe the layout or topic, not the element, e.g. "has-sidebar".
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")

# Block tags for prose, for content that can appear between paragraphs, and for their containers.
_PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
_CONTENT_TAGS = _PARAGRAPH_TAGS | {"ul", "ol", "dl", "table", "figure"}
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_LINK_CONTAINER_TAGS = frozenset("div dl ol section table ul".split())

# Score multipliers for nodes inside article markup and for the container of the lead paragraph
# (the first sufficiently long paragraph after the headline).
_ARTICLE_MARKUP_WEIGHT = 8
_LEAD_WEIGHT = 8
_LEAD_CHARS = 80


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column containing each page's article text.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order; ``<br>`` ends a block. Null, empty and boilerplate-only pages
    produce an empty string. An existing ``text`` column is overwritten; others are preserved.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(html) for html in html_batch.to_pylist()], pa.string()
        )

    text = sliced_udf(pages.sparkSession, extract_batch, "string")(
        sanitize_utf8("html")
    )
    return pages.withColumn("text", text).drop("html")


def extract_article_text(html: str) -> str:
    page = _Page(parse_html(html.removeprefix("\ufeff")))
    blocks = (" ".join(block.split()) for block in page.content_blocks())
    return "\n".join(filter(None, blocks))


@dataclass(slots=True)
class _SubtreeStats:
    """Subtree statistics. ``chars`` includes ``link_chars`` and ``furniture_chars`` (boilerplate)."""

    chars: int = 0
    link_chars: int = 0
    furniture_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    has_headline: bool = False
    has_article: bool = False
    in_article: bool = False
    is_furniture: bool = False
    density: float = 0.0
    density_sum: float = 0.0


def composite_density(stats: _SubtreeStats, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a log factor that falls to 0 as the link ratio rises."""
    if stats.chars == stats.link_chars:
        return 0.0
    tag_count = max(stats.tags, 1)
    link_penalty = stats.chars * stats.link_chars / (stats.chars - stats.link_chars)
    log_base = math.log(link_penalty + page_link_ratio * stats.chars + math.e)
    inverse_link_ratio = (
        stats.chars / max(stats.link_chars, 1) * tag_count / max(stats.link_tags, 1)
    )
    return stats.chars / tag_count * math.log(max(inverse_link_ratio, 1.001), log_base)


class _Page:
    def __init__(self, elements: list[Element]):
        self._elements = elements
        self._measures = [_SubtreeStats() for _ in elements]
        self._count()
        self._mark_furniture()
        self._weigh()

    def content_blocks(self) -> Iterator[str]:
        """Yield the raw text of each block of the article."""
        main_container = self._core()
        threshold = min(
            self._of(element).density for element in _path_to_body(main_container)
        )
        stack: list[Element | str | None] = list(
            reversed(self._content(main_container, threshold))
        )
        fragments: list[str] = []
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                fragments.append(node)
                continue
            is_break = node is None or node.tag in BLOCK_TAGS or node.tag == "br"
            if is_break:
                yield "".join(fragments)
                fragments = []
            if node is not None and (
                node is main_container or self._is_shown(node, threshold)
            ):
                stack.extend([None] * is_break + node.children[::-1])
        yield "".join(fragments)

    def _of(self, element: Element) -> _SubtreeStats:
        return self._measures[element.number]

    def _count(self) -> None:
        for element, stats in zip(reversed(self._elements), reversed(self._measures)):
            stats.chars += sum(_get_text_lengths(element))
            stats.has_headline |= element.tag == "h1"
            stats.has_article |= _has_article_markup(element)
            if element.parent:
                parent_stats = self._of(element.parent)
                parent_stats.chars += stats.chars
                parent_stats.tags += stats.tags + 1
                parent_stats.has_headline |= stats.has_headline
                parent_stats.has_article |= stats.has_article

    def _mark_furniture(self) -> None:
        for element, stats in zip(self._elements[1:], self._measures[1:]):
            parent_stats = self._of(element.parent)
            stats.in_article = parent_stats.in_article or _has_article_markup(element)
            stats.is_furniture = parent_stats.is_furniture or self._is_furniture(
                element
            )

    def _is_furniture(self, element: Element) -> bool:
        tokens = _tokenize_class_and_id(element)
        if _is_hidden(element) or (
            tokens & _COMMENT_WORDS and not self._of(element).has_headline
        ):
            return True
        is_marked = (
            element.tag in _BOILERPLATE_TAGS
            or element.attributes.get("role") in _BOILERPLATE_ROLES
            or not tokens.isdisjoint(_BOILERPLATE_WORDS)
        )
        return (
            is_marked
            and not self._wraps_article(element)
            and not self._heads_article(element)
        )

    def _wraps_article(self, element: Element) -> bool:
        """Return whether the element wraps the article, e.g. a page-wide form or layout wrapper."""
        stats = self._of(element)
        page_stats = self._measures[0]
        text_ratio = stats.chars / max(page_stats.chars, 1)
        has_content = (
            stats.has_headline if page_stats.has_headline else stats.has_article
        )
        if element.tag == "form" and text_ratio > 0.9 and stats.tags > 8:
            return True
        return has_content and (
            stats.has_article or text_ratio > 0.5 and element.tag != "header"
        )

    def _heads_article(self, element: Element) -> bool:
        """Detect an article (not site) header: one inside the article or next to its paragraphs."""
        stats = self._of(element)
        sibling_is_paragraph = (
            child.tag == "p" for child in _iter_child_elements(element.parent)
        )
        return stats.has_headline and (
            stats.in_article
            or element.parent.tag != "body"
            and any(sibling_is_paragraph)
        )

    def _weigh(self) -> None:
        for element, stats in zip(reversed(self._elements), reversed(self._measures)):
            is_link = element.tag == "a" and "href" in element.attributes
            if stats.is_furniture:
                stats.furniture_chars = stats.chars
            if stats.is_furniture or is_link:
                stats.link_chars = stats.chars
            if element.parent:
                parent_stats = self._of(element.parent)
                parent_stats.link_chars += stats.link_chars
                parent_stats.furniture_chars += stats.furniture_chars
                parent_stats.link_tags += stats.link_tags + is_link

        page_stats = self._measures[0]
        link_ratio = max(page_stats.link_chars / max(page_stats.chars, 1), 0.01)
        for element, stats in zip(reversed(self._elements), reversed(self._measures)):
            if stats.chars > stats.link_chars:
                stats.density = composite_density(stats, link_ratio)
                text_densities = [
                    composite_density(_SubtreeStats(n), link_ratio)
                    for n in _get_text_lengths(element)
                ]
                child_densities = [
                    self._of(child).density for child in _iter_child_elements(element)
                ]
                stats.density_sum = sum(text_densities + child_densities)

    def _core(self) -> Element:
        """Return the container of the node with the highest weighted sum of child densities."""
        candidates = [
            element for element in self._search_area() if self._of(element).density
        ]
        lead_container = _find_lead_container(candidates)

        def score_element(element: Element) -> float:
            stats = self._of(element)
            weight = _ARTICLE_MARKUP_WEIGHT if stats.in_article else 1
            return (
                stats.density_sum
                * weight
                * (_LEAD_WEIGHT if element is lead_container else 1)
            )

        return _find_container(
            max(candidates, key=score_element, default=self._elements[0])
        )

    def _search_area(self) -> list[Element]:
        """Return the ``<article>`` subtree if exactly one has a headline, otherwise all elements."""
        titled_articles = [
            (element.number, stats.tags)
            for element, stats in zip(self._elements, self._measures)
            if element.tag == "article" and stats.has_headline and stats.density
        ]
        start, tag_count = (
            titled_articles[0]
            if len(titled_articles) == 1
            else (0, len(self._elements))
        )
        return self._elements[start : start + tag_count + 1]

    def _content(self, main_container: Element, threshold: float) -> list[Element]:
        """Return the enclosing ``<article>``, or the container with its title and continuations."""
        path = list(_path_to_body(main_container))
        for element in path:
            if element.tag == "article":
                return [element]
        selected = [main_container]
        has_headline = self._of(main_container).has_headline
        for node in path[:-1]:
            for sibling in reversed(list(_iter_child_elements(node.parent))):
                stats = self._of(sibling)
                if sibling is node or not stats.density:
                    continue
                if (
                    not has_headline
                    and sibling.number < node.number
                    and self._is_title(sibling)
                ):
                    selected.append(sibling)
                    has_headline = True
                elif _is_continuation(sibling, node) and (
                    stats.density >= threshold or sibling.tag in _CONTENT_TAGS
                ):
                    selected.append(sibling)
        return sorted(selected, key=lambda element: element.number)

    def _is_title(self, element: Element) -> bool:
        return self._of(element).has_headline and self._of(element).tags <= 3

    def _is_shown(self, element: Element, threshold: float) -> bool:
        """Return True unless the element is boilerplate or a low-density, link-heavy container."""
        stats = self._of(element)
        if stats.is_furniture:
            return False
        is_link_heavy = 2 * stats.link_chars > stats.chars + stats.furniture_chars
        return not (
            element.tag in _LINK_CONTAINER_TAGS
            and is_link_heavy
            and stats.density <= threshold
        )


def _path_to_body(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _iter_child_elements(element: Element) -> Iterator[Element]:
    return (child for child in element.children if isinstance(child, Element))


def _get_text_lengths(element: Element) -> list[int]:
    """Return the stripped length of each text node directly under the element."""
    return [len(child.strip()) for child in element.children if isinstance(child, str)]


def _find_container(element: Element) -> Element:
    return next(node for node in _path_to_body(element) if node.tag in _CONTAINER_TAGS)


def _find_lead_container(elements: list[Element]) -> Element | None:
    """Return the container of the lead paragraph after the last headline, or of that headline."""
    headline_indices = [i for i, element in enumerate(elements) if element.tag == "h1"]
    if not headline_indices:
        return None
    headline, *following = elements[headline_indices[-1] :]
    lead = next(
        (node for node in following if sum(_get_text_lengths(node)) >= _LEAD_CHARS),
        None,
    )
    has_sibling_paragraph = any(
        child.tag == "p" for child in _iter_child_elements(headline.parent)
    )
    return _find_container(
        headline if has_sibling_paragraph or lead is None else lead.parent
    )


def _is_continuation(sibling: Element, element: Element) -> bool:
    """Return whether ``sibling`` appears to continue the article content in ``element``."""
    if sibling.tag in _CONTENT_TAGS:
        return element.parent.tag != "body"
    css_class = sibling.attributes.get("class")
    if (sibling.tag, css_class) != (element.tag, element.attributes.get("class")):
        return False
    paragraph_count = sum(
        child.tag in _PARAGRAPH_TAGS for child in _iter_child_elements(sibling)
    )
    return paragraph_count >= (1 if css_class or sibling.tag == "section" else 2)


def _has_article_markup(element: Element) -> bool:
    """Return whether the element's tag, role or itemprop marks it as main content."""
    return (
        element.tag in ("article", "main")
        or element.attributes.get("role") in ("article", "main")
        or element.attributes.get("itemprop") == "articleBody"
    )


def _is_hidden(element: Element) -> bool:
    style = element.attributes.get("style", "").replace(" ", "").lower()
    return (
        "hidden" in element.attributes
        or element.attributes.get("aria-hidden") == "true"
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _tokenize_class_and_id(element: Element) -> set[str]:
    """Return class and id tokens, skipping syntax highlighting and heading ids as uninformative."""
    if not element.attributes or element.parent.tag in ("code", "pre"):
        return set()
    names = element.attributes.get("class", "").split()
    if element.tag not in HEADING_TAGS:
        names += element.attributes.get("id", "").split()
    return {
        token.lower()
        for name in names
        if not name.startswith(_MODIFIER_PREFIXES)
        for token in _NAME_TOKEN_PATTERN.findall(name)
    }

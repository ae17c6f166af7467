"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by its length and comma count, and the score is propagated to its ancestors. A container's
score is discounted by its link density. The highest-scoring container is kept, along with any siblings that appear to
continue its content. Pages are processed independently, so the job is a single pass without a shuffle.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Matches a comment, a raw text element, a tag or a declaration. No alternative backtracks on malformed input.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*+>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Python raises an error when parsing an integer with thousands of digits.
_OVERLONG_ENTITY = re.compile(r"&#\d{100,};?")

_VOID_TAGS = set(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_ITEM_TAGS = set("dd dt li td th".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary th".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | set(
    """article aside blockquote center details dialog div dl fieldset figure footer form header hgroup hr main menu nav
    ol section table tbody td tfoot thead tr ul""".split()
)
_TAG_SCORES = {
    "article": 25,
    "main": 15,
    "div": 5,
    "section": 5,
    "td": 3,
    "blockquote": 3,
    "ul": -3,
    "ol": -3,
}

# Boilerplate is identified by these tags, or by one of these keywords in an element's class, id or role.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_KEYWORDS = set("article entry post story".split())
_CONTENT_KEYWORDS = _ARTICLE_KEYWORDS | set("body content main text".split())
_STATE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)-\S+")

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)

# A sibling counts as a continuation if its own paragraph score exceeds this fraction of the best container's. A best
# container with the title is usually the whole article, so later siblings must also score as much as a few paragraphs.
_SIBLING_SHARE, _POINTS_AFTER_TITLED = 1 / 5, 10


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: _Element | None
    points: float = 0.0
    own_points: float = 0.0
    classes: str = ""
    excluded: bool = False
    suspect: bool = False
    chars: int = 0
    link_chars: int = 0
    holds_title: bool = False
    is_titled: bool = False
    selected: bool = False

    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    def score(self) -> float:
        """Return the score discounted by link density. Paragraphs in the same container as the title count twice."""
        return (self.points + self.is_titled * self.own_points) * (
            1 - self.link_density()
        )


@dataclass(slots=True)
class _TextBlock:
    """The text between two block boundaries, with its innermost enclosing block element."""

    element: _Element
    text: str
    link_chars: int


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` column with its main ``text``, one line per block, and add ``n_chars``.

    Null, empty and boilerplate-only pages produce an empty string. Malformed markup is parsed on a best-effort basis
    in linear time, and ties between containers go to the first. Each input row produces one output row, including
    duplicates. Other columns pass through, but existing ``text`` and ``n_chars`` columns are overwritten.
    """
    extracted = pages.withColumn("text", main_text(F.col("html"))).drop("html")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(page: Column) -> Column:
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(page.as_py() or "") for page in pages], pa.string()
        )

    return F.arrow_udf(extract, StringType())(F.make_valid_utf8(page))


def html_to_main_text(page: str) -> str:
    tree = _PageTree(
        _OVERLONG_ENTITY.sub("\N{REPLACEMENT CHARACTER}", page.removeprefix("\N{BOM}"))
    )
    elements, blocks = tree.elements, tree.blocks
    _count_characters(elements, blocks)
    _exclude_boilerplate(elements)
    blocks = [block for block in blocks if not block.element.excluded]
    if not blocks:
        return ""
    _count_characters(elements, blocks)
    _propagate_scores(elements, blocks)
    _select_main_content(elements)
    return "\n".join(block.text for block in blocks if block.element.selected)


class _OpenTag(NamedTuple):
    """A parser stack entry: the tag name, the current block element, and whether it is in an excluded inline element."""

    name: str
    element: _Element
    is_muted: bool


class _PageTree:
    """A parsed page: its block ``elements`` (parents before children) and its text ``blocks`` in document order."""

    def __init__(self, page: str) -> None:
        self.elements: list[_Element] = [_Element("body", None)]
        self.blocks: list[_TextBlock] = []
        self._stack = [_OpenTag("body", self.elements[0], False)]
        self._open = Counter()
        self._texts: list[str] = []
        self._link_texts: list[str] = []

        position = 0
        for markup in _MARKUP.finditer(page):
            self._add_text(page[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag == "br" or tag in _BLOCK_TAGS:
                self._end_block()
            if markup["closing"]:
                # A heading end tag closes the current heading even if their levels differ.
                current_tag = self._stack[-1].element.tag
                self._close(current_tag if {tag, current_tag} <= _HEADING_TAGS else tag)
            elif tag and tag not in _VOID_TAGS:
                self._start(tag, markup["attributes"])
        self._add_text(page[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._stack[-1].is_muted:
            self._texts.append(html.unescape(text))
            if self._open["a"]:
                self._link_texts.append(self._texts[-1])

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            link_chars = len(" ".join("".join(self._link_texts).split()))
            self.blocks.append(_TextBlock(self._stack[-1].element, text, link_chars))
        self._texts, self._link_texts = [], []

    def _start(self, tag: str, attributes: str) -> None:
        # Implicitly close elements whose end tags may be omitted.
        if tag in _BLOCK_TAGS:
            self._close("p")
        if tag == "a" or (tag in _ITEM_TAGS and self._stack[-1].element.tag == tag):
            self._close(tag)

        _, parent, is_muted = self._stack[-1]
        element = _create_element(
            tag,
            attributes,
            parent,
            in_article=self._open["article"] + self._open["main"] > 0,
        )
        if tag in _BLOCK_TAGS:
            self.elements.append(element)
            self._stack.append(_OpenTag(tag, element, is_muted))
        else:
            # Inside a code block, a class such as "comment" is syntax highlighting rather than boilerplate.
            is_boilerplate = element.excluded or (
                element.suspect and parent.tag != "pre"
            )
            self._stack.append(_OpenTag(tag, parent, is_muted or is_boilerplate))
        self._open[tag] += 1
        if tag == "svg" and attributes.endswith("/"):
            self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with any unclosed tags nested in it."""
        depth = self._open[tag]
        while 0 < depth == self._open[tag]:
            if self._stack[-1].name in _BLOCK_TAGS:
                self._end_block()
            self._open[self._stack.pop().name] -= 1


def _create_element(
    tag: str, attribute_text: str, parent: _Element, in_article: bool
) -> _Element:
    """Create an element, scored and flagged by its tag and attributes. Article headers are kept for their titles."""
    element = _Element(tag, parent, _TAG_SCORES.get(tag, 0), suspect=tag == "form")
    element.excluded = tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article)
    if attribute_text:
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attribute_text)
        }
        # Ignore heading ids: they are generated from the heading text and can contain any keyword.
        label_attributes = (
            ("class", "role")
            if {tag, parent.tag} & _HEADING_TAGS
            else ("class", "id", "role")
        )
        labels = _STATE_CLASS.sub(
            "", " ".join(attributes.get(name, "") for name in label_attributes)
        )
        words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", labels)}
        style = attributes.get("style", "").replace(" ", "").lower()
        allowed_keywords = (
            {"header"} if in_article or words & _ARTICLE_KEYWORDS else set()
        )
        element.classes = attributes.get("class", "")
        element.points += 25 * bool(words & _CONTENT_KEYWORDS and "header" not in words)
        element.suspect |= bool((words - allowed_keywords) & _BOILERPLATE_KEYWORDS)
        element.excluded |= (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or "display:none" in style
        )
    return element


def _count_characters(elements: list[_Element], blocks: list[_TextBlock]) -> None:
    """Recompute each element's character counts and title flag from the ``blocks`` in its subtree."""
    for element in elements:
        element.chars, element.link_chars, element.holds_title = 0, 0, False
    for block in blocks:
        block.element.chars += len(block.text)
        block.element.link_chars += block.link_chars
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.holds_title |= element.holds_title or (
            element.tag in ("h1", "main") and element.chars > 0
        )


def _exclude_boilerplate(elements: list[_Element]) -> None:
    """Mark menus, suspected boilerplate and their descendants as excluded.

    A form or an element with a boilerplate keyword is kept only if it contains the title and is either an article or
    a wrapper around most of the page.
    """
    for element in elements[1:]:
        is_wrapper = element.holds_title and (
            element.tag == "article" or 2 * element.chars > elements[0].chars
        )
        is_menu = (
            element.tag in ("ul", "ol", "div")
            and element.link_density() > 0.8
            and not element.holds_title
        )
        element.excluded |= (
            element.parent.excluded or is_menu or (element.suspect and not is_wrapper)
        )


def _propagate_scores(elements: list[_Element], blocks: list[_TextBlock]) -> None:
    """Score each text block and propagate the score to its ancestors with decreasing weights.

    The score also counts toward the ``own_points`` of the block's container and of any wrapper with little other text.
    """
    for block in blocks:
        comma_count = sum(map(block.text.count, ",，、،"))
        points = (
            min(len(block.text) / 25, 1) + comma_count + min(len(block.text) // 100, 3)
        )
        ancestor = (
            block.element.parent
            if block.element.tag in _PARAGRAPH_TAGS
            else block.element
        )
        ancestor.own_points += points
        ancestor.is_titled |= block.element.tag == "h1"
        for weight in _ANCESTOR_WEIGHTS:
            if ancestor is None:
                break
            ancestor.points += points * weight
            ancestor = ancestor.parent
    for element in reversed(elements[1:]):
        if element.chars > 0.8 * element.parent.chars:
            element.parent.own_points += element.own_points


def _select_main_content(elements: list[_Element]) -> None:
    """Select the highest-scoring container, expanded to its enclosing article, and the siblings that continue it."""
    best = ancestor = max(
        (node for node in elements if node.chars and node.tag not in _PARAGRAPH_TAGS),
        key=_Element.score,
    )
    threshold = best.own_points * _SIBLING_SHARE
    while best.tag != "article" and (ancestor := ancestor.parent):
        best = (
            ancestor
            if ancestor.tag == "article" or ancestor.chars == best.chars
            else best
        )

    siblings = [
        element
        for element in elements
        if element is best or _is_candidate_sibling(element, best)
    ]
    if best.holds_title:
        siblings, threshold = siblings[siblings.index(best) :], max(
            threshold, _POINTS_AFTER_TITLED
        )
    content_indices = {
        i
        for i, sibling in enumerate(siblings)
        if sibling is best or _is_continuation(sibling, best, threshold)
    }
    first = min(content_indices)
    last = max(content_indices)
    # Also keep headings that precede a content sibling, and short paragraphs between two content siblings.
    for i, sibling in enumerate(siblings[: last + 1]):
        is_heading = sibling.tag in _HEADING_TAGS or sibling.is_titled
        sibling.selected = (
            i in content_indices
            or is_heading
            or (i > first and sibling.tag in _PARAGRAPH_TAGS)
        )

    for element in elements[1:]:
        element.selected |= element.parent.selected


def _is_candidate_sibling(element: _Element, best: _Element) -> bool:
    """Return whether ``element`` is a non-empty sibling of ``best`` with a low link density.

    If ``best`` is an ``article``, only ``article`` and ``h1`` siblings qualify.
    """
    is_sibling = element.parent is best.parent and (
        best.tag != "article" or element.tag in ("article", "h1")
    )
    return is_sibling and element.chars > 0 and element.link_density() < 0.25


def _is_continuation(sibling: _Element, best: _Element, threshold: float) -> bool:
    """Return whether ``sibling`` has the same tag and classes as ``best``, or enough paragraph text of its own.

    Using ``own_points`` filters out comment threads, where each comment is nested in a separate container.
    """
    if (best.classes or best.tag == "section") and (sibling.tag, sibling.classes) == (
        best.tag,
        best.classes,
    ):
        return True
    return sibling.chars > 80 and (
        sibling.tag in _PARAGRAPH_TAGS or sibling.own_points > threshold
    )

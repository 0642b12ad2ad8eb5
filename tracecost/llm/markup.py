"""Parse an HTML page into a tree of block elements and their text runs.

Pages are often malformed, so the parser applies the browser error-recovery rules that affect text:
unmatched end tags are ignored, and a paragraph or list item is implicitly closed by the next one.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Standard HTML elements, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Matching siblings with these tags are merged into one tree node, however many a page has.
_REPEATING_TAGS = frozenset("blockquote dd dt h2 h3 h4 h5 h6 li p pre tr".split())
# Maps a start tag to the open elements it implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <[!?][^>]*>?
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"(?:class|id|role|style)\s*=|hidden", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Node:
    """A block element. ``key`` is a hash of its DOM path and is stable across a site's pages."""

    key: int
    parent: int
    in_article: bool = False
    is_title: bool = False
    is_furniture: bool = False
    children: dict[str, int] = field(default_factory=dict)
    runs: list[str] = field(default_factory=list)
    link_chars: int = 0


@dataclass(slots=True)
class _OpenElement:
    """An unclosed element and its nearest enclosing block, which may be the element itself."""

    tag: str
    block_tag: str
    node: int
    labels: dict[str, int]
    hidden: bool = False
    linked: bool = False


def hash_text(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text, seed) >> 1


class Page:
    """A parsed HTML page.

    ``nodes`` lists parents before their children; ``blocks`` holds (node index, text) pairs.
    """

    def __init__(self, site: int, source: str) -> None:
        self.nodes = [Node(hash_text(str(site)), parent=-1)]
        self.blocks: list[tuple[int, str]] = []
        self._stack = [_OpenElement("", "", 0, {})]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._has_title = False

        position = 0
        for match in _MARKUP_PATTERN.finditer(source):
            if match.start() > position:
                self._text(source[position : match.start()])
            position = match.end()
            _, closing, tag, attributes = match.groups()
            if tag is None or (tag := tag.lower()) in _IGNORED_TAGS:
                continue
            if tag in ("br", "hr"):
                self._end_block()
            elif closing:
                self._close(tag)
            elif tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/"):
                self._open(tag, attributes)
        self._text(source[position:])
        self._end_block()

    def layout(self) -> int:
        """Return a layout hash that is equal for pages of the same site with identical trees."""
        return hash_text(
            str([(node.key, node.is_title, node.is_furniture) for node in self.nodes])
        )

    def _text(self, raw_text: str) -> None:
        top = self._stack[-1]
        if top.hidden:
            return
        text = (
            html.unescape(_OVERLONG_CHARREF_PATTERN.sub("�", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._pending.append(text)
        if run := text.strip():
            self.nodes[top.node].runs.append(run)
            self.nodes[top.node].link_chars += top.linked * len(run)

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append((self._stack[-1].node, text))
            self._pending.clear()

    def _close(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1

    def _open(self, tag: str, attributes: str) -> None:
        keywords, hidden = _parse_attributes(attributes)
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                enclosing_tag := self._stack[-1].block_tag
            ) == "p" or enclosing_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(enclosing_tag)
            top = self._stack[-1]
            element = _OpenElement(tag, tag, self._child(top, tag, keywords), {})
        else:
            top = self._stack[-1]
            element = _OpenElement(tag, top.block_tag, top.node, top.labels)
        element.hidden = top.hidden or hidden or tag in _NON_TEXT_TAGS
        element.linked = top.linked or tag == "a"
        self._stack.append(element)
        self._open_tags[tag] += 1

    def _child(self, enclosing: _OpenElement, tag: str, keywords: list[str]) -> int:
        label = ".".join([tag, *keywords])
        parent = self.nodes[enclosing.node]
        if tag not in _REPEATING_TAGS:
            enclosing.labels[label] = enclosing.labels.get(label, 0) + 1
            label = f"{label}#{enclosing.labels[label]}"
        if label in parent.children:
            return parent.children[label]

        is_main = tag == "main" or keywords == ["main"]
        node = Node(hash_text(label, parent.key), enclosing.node)
        node.in_article = parent.in_article or is_main or tag == "article"
        node.is_title = tag == "h1" and node.in_article and not self._has_title
        node.is_title &= not any(
            self._open_tags[name] for name in ("aside", "footer", "nav")
        )
        node.is_furniture = (
            tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_WORDS.isdisjoint(keywords)
            or (not node.in_article and "header" in (tag, *keywords))
        )
        if is_main or node.is_title:
            # Ancestors of the main content are wrappers, even if they look like boilerplate
            # (e.g. a "has-sidebar" class or a form).
            self._has_title |= node.is_title
            for ancestor in self._stack:
                self.nodes[ancestor.node].is_furniture = False
        parent.children[label] = len(self.nodes)
        self.nodes.append(node)
        return parent.children[label]


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the keywords in an element's class, id and role, and whether it is hidden."""
    if not attributes or not _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        return [], False
    values = dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    hidden = (
        "hidden" in values
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")) is not None
    )
    return sorted(set(re.findall("[a-z]+", names))), hidden

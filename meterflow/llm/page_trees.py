"""Parse an HTML page into a tree of layout elements and a list of text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from xxhash import xxh3_64_intdigest

# HTML tag categories: void elements, non-text content, text blocks and layout containers.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p "
    "pre summary table tbody td tfoot th thead tr ul".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav "
    "section".split()
)

# The open elements that each start tag implicitly closes, and the containers that limit the search.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr",),
}
_LIST_AND_TABLE_TAGS = frozenset("dl menu ol table ul".split())

# Tags and class, id or role keywords that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
# Skip classes such as "has-sidebar", which describe an element's context, not the element itself.
_NAME_TOKEN_PATTERN = re.compile(
    r"\b(?:has|with|without|no|category|tag)[-_]\S+|([a-z]+)"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_DIGITS = b"0123456789"

UNMARKED, ARTICLE, FURNITURE = range(3)


@dataclass(slots=True)
class Node:
    """A layout element, identified by its signature: its tag and its class, id and role tokens.

    Siblings with the same signature share a node, so list length doesn't affect the tree.
    ``path`` hashes the site and all signatures from the root down, and locates the node in the
    site's style tree. ``phrases`` maps the hash of each distinct run of its own text to its length.
    """

    path: int
    parent: int
    role: int
    children: dict[str, int] = field(default_factory=dict)
    phrases: dict[int, int] = field(default_factory=dict)

    @property
    def layout(self) -> int:
        """A hash of the node's presentation style: the ordered signatures of its children."""
        return _hash("\n".join(self.children).encode())


def parse_page(site: str, html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Return the nodes, parents first, and the (node index, text) blocks in document order."""
    parser = _PageParser(site)
    # Unlike browsers, HTMLParser fails on unknown marked sections and huge character references.
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html.replace("<![", "<! [")))
    parser.close()
    parser.end_block()
    return parser.nodes, parser.blocks


class _PageParser(HTMLParser):
    def __init__(self, site: str) -> None:
        super().__init__()
        self.nodes = [Node(_hash(site.encode()), -1, UNMARKED)]
        self.blocks: list[tuple[int, str]] = []
        self._runs: list[str] = []
        self._writer = 0
        # Stack of open elements: (tag, index of the node that owns its text, or None if hidden).
        self._open: list[tuple[str, int | None]] = [("", 0)]
        self._depth: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _TEXT_BLOCK_TAGS or tag in _LAYOUT_TAGS
        if is_block:
            self._end_implied(tag)
        node_index = self._open[-1][1]
        if node_index is not None and (is_block or tag in ("br", "hr")):
            self.end_block()
        if tag in _VOID_TAGS:
            return
        attributes = dict(attrs)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        if tag in _IGNORED_TAGS or is_hidden:
            node_index = None
        elif node_index is not None and is_block:
            attr_text = " ".join(
                filter(None, map(attributes.get, ("class", "id", "role")))
            )
            if attr_text or tag in _LAYOUT_TAGS:
                node_index = self._child(node_index, tag, attr_text.lower())
        self._open.append((tag, node_index))
        self._depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._depth[tag]:
            open_tag, node_index = self._open[-1]
            if node_index is not None and (
                open_tag in _TEXT_BLOCK_TAGS or open_tag in _LAYOUT_TAGS
            ):
                self.end_block()
            self._open.pop()
            self._depth[open_tag] -= 1
            if open_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] is not None:
            self._runs.append(data)
            self._writer = self._open[-1][1]

    def end_block(self) -> None:
        """Flush buffered text as a block. Phrase hashes ignore digits unless that leaves nothing."""
        if not self._runs:
            return
        text = " ".join("".join(self._runs).split())
        if text:
            self.blocks.append((self._writer, text))
            phrases = self.nodes[self._writer].phrases
            for run in filter(None, map(str.strip, self._runs)):
                phrases[
                    _hash(run.encode().translate(None, _DIGITS) or run.encode())
                ] = len(run)
        self._runs = []

    def _end_implied(self, tag: str) -> None:
        self.handle_endtag("p")
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        if any(map(self._depth.get, tags_to_close)):
            for open_tag, _ in reversed(self._open):
                if open_tag in tags_to_close:
                    self.handle_endtag(open_tag)
                if open_tag in tags_to_close or open_tag in _LIST_AND_TABLE_TAGS:
                    break

    def _child(self, parent_index: int, tag: str, attr_text: str) -> int:
        parent = self.nodes[parent_index]
        attr_tokens = list(filter(None, _NAME_TOKEN_PATTERN.findall(attr_text)))
        signature = " ".join([tag, *attr_tokens])
        if signature not in parent.children:
            parent.children[signature] = len(self.nodes)
            path = _hash(signature.encode(), parent.path)
            self.nodes.append(
                Node(path, parent_index, _infer_role(tag, attr_tokens, parent.role))
            )
        return parent.children[signature]


def _infer_role(tag: str, attr_tokens: list[str], parent_role: int) -> int:
    """Infer an element's role from its markup.

    A header inside an article holds the title, so it isn't treated as boilerplate.
    """
    if tag == "main":
        return ARTICLE
    is_site_header = parent_role != ARTICLE and (
        tag == "header" or "header" in attr_tokens
    )
    if (
        is_site_header
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_KEYWORDS.isdisjoint(attr_tokens)
    ):
        return FURNITURE
    return ARTICLE if tag == "article" and parent_role == UNMARKED else parent_role


def _hash(data: bytes, seed: int = 0) -> int:
    return xxh3_64_intdigest(data, seed) >> 1

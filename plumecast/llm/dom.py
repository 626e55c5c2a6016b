"""Parse an HTML page into a tree of block-level elements and their text."""

import re
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import cached_property
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by how they affect text extraction. Any other element is treated as inline.
PROSE_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h2 h3 h4 h5 h6 li ol p pre ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = PROSE_TAGS | set(
    "address article aside caption center details dialog div fieldset footer form h1 header hgroup legend main menu "
    "nav search section summary table tbody td tfoot th thead tr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
# Optional end tags: maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(frozen=True)
class Tree:
    """A tree of nodes in document order, with the body as node 0.

    Each label is the tag followed by the element's role, itemprop, id and class names, normalized to kebab-case.
    """

    labels: list[str]
    parents: list[int]

    def children(self) -> list[list[int]]:
        children_by_node = [[] for _ in self.labels]
        for node, parent in enumerate(self.parents[1:], 1):
            children_by_node[parent].append(node)
        return children_by_node

    @cached_property
    def tags(self) -> list[str]:
        return [label.partition(" ")[0] for label in self.labels]

    @cached_property
    def containers(self) -> list[int]:
        """The nearest layout element for each node: either the node itself or an ancestor."""
        container_by_node = []
        for node, (tag, parent) in enumerate(zip(self.tags, self.parents, strict=True)):
            container_by_node.append(
                container_by_node[parent]
                if tag in PROSE_TAGS or tag in HEADING_TAGS
                else node
            )
        return container_by_node

    def tagged(self, tags: Collection[str]) -> set[int]:
        return {node for node, tag in enumerate(self.tags) if tag in tags}

    def above(self, nodes: Iterable[int]) -> set[int]:
        """Return the given nodes and all their ancestors."""
        ancestors = set()
        for node in nodes:
            while node >= 0 and node not in ancestors:
                ancestors.add(node)
                node = self.parents[node]
        return ancestors

    def below(self, nodes: Iterable[int]) -> set[int]:
        """Return the given nodes and all their descendants."""
        descendants = set(nodes)
        for node, parent in enumerate(self.parents):
            if parent in descendants:
                descendants.add(node)
        return descendants


class TextBlock(NamedTuple):
    """A run of text between block boundaries, with its containing node and number of link text characters."""

    node: int
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[Tree, list[TextBlock]]:
    """Parse a page into its tree and its visible text blocks in document order.

    Character references are decoded and whitespace is collapsed. Sibling paragraphs and list items with the same label
    share a node, so pages from the same template produce small, nearly identical trees. No text is lost in the merge.
    """
    parser = _PageParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    parser.end_block()
    return parser.tree, parser.blocks


class _OpenElement(NamedTuple):
    tag: str
    node: int
    silent: bool
    linked: bool


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.tree, self.blocks = Tree(["body"], [-1]), []
        self._open = [_OpenElement("body", 0, False, False)]
        self._n_open = Counter()
        self._node_by_label = {}
        self._pieces, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self.end_block()
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        self._end_implied_by(tag)
        _, node, is_ignored, in_link = self._open[-1]
        attributes = dict(attrs)
        is_ignored = is_ignored or tag in _IGNORED_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS and not is_ignored:
            self.end_block()
            node = self._child(node, tag, attributes)
        self._open.append(
            _OpenElement(
                tag, node, is_ignored, in_link or (tag == "a" and "href" in attributes)
            )
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].silent:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.silent:
            self._pieces.append(data)
            self._link_chars += element.linked and len(data.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(TextBlock(self._open[-1].node, text, self._link_chars))
        self._pieces, self._link_chars = [], 0

    def _end_implied_by(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and self._n_open["p"]:
            self._end_nearest({"p"}, _IGNORED_TAGS)
        if tag in _IMPLIED_END_TAGS and any(
            self._n_open[name] for name in _IMPLIED_END_TAGS[tag][0]
        ):
            self._end_nearest(*_IMPLIED_END_TAGS[tag])

    def _end_nearest(
        self, tags_to_close: set[str], boundary_tags: frozenset[str]
    ) -> None:
        open_tags = (element.tag for element in reversed(self._open))
        nearest_tag = next(
            tag for tag in open_tags if tag in tags_to_close or tag in boundary_tags
        )
        if nearest_tag in tags_to_close:
            self.handle_endtag(nearest_tag)

    def _child(self, parent: int, tag: str, attributes: dict[str, str | None]) -> int:
        label = tag
        if attributes:
            # Skip heading ids: they are slugs of the heading text and say nothing about the page structure.
            label_attributes = (
                ("role", "itemprop", "class")
                if tag in HEADING_TAGS
                else ("role", "itemprop", "id", "class")
            )
            names = " ".join(
                attributes.get(attribute) or "" for attribute in label_attributes
            ).split()
            label = " ".join(
                filter(
                    None,
                    [
                        tag,
                        *(
                            "-".join(_NAME_TOKEN_PATTERN.findall(name))
                            for name in names
                        ),
                    ],
                )
            ).lower()
        if tag not in PROSE_TAGS or (parent, label) not in self._node_by_label:
            self._node_by_label[parent, label] = len(self.tree.labels)
            self.tree.labels.append(label)
            self.tree.parents.append(parent)
        return self._node_by_label[parent, label]


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"] or ""))
    )

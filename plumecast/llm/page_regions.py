"""Identify the article nodes in a page's DOM tree, based on how their text varies across pages from the same host.

Cross-page alignment determines the *core*: the container with the most variable text. Node labels only weight that
choice and never exclude the core or its ancestors. The core is expanded to the full article and stripped of boilerplate.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from plumecast.llm.dom import HEADING_TAGS, PROSE_TAGS, Tree

# Tags, ARIA roles and common class and id tokens that indicate boilerplate. Such content often varies between pages.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog footer form menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies search share sidebar social sponsor sponsored subscribe toolbar".split()
)
# Tokens that only describe an element's position or structure, as in "top-banner" and "comment-list".
_LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container entry global inline inner item items left "
    "links list main page panel post posts primary reader right section site slot stories top unit user widget wrap "
    "wrapper".split()
)
# Tokens that indicate a page header. Inside an article, they refer to the article's own title block instead.
_HEADER_WORDS = frozenset({"header", "masthead"})
_ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})
# Semantic HTML elements that explicitly mark content as outside the main text.
_BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "menu", "nav"})
_BOILERPLATE_WEIGHT = 0.05


class SlotStats(NamedTuple):
    """Text statistics for a slot (a node and the nodes aligned with it) across all distinct pages of a host.

    ``prominence`` is the slot's variable text, weighted by ``compute_label_weights``, relative to the host's
    highest-scoring slot. It is 0 for a slot that appears on only one page.
    """

    page_share: float
    chars_per_page: float
    varying_share: float
    link_share: float
    prominence: float

    @property
    def is_template(self) -> bool:
        """Whether the slot appears on at least half of the pages and nearly all its text repeats across pages."""
        return self.page_share >= 0.5 and self.varying_share <= 0.1

    @property
    def is_menu(self) -> bool:
        return self.link_share > 2 / 3

    @property
    def weight(self) -> float:
        """Amount of variable non-link text. If nothing varies, as with duplicate pages, constant text breaks ties."""
        return (
            self.chars_per_page
            * max(1 - self.link_share, 0.01)
            * (self.varying_share + 0.001)
        )


class Article(NamedTuple):
    """The article's text nodes, and the subset in which text shared by all pages is treated as template."""

    nodes: set[int]
    may_hold_template: set[int]


def find_article(tree: Tree, slots: Mapping[int, SlotStats]) -> Article:
    """Return the region with the most variable text, excluding any template text, menus and boilerplate inside it.

    ``slots`` maps text nodes to their statistics. If a host has only one distinct page, nothing is treated as template.
    """
    boilerplate_roots = _find_boilerplate_nodes(tree)
    core = _find_core_container(tree, slots, boilerplate_roots)
    if core is None:
        return Article(set(), set())
    boilerplate = tree.below(boilerplate_roots - tree.above([core]))
    slots = {node: slot for node, slot in slots.items() if node not in boilerplate}
    titles = _find_titles(tree, slots, core)
    region = _find_article_region(tree, core, titles)
    region_slots = {
        node: slots[node]
        for node in tree.below([region, *_find_lead_in_nodes(tree, region, titles)])
        & slots.keys()
    }
    pages_differ = _is_mostly_variable(region_slots.values())

    content_nodes = [
        node
        for node, slot in region_slots.items()
        if not (slot.is_menu or (pages_differ and slot.is_template))
    ]
    prose_containers = {tree.containers[node] for node in content_nodes}
    tables = (tree.tagged({"table"}) - tree.above([core])) & (
        tree.above(content_nodes) | tree.below(prose_containers - {0})
    )
    # Headings and table cells define the article's structure, whether or not their text is constant or linked.
    headings = {
        node
        for node in tree.tagged({*HEADING_TAGS, "dt"})
        if tree.containers[node] in prose_containers
    }
    cells = {
        node
        for node in tree.below(tables) & region_slots.keys()
        if not region_slots[node].is_menu
    }
    prose_nodes = {
        node
        for node, slot in region_slots.items()
        if tree.labels[node] in PROSE_TAGS
        and tree.containers[node] in prose_containers
        and not slot.is_menu
    }
    structural_nodes = (
        (headings - tree.tagged({"h1"})) | cells | set(titles)
    ) & region_slots.keys()
    body_nodes = prose_nodes.union(content_nodes) - structural_nodes
    return Article(structural_nodes | body_nodes, body_nodes if pages_differ else set())


def compute_label_weights(tree: Tree) -> list[float]:
    """Return each node's weight for core selection, reduced for every boilerplate node on its path to the root."""
    weights = [1.0]
    boilerplate_roots = _find_boilerplate_nodes(tree)
    for node, parent in enumerate(tree.parents[1:], start=1):
        weights.append(
            weights[parent] * (_BOILERPLATE_WEIGHT if node in boilerplate_roots else 1)
        )
    return weights


def _find_boilerplate_nodes(tree: Tree) -> set[int]:
    """Find nodes whose tag or full name indicates boilerplate: ``comment-list`` matches, ``has-sidebar`` does not."""

    def find_matching_nodes(keywords: frozenset[str]) -> set[int]:
        return {
            node
            for node, tokens in node_tokens
            if tokens & keywords and tokens - _LAYOUT_WORDS <= keywords
        }

    node_tokens = [
        (node, set(name.split("-")))
        for node, label in enumerate(tree.labels)
        for name in label.split()
    ]
    article_nodes = tree.below(
        node for node, tokens in node_tokens if tokens & _ARTICLE_WORDS
    )
    return find_matching_nodes(_BOILERPLATE_WORDS) | (
        find_matching_nodes(_HEADER_WORDS) - article_nodes
    )


def _find_core_container(
    tree: Tree, slots: Mapping[int, SlotStats], boilerplate_roots: set[int]
) -> int | None:
    """Find the container with the most variable text, preferring those inside an ``article`` or ``main`` landmark."""
    landmarks = tree.tagged({"article"}) & tree.above(
        tree.tagged({"h1"})
    ) or tree.tagged({"main"})
    landmarks -= tree.below(tree.tagged({"aside"}))
    excluded_nodes = tree.below(tree.tagged(_BOILERPLATE_TAGS) - tree.above(landmarks))
    label_weights = compute_label_weights(tree)
    scores = Counter()
    for node in sorted(slots.keys() - excluded_nodes):
        scores[tree.containers[node]] += label_weights[node] * slots[node].weight
    landmark_nodes = tree.below(landmarks)
    core = max(
        scores, key=lambda node: (node in landmark_nodes, scores[node]), default=None
    )
    if core is None:
        return None

    # On a page with no article, the best candidate is boilerplate: it has no title and low prominence on the host.
    boilerplate_ancestors = (boilerplate_roots - tree.tagged({"form"})) & tree.above(
        [core]
    )
    has_title = boilerplate_ancestors <= tree.above(
        tree.tagged({"h1", "h2", "article", "main"})
    )
    is_prominent = any(
        slot.prominence > 0.5
        for node, slot in slots.items()
        if tree.containers[node] == core
    )
    return core if has_title or is_prominent else None


def _is_mostly_variable(slots: Iterable[SlotStats]) -> bool:
    return max(
        ((slot.weight, slot.varying_share >= 0.5) for slot in slots), default=(0, False)
    )[1]


def _find_titles(tree: Tree, slots: Mapping[int, SlotStats], core: int) -> list[int]:
    """Find ``h1`` headings other than the site name, falling back to the first ``h2`` in the core or its ancestors."""
    template_nodes = (
        {node for node, slot in slots.items() if slot.is_template}
        if _is_mostly_variable(slots.values())
        else set()
    )
    site_names = template_nodes - tree.below(tree.tagged({"article"}))
    if titles := tree.tagged({"h1"}) & (slots.keys() - site_names):
        return sorted(titles)
    core_ancestors = tree.above([core])
    subtitles = tree.tagged({"h2"}) & (slots.keys() - template_nodes)
    return sorted(
        node for node in subtitles if tree.containers[node] in core_ancestors
    )[:1]


def _find_article_region(tree: Tree, core: int, titles: list[int]) -> int:
    """Find the root node of the full article that contains the core."""
    core_ancestors = tree.above([core])
    title_ancestors = tree.above(titles)
    articles = tree.tagged({"article"})
    for candidates in (
        articles & title_ancestors,
        articles,
        tree.above(tree.tagged({"h1"}) & title_ancestors) - {0},
    ):
        if enclosing := candidates & core_ancestors:
            return max(enclosing)
    sibling_label_counts = Counter(zip(tree.parents, tree.labels, strict=True))
    region = max((title_ancestors & core_ancestors) - {0}, default=core)
    repeated_blocks = {
        node
        for node in core_ancestors - title_ancestors
        if sibling_label_counts[tree.parents[node], tree.labels[node]] > 1
    }
    while region in repeated_blocks or tree.tags[region] == "section":
        region = tree.parents[region]
    return region


def _find_lead_in_nodes(tree: Tree, region: int, titles: list[int]) -> list[int]:
    """Find the last title before the region and the top-level nodes between them, if the region has no title itself."""
    if tree.below([region]).intersection(titles) or not (
        preceding_titles := [node for node in titles if node < region]
    ):
        return []
    first, last = (
        min(tree.above([node]) - {0}) for node in (preceding_titles[-1], region)
    )
    return [
        preceding_titles[-1],
        *(node for node in range(first + 1, last) if tree.parents[node] == 0),
    ]

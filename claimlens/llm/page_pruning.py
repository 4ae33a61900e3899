"""Remove boilerplate from a page by pruning low-importance branches, using node statistics from its site's style tree.

A branch's *importance*, from 0 to 1, combines how much its layout and its text vary across the site; link text scores
zero. A container's *weight* is its importance times its typical prose length. The highest-weight container is the
page's main branch. Branches with a much lower weight are pruned, as are low-importance branches within it.
Markup only scales importance and weight, through the priors from :mod:`page_markup`.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from claimlens.llm import page_markup
from claimlens.llm.page_outline import (
    GROUPINGS,
    HEADINGS,
    ITEMS,
    PARAGRAPHS,
    Block,
    Node,
    Outline,
)

# Fraction of a node's importance that comes from its descendants, applied once per layout it has on the site.
ATTENUATION = 0.9

# Relative to the main branch: the importance below which a node is noise, and the weight needed to continue the article.
NOISE_RATIO, SEQUEL_RATIO = 0.25, 0.2

# Importance floor for text that never varies, so an article repeated on every page of a site is still extracted.
MIN_IMPORTANCE = 0.05
_MARKUP_BONUS = 4.0
_AUTHORED_TAGS = PARAGRAPHS | ITEMS | GROUPINGS


class Standing(NamedTuple):
    """Site-wide statistics for one node. The defaults describe a node that appears on no other page.

    ``held`` is a container's typical prose length, and ``informative`` is the portion that varies across pages.
    """

    share: float = 0.0
    styles: int = 0
    presentation: float = 1.0
    content: float = 1.0
    holder: int | None = None
    held: float = 0.0
    informative: float = 0.0


_DEFAULT_NODE_STATS = Standing()


class SiteTree:
    """Statistics for a site's recurring nodes, by key. Must cover the page's own nodes and those on most pages."""

    def __init__(self, node_stats: Mapping[int, Standing]) -> None:
        self.standings = node_stats

    def is_bystander(self, key: int) -> bool:
        """Return whether page frequencies imply that the container co-occurs with a much more informative one."""
        stats = self.standings.get(key)
        return stats is not None and any(
            stats.informative < SEQUEL_RATIO * other.informative
            and stats.share + other.share > 1.5
            for other in self.standings.values()
        )


def find_text_containers(outline: Outline) -> dict[Node, Node]:
    """Map each node to its text container: the parent's container for paragraph-like nodes, otherwise itself."""
    containers = {}
    for node in outline.nodes:
        is_line = node.parent and not node.layout and node.lines <= 1
        inherits_container = node.tag in PARAGRAPHS or node.tag in GROUPINGS
        inherits_container = (
            inherits_container
            or is_line
            and (node.tag in ITEMS or len(node.parent.children[node.label]) > 1)
        )
        containers[node] = containers[node.parent] if inherits_container else node
    return containers


def compute_char_weights(priors: Mapping[Node, float]) -> dict[Node, float]:
    """Return each node's per-character weight. Priors are cubed, as comments can be much longer than the article."""
    return {node: prior**3 for node, prior in priors.items()}


def main_text(outline: Outline, site: SiteTree, trust_markup: bool) -> str:
    """Return the unpruned blocks in document order, one per line. Ties for the main branch go to the first."""
    blocks = outline.blocks
    containers = find_text_containers(outline)
    priors = page_markup.compute_priors(outline, trust_markup)
    if not blocks:
        return ""
    char_weights = compute_char_weights(priors)
    text_importance, importance, prose_ratio = _compute_importances(
        outline, site, char_weights
    )
    content_roots = {None: None}
    for node in outline.nodes:
        content_roots[node] = (
            node
            if trust_markup and page_markup.is_content(node)
            else content_roots[node.parent]
        )

    prose_lengths = {
        containers[block.node]: site.standings.get(
            containers[block.node].key, _DEFAULT_NODE_STATS
        ).held
        for block in blocks
    }
    for block in blocks:
        if (
            site.standings.get(block.node.key, _DEFAULT_NODE_STATS).holder
            != containers[block.node].key
        ):
            prose_lengths[containers[block.node]] += (
                block.prose * char_weights[block.node]
            )
    weights = {
        node: length
        * max(importance[node], MIN_IMPORTANCE)
        * (_MARKUP_BONUS if content_roots[node] else 1)
        for node, length in prose_lengths.items()
    }
    main = max(weights, key=weights.get)
    ancestors = page_markup.find_ancestors([main])
    if not content_roots[main] and (not weights[main] or site.is_bystander(main.key)):
        return ""
    if priors[main] < NOISE_RATIO:
        in_landmark = any(
            page_markup.is_landmark(node) and priors[node] < NOISE_RATIO
            for node in (main, *ancestors)
        )
        if importance[main] < NOISE_RATIO or in_landmark and not content_roots[main]:
            return ""

    noise_threshold = NOISE_RATIO * importance[main]
    informative_nodes = {
        node for node in importance if importance[node] >= noise_threshold
    }
    branches = {
        content_roots[main] or main,
        *_article_branches(outline, site, main, weights, informative_nodes),
    }
    article_nodes = set(branches)
    authored_nodes = set(branches)
    for node in outline.nodes:
        if node.parent in article_nodes:
            article_nodes.add(node)
            if node.parent in authored_nodes and _is_authored(
                node, node in informative_nodes
            ):
                authored_nodes.add(node)

    def should_keep(node: Node) -> bool:
        relative_prior = min(priors[node] / priors[main], 1)
        if relative_prior < NOISE_RATIO:
            return False
        if node in authored_nodes:
            return (
                node.tag in PARAGRAPHS
                and node.parent in branches
                or prose_ratio[node.parent] >= NOISE_RATIO
            )
        return (
            text_importance[node] * relative_prior >= noise_threshold
            and prose_ratio[node] >= NOISE_RATIO
        )

    candidate_blocks = [block for block in blocks if should_keep(block.node)]
    body_start = next(
        (i for i, block in enumerate(candidate_blocks) if block.node in article_nodes),
        len(candidate_blocks),
    )
    start = _find_article_start(candidate_blocks, body_start, article_nodes, ancestors)
    return "\n".join(
        block.text
        for i, block in enumerate(candidate_blocks)
        if block.node in article_nodes or start <= i < body_start
    )


def _compute_importances(
    outline: Outline, site: SiteTree, char_weights: Mapping[Node, float]
) -> tuple[dict[Node, float], ...]:
    """Return each node's own text importance, its branch importance, and its branch's ratio of non-link text."""
    total_chars = defaultdict(float)
    prose_chars = defaultdict(float)
    informative_chars = defaultdict(float)
    for node, text, prose_length in outline.blocks:
        total_chars[node] += char_weights[node] * len(text)
        prose_chars[node] += char_weights[node] * (
            len(text) if node.tag == "h1" else prose_length
        )
    for node in total_chars:
        informative_chars[node] = (
            site.standings.get(node.key, _DEFAULT_NODE_STATS).content
            * prose_chars[node]
        )
    text_importance = {
        node: informative_chars[node] / total_chars[node] for node in total_chars
    }
    branch_importance = {}
    prose_ratio = {None: 1.0}
    for node in reversed(outline.nodes):
        if total_chars[node]:
            stats = site.standings.get(node.key, _DEFAULT_NODE_STATS)
            attenuation = ATTENUATION**stats.styles if node.layout else 1.0
            branch_importance[node] = (
                1 - attenuation
            ) * stats.presentation + attenuation * informative_chars[
                node
            ] / total_chars[
                node
            ]
            prose_ratio[node] = prose_chars[node] / total_chars[node]
            total_chars[node.parent] += total_chars[node]
            prose_chars[node.parent] += prose_chars[node]
            informative_chars[node.parent] += (
                branch_importance[node] * total_chars[node]
            )
    return text_importance, branch_importance, prose_ratio


def _article_branches(
    outline: Outline,
    site: SiteTree,
    main: Node,
    weights: Mapping[Node, float],
    informative_nodes: set[Node],
) -> Iterator[Node]:
    """Yield the main container and any similar or parent containers that continue the article.

    A similar container qualifies at any size if it is informative and a shared CSS class or another page confirms the
    match. Otherwise it must reach a minimum weight.
    """
    path_ids, node_paths = {}, {None: None}
    for node in outline.nodes:
        node_paths[node] = path_ids.setdefault(
            (node_paths[node.parent], node.label), len(path_ids)
        )
    min_weight = 0 if main.tag == "section" else SEQUEL_RATIO * weights[main]
    main_class = main.attributes.get("class")
    for node, weight in weights.items():
        is_similar = (
            node_paths[node] == node_paths[main]
            or node.parent is main.parent
            and node.tag == main.tag == "section"
        )
        is_confirmed = node.attributes.get("class") == main_class and (
            main_class or node.key in site.standings
        )
        if is_similar and is_confirmed and node in informative_nodes:
            yield node
        elif (
            is_similar or node is main.parent and node.parent
        ) and weight >= min_weight:
            yield node


def _is_authored(node: Node, is_informative: bool) -> bool:
    """Return whether a node is author-written content, which is kept even if other pages repeat some of it."""
    if node.tag in HEADINGS:
        return "class" not in node.attributes
    return (
        node.label in _AUTHORED_TAGS
        or is_informative
        and (node.tag in GROUPINGS or node.tag == "section")
    )


def _find_article_start(
    blocks: list[Block], body_start: int, article_nodes: set[Node], ancestors: set[Node]
) -> int:
    """Return the index of the last top-ranked title that precedes the body and outranks its headings, or ``body_start``."""
    top_body_heading = min(
        {block.node.tag for block in blocks if block.node in article_nodes} & HEADINGS,
        default="h7",
    )

    def is_title(node: Node) -> bool:
        is_near = (
            node.parent in ancestors
            or node.parent.tag in ("header", "hgroup")
            and node.parent.parent in ancestors
        )
        return node.tag < top_body_heading and (node.tag == "h1" or is_near)

    title_indices = [
        i
        for i, block in enumerate(blocks[:body_start])
        if block.node.tag in HEADINGS and is_title(block.node)
    ]
    return min(
        title_indices, key=lambda i: (blocks[i].node.tag, -i), default=body_start
    )

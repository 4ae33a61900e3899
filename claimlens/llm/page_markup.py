"""Derive a *prior* from 0 to 1 for each node from the page's markup, used as a multiplier on its importance.

Entropy can't distinguish an article from adverts or comments that change just as often, but markup usually can. A
boilerplate tag or role, or a class name or id made up only of boilerplate keywords, *declares* boilerplate. One keyword
in a longer name, as in ``related-work``, is only a hint and never outweighs prose that varies between pages.
"""

import re
from collections import defaultdict
from collections.abc import Iterable

from claimlens.llm.page_outline import HEADINGS, PARAGRAPHS, Node, Outline

DECLARED, HINTED = 1 / 16, 1 / 2

# Lower bound that keeps the prior safe to divide by, however deeply boilerplate is nested.
_MIN_PRIOR = 1e-30

# Tags, roles and class name or id keywords that mark boilerplate and main content.
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation menu banner contentinfo complementary search form dialog alert".split()
)
_COMMENT_WORDS = frozenset("comment comments reply replies".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead footer sidebar widget related share
    social cookie cookies consent notice banner popup modal newsletter subscribe ad ads advert advertisement sponsor
    sponsored promo""".split()
)
_CONTENT_WORDS = frozenset("article content main post entry story".split())
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Generic containers whose tags don't indicate the type of content.
_CONTAINER_TAGS = frozenset("div ul ol li center".split())


def compute_priors(outline: Outline, trust_markup: bool) -> dict[Node, float]:
    """Compute each node's prior, which never exceeds its parent's. All priors are 1 if ``trust_markup`` is false."""
    if not trust_markup:
        return dict.fromkeys(outline.nodes, 1.0)
    stats = _ContentStats(outline)
    declared, hinted = {None: 1.0}, {None: 1.0}
    for node in outline.nodes:
        node_prior = (
            stats.prior(node)
            if node.attributes or node.tag in _BOILERPLATE_TAGS
            else 1.0
        )
        declared[node] = max(
            declared[node.parent] * (node_prior if node_prior == DECLARED else 1.0),
            _MIN_PRIOR,
        )
        hinted[node] = HINTED if node_prior == HINTED else hinted[node.parent]
    return {node: declared[node] * hinted[node] for node in outline.nodes}


def is_content(node: Node) -> bool:
    """Return whether the node's tag, role or ``itemprop`` marks it as main content."""
    role = node.attributes.get("role", node.tag)
    return (
        role in ("article", "main") or node.attributes.get("itemprop") == "articleBody"
    )


def is_landmark(node: Node) -> bool:
    """Return whether the node's tag or role marks it as boilerplate."""
    return (
        node.tag in _BOILERPLATE_TAGS
        or node.attributes.get("role") in _BOILERPLATE_ROLES
    )


def find_ancestors(nodes: Iterable[Node]) -> set[Node]:
    """Return all ancestors of the given nodes."""
    ancestors = set()
    for node in nodes:
        while (node := node.parent) and node not in ancestors:
            ancestors.add(node)
    return ancestors


class _ContentStats:
    """Subtree content statistics for each node of a page, used to interpret its class names and id."""

    def __init__(self, outline: Outline) -> None:
        headings = [
            block.node for block in outline.blocks if block.node.tag in HEADINGS
        ]
        self.prose = defaultdict(int)
        for block in outline.blocks:
            self.prose[block.node] += block.prose * (block.node.tag not in HEADINGS)
        for node in reversed(outline.nodes):
            self.prose[node.parent] += self.prose[node]
        self.with_heading = find_ancestors(headings)
        self.with_paragraph = find_ancestors(
            block.node for block in outline.blocks if block.node.tag in PARAGRAPHS
        )
        self.with_core = find_ancestors(
            node for node in outline.nodes if node.tag in ("h1", "main")
        )
        self.with_title = find_ancestors(
            sorted(headings, key=lambda heading: heading.tag)[:1]
        )

    def prior(self, node: Node) -> float:
        names = f"{node.attributes.get('class', '')} {node.attributes.get('id', '')}".split()
        names = [
            words
            for name in names
            if (words := {word.lower() for word in _NAME_WORD_PATTERN.findall(name)})
        ]
        words, node_is_landmark = set().union(*names), is_landmark(node)
        if not node_is_landmark and not words & _BOILERPLATE_WORDS:
            return 1.0

        # A node containing the title and most of the page's prose is an article wrapper, regardless of its name.
        has_title = (
            node in self.with_core
            or not words & _COMMENT_WORDS
            and node in self.with_title
        )
        if (has_title or node.tag == "form" and not self.with_title) and 2 * self.prose[
            node
        ] > self.prose[None]:
            return 1.0
        if node in self.with_heading and (words | {node.tag}) & _BOILERPLATE_WORDS == {
            "header"
        }:
            if words & _CONTENT_WORDS or any(map(is_content, find_ancestors([node]))):
                return 1.0

        # A heading's id is generated from its text, so it doesn't indicate the heading's role in the page.
        if (
            node_is_landmark
            or node.tag not in HEADINGS
            and any(name <= _BOILERPLATE_WORDS for name in names)
        ):
            return DECLARED
        if is_content(node) or any(name <= _CONTENT_WORDS for name in names):
            return 1.0
        is_boilerplate_container = node.tag in _CONTAINER_TAGS and (
            words & _COMMENT_WORDS or node not in self.with_paragraph
        )
        return DECLARED if is_boilerplate_container else HINTED

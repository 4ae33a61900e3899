"""Parse an HTML page into text blocks and a tree of layout elements that can be merged with other pages of its site.

Parsing is as lenient as a browser's: it tolerates missing or unmatched end tags and truncated pages.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags, grouped by their effect on text flow.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset("p pre dt dd caption figcaption summary".split())
ITEMS = frozenset("li td th".split())
GROUPINGS = frozenset(
    "ul ol dl table thead tbody tfoot tr blockquote figure hgroup".split()
)
_SECTION_TAGS = "div section article main header footer nav aside form fieldset address details dialog menu center"
_LAYOUT_TAGS = PARAGRAPHS | ITEMS | GROUPINGS | frozenset(_SECTION_TAGS.split())
_BREAK_TAGS = frozenset("br hr".split())
_EMPTY_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "template svg canvas object video audio select button datalist".split()
)

# Open elements that each start tag implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
} | dict.fromkeys(HEADINGS, HEADINGS)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
           | [!?/][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_STRIP_DIGITS = str.maketrans("", "", "0123456789")


@dataclass(slots=True, eq=False)
class Node:
    """A layout element, or a merged group of similar sibling paragraphs. Its ``key`` is stable across pages."""

    parent: "Node | None"
    tag: str
    label: str
    attributes: dict[str, str]
    key: int
    layout: list[str] = field(default_factory=list)
    children: dict[str, list["Node"]] = field(default_factory=dict)
    lines: int = 0


class Block(NamedTuple):
    """A line of text and its count of non-link characters (``prose``)."""

    node: Node
    text: str
    prose: int


class Outline:
    """A parsed page: ``nodes`` with parents before their children, and ``blocks`` in document order."""

    def __init__(self, html: str) -> None:
        self.nodes = [Node(None, "body", "body", {}, 0)]
        self.blocks = []
        # Stack of open elements, each as (tag, node that receives its text, in_link, is_skipped).
        self._open = [("body", self.nodes[0], False, False)]
        self._open_tags = Counter()
        self._pieces, self._linked = [], 0

        parts = _MARKUP_PATTERN.split(html)
        self._text(parts[0])
        for closing_slash, tag, raw_attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag and (tag := tag.lower()) not in _EMPTY_TAGS:
                if tag in _BREAK_TAGS:
                    self._end_block()
                elif closing_slash:
                    self._close(tag)
                else:
                    self._start(tag, raw_attributes)
            if text:
                self._text(text)
        self._end_block()

    def _text(self, text: str) -> None:
        _, _, in_link, is_skipped = self._open[-1]
        if not is_skipped:
            self._pieces.append(text := _decode_entities(text))
            self._linked += in_link * len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                node = self._open[-1][1]
                node.lines += 1
                self.blocks.append(Block(node, text, max(len(text) - self._linked, 0)))
            self._pieces, self._linked = [], 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        is_layout = tag in _LAYOUT_TAGS
        should_parse = raw_attributes and (
            is_layout or "hidden" in raw_attributes or "none" in raw_attributes
        )
        attributes = (
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
            }
            if should_parse
            else {}
        )
        if is_layout:
            self._end_block()
            while (
                current_tag := self._open[-1][1].tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(current_tag)
        elif tag == "a":
            self._close(tag)
        elif raw_attributes.endswith("/"):
            return
        _, node, in_link, is_skipped = self._open[-1]
        is_skipped = (
            is_skipped
            or tag in _SKIPPED_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        node = self._child(node, tag, attributes) if is_layout else node
        self._open.append(
            (
                tag,
                node,
                in_link or tag == "a" and "href" in raw_attributes.lower(),
                is_skipped,
            )
        )
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in _LAYOUT_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            if self._open[-1][0] in _LAYOUT_TAGS:
                # A misnested inline end tag, such as </b> or </i>, must not close a layout element.
                if tag not in _LAYOUT_TAGS and self._open[-1][2:] == (False, False):
                    return
                self._end_block()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _child(self, parent: Node, tag: str, attributes: dict[str, str]) -> Node:
        """Get or create a child, keyed by label and position. Similar paragraphs share a node, as their count is arbitrary."""
        names = (
            (attributes.get("class") or attributes.get("id") or "")
            .translate(_STRIP_DIGITS)
            .split()
            if attributes
            else ()
        )
        label = f"{tag}.{names[0]}" if names else tag
        parent.layout.append(label)
        siblings = parent.children.setdefault(label, [])
        if (
            not siblings
            or tag not in PARAGRAPHS
            or siblings[-1].attributes.get("class") != attributes.get("class")
        ):
            key = (
                xxh3_64_intdigest(f"{label} {len(siblings)}".encode(), parent.key) >> 1
            )
            siblings.append(Node(parent, tag, label, attributes, key))
            self.nodes.append(siblings[-1])
        return siblings[-1]


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Entities with thousands of digits exceed Python's int conversion limit, and aren't valid code points anyway.
        return unescape(re.sub(r"&#\d{100,};?", "�", text))


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )

"""A lenient HTML parser that builds the block tree, with the text, tag and link counts needed for text density."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Element categories from the HTML standard.
EMBEDDED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_BLOCK_TAGS = EMBEDDED_TAGS.union(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


@dataclass(eq=False)
class Node:
    """A block element or, if ``tag`` is empty, a run of text and inline elements between blocks.

    The parser counts only a node's own characters and inline tags; ``density`` and ``density_sum`` are left at 0.
    """

    tag: str
    parent: Node | None = field(repr=False)
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Node] = field(default_factory=list, repr=False)
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def parse(html: str) -> list[Node]:
    """Return all nodes in document order, body first. Accepts any input and runs in linear time without recursion."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        else:
            builder.start(tag, attributes)
    builder.add_text(html[position:])
    builder.end_run()
    return builder.nodes


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("body", None)]
        self._open = self.nodes[:]
        self._depths: dict[str, list[int]] = {}
        self._parts: list[str] = []
        self._counts: Counter[str] = Counter()
        self._link_depth = 0

    def add_text(self, text: str) -> None:
        if text:
            self._parts.append(text := _decode(text))
            if self._link_depth:
                self._counts["link_chars"] += len(" ".join(text.split()))

    def start(self, tag: str, attributes: str) -> None:
        if tag not in _BLOCK_TAGS:
            self._start_inline(tag, attributes)
            return
        if tag in EMBEDDED_TAGS and attributes.endswith("/"):
            return
        self.end_run()
        if tag not in EMBEDDED_TAGS:
            self._close({"p"})
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        parsed_attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(self._add(Node(tag, self._open[-1], parsed_attributes)))

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_run()
            self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag})
        elif tag == "a":
            self._link_depth = 0
        elif tag == "br":
            self._parts.append(" ")

    def end_run(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self._add(
                Node("", self._open[-1], text=text, chars=len(text), **self._counts)
            )
        self._parts.clear()
        self._counts.clear()

    def _start_inline(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._parts.append(" ")
            return
        self._counts["tags"] += 1
        if tag == "a" and "href" in attributes.lower():
            self._counts["link_tags"] += 1
            self._link_depth = len(self._open)

    def _add(self, node: Node) -> Node:
        node.parent.children.append(node)
        self.nodes.append(node)
        return node

    def _innermost(self, tags: set[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close(self, tags: set[str], scope_boundaries: set[str] = frozenset()) -> None:
        """Close the innermost open element in ``tags`` and everything still open inside it, including any link."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_boundaries):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()
            if self._link_depth > depth:
                self._link_depth = 0


def _decode(text: str) -> str:
    """Unescape character references. Overlong numeric references become the replacement character."""
    return unescape(_OVERLONG_CHARREF_PATTERN.sub("�", text)) if "&" in text else text

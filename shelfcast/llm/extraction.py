"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Main content has many characters per tag and few links. Each node gets a density score, and the node with the highest
sum of child densities is the content root. The minimum density on the path from that node to the body is the threshold
for including other parts of the page. Density cannot distinguish sidebar or comment prose from the article, so elements
marked up as boilerplate and comment threads are removed first. Titles and short sections always have low density, so
the content root is expanded to its enclosing article element, or else adjusted to the container of the page title.
An article element never restricts the search.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from shelfcast.llm.dom import EMBEDDED_TAGS, HEADING_TAGS, Node, parse

# Tags, ARIA roles and class/id keywords that identify boilerplate.
_BOILERPLATE_TAGS = EMBEDDED_TAGS | {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_COMMENT_WORDS = frozenset(
    "comment comments commentlist discussion replies reply responses".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS.union(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies copyright "
    "foot footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())

# Classes such as 'has-sidebar' or 'tag-social' are modifiers and do not describe the element's own role.
_QUALIFIER_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*", re.IGNORECASE)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TEXT_LEVEL_TAGS = HEADING_TAGS | {
    "",
    "p",
    "pre",
    "blockquote",
    "li",
    "ul",
    "ol",
    "dl",
    "dd",
    "dt",
    "figure",
    "figcaption",
}

# An ancestor of the title replaces the body as content root if it holds more than this fraction of the non-link text.
_CONTAINER_RATIO = 0.7

# Minimum number of entries in a comment thread, and maximum length of the byline that starts each entry.
_MIN_THREAD_ENTRIES = 3
_MAX_BYLINE_CHARS = 80


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the main text of `html`, replacing any existing one. Does not shuffle.

    Character references are decoded, whitespace is collapsed, and blocks are joined in document order with a single
    space. Null or empty pages and pages without content yield an empty string, never null. Malformed markup is parsed
    as it would most likely be rendered, and there is no limit on page length or depth. If two subtrees are equally
    dense, the first becomes the content root.
    """

    @arrow_udf("string")
    def extract_text_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py() or "") for html in htmls], pa.string()
        )

    return pages.withColumn("text", extract_text_udf(make_valid_utf8("html")))


def extract_page_text(html: str) -> str:
    """Return the main text of a single HTML page."""
    nodes = parse(html)
    page_totals = _sum_page_counts(nodes)
    link_ratio = max(page_totals.link_chars, 1) / max(page_totals.chars, 1)
    nodes = _remove_boilerplate(nodes)
    _compute_densities(nodes, link_ratio)

    content_root = _find_enclosing_article(
        max(nodes, key=lambda node: node.density_sum)
    )
    content_root, title = (
        (content_root, None)
        if _is_article(content_root)
        else _find_container_and_title(nodes, content_root)
    )
    # Cap at the original page density: without boilerplate, the body has the average content density, which would
    # exclude below-average parts of the content.
    threshold = min(
        composite_density(page_totals, link_ratio),
        *(node.density for node in _iter_self_and_ancestors(content_root)),
    )
    subtrees = _select_dense_subtrees(
        nodes, content_root, {title, _find_titled_article(nodes)} - {None}, threshold
    )

    def should_include(node: Node) -> bool:
        return not _is_link_list(node) or node.density > threshold

    return " ".join(
        node.text
        for root in subtrees
        for node in _walk(root, should_include)
        if node.text
    )


def composite_density(node: Node, link_ratio: float) -> float:
    """Return characters per tag, penalised by the node's links relative to the page-wide ``link_ratio``."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    base = math.log(
        node.chars / non_link_chars * node.link_chars + link_ratio * node.chars + math.e
    )
    inverse_link_density = (
        node.chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
    )
    return node.chars / tags * math.log(inverse_link_density, base)


def _sum_page_counts(nodes: list[Node]) -> Node:
    """Return a body node with the total counts of ``nodes``. Must run before subtree counts are aggregated."""
    page_totals = Node("body", None)
    for node in nodes[1:]:
        _add_counts(page_totals, node)
    return page_totals


def _add_counts(parent: Node, node: Node) -> None:
    parent.chars += node.chars
    parent.link_chars += node.link_chars
    parent.tags += node.tags + bool(node.tag)
    parent.link_tags += node.link_tags


def _compute_densities(nodes: list[Node], link_ratio: float) -> None:
    """Aggregate subtree counts and set each node's density, bottom-up."""
    for node in reversed(nodes):
        node.density = composite_density(node, link_ratio)
        if parent := node.parent:
            _add_counts(parent, node)
            parent.density_sum += node.density


def _select_dense_subtrees(
    nodes: list[Node], content_root: Node, titles: set[Node], threshold: float
) -> Iterator[Node]:
    """Yield ``titles``, ``content_root`` and each other dense branch's top subtree by density sum, in document order."""
    densest = {node: node for node in nodes}
    for node in reversed(nodes[1:]):
        if densest[node].density_sum > densest[node.parent].density_sum:
            densest[node.parent] = densest[node]

    ancestors = set(_iter_self_and_ancestors(content_root))
    header_footer = _find_unmarked_header_footer(nodes, content_root)
    selected = {content_root, *titles}
    for node in _walk(
        nodes[0],
        lambda node: node.density >= threshold and node.parent is not content_root,
    ):
        if node not in ancestors and densest[node] not in header_footer:
            selected.add(densest[node])
    return (
        node
        for node in _walk(nodes[0], lambda node: node.parent not in selected)
        if node in selected
    )


def _find_unmarked_header_footer(nodes: list[Node], content_root: Node) -> set[Node]:
    """Return the nodes that contain only the site name or footer, each a single line no longer than a byline.

    The site name is a leading h1 when ``content_root`` has its own heading. The footer is trailing text outside any
    paragraph.
    """
    text_nodes = [node for node in nodes if node.text]
    site_name = [
        line
        for line in text_nodes[:1]
        if line.parent.tag == "h1" and _starts_with_heading(content_root)
    ]
    footer = [
        line for line in text_nodes[-1:] if line.parent.tag not in _TEXT_LEVEL_TAGS
    ]
    return {
        node
        for line in site_name + footer
        for node in _iter_self_and_ancestors(line)
        if node.chars == line.chars <= _MAX_BYLINE_CHARS
    }


def _find_titled_article(nodes: list[Node]) -> Node | None:
    """Return the article element around the first h1, so the title and lead are kept wherever the content root is."""
    title = next((node for node in nodes if node.tag == "h1"), None)
    return next(filter(_is_article, _iter_self_and_ancestors(title)), None)


def _find_enclosing_article(densest: Node) -> Node:
    """Return the article element containing ``densest``, falling back to the nearest block container."""
    article = next(filter(_is_article, _iter_self_and_ancestors(densest)), None)
    return article or next(
        node
        for node in _iter_self_and_ancestors(densest)
        if node.tag not in _TEXT_LEVEL_TAGS
    )


def _find_container_and_title(
    nodes: list[Node], content_root: Node
) -> tuple[Node, Node | None]:
    """Return the container of an unmarked article around ``content_root``, and its title if outside the container.

    The body is used only if no descendant qualifies. An ancestor that also contains a link list is treated as the
    whole page.
    """
    title = next(
        (node for node in nodes if node.tag == "h1" and node.chars > node.link_chars),
        None,
    )
    if title is None:
        return content_root, None
    title_ancestors = dict.fromkeys(_iter_self_and_ancestors(title.parent))
    if content_root is nodes[0]:
        min_chars = _CONTAINER_RATIO * (content_root.chars - content_root.link_chars)
        return (
            next(
                (
                    node
                    for node in title_ancestors
                    if node.chars - node.link_chars - title.chars > min_chars
                ),
                content_root,
            ),
            None,
        )

    common_ancestor = next(
        node
        for node in _iter_self_and_ancestors(content_root)
        if node in title_ancestors
    )
    if (
        common_ancestor is content_root
        or nodes.index(content_root) < nodes.index(title)
        or (_starts_with_heading(content_root) and title.parent is not common_ancestor)
    ):
        return content_root, None
    is_page = common_ancestor is nodes[0] or any(
        map(
            _is_link_list, _walk(common_ancestor, lambda node: node is not content_root)
        )
    )
    return (content_root, title) if is_page else (common_ancestor, None)


def _starts_with_heading(root: Node) -> bool:
    return next(
        (node.parent.tag in HEADING_TAGS for node in _walk(root, bool) if node.text),
        False,
    )


def _is_link_list(node: Node) -> bool:
    return (
        node.tag not in ("", "p")
        and node.link_tags > 1
        and node.link_chars > 0.7 * node.chars
    )


def _is_article(node: Node) -> bool:
    return node.tag in ("article", "main") or node.attributes.get("role") in (
        "article",
        "main",
    )


def _remove_boilerplate(nodes: list[Node]) -> list[Node]:
    """Prune hidden and boilerplate elements from the tree and return the remaining nodes."""
    subtree_chars = {node: node.chars for node in nodes}
    contains_title = set()
    contains_main = set()
    for node in reversed(nodes[1:]):
        subtree_chars[node.parent] += subtree_chars[node]
        if node in contains_title or node.tag in ("h1", "article"):
            contains_title.add(node.parent)
        if node in contains_main or node.tag == "main":
            contains_main.update((node, node.parent))

    in_article = set()
    retained = {nodes[0]: None}
    comment_threads = set(_find_comment_threads(nodes, subtree_chars))
    for node in nodes[1:]:
        if node.parent not in retained or _is_hidden(node):
            continue
        words = _extract_name_words(node)
        if node.parent in in_article or _is_article(node) or words & _ARTICLE_WORDS:
            in_article.add(node)
        is_boilerplate = (
            node.tag in _BOILERPLATE_TAGS
            or node.attributes.get("role") in _BOILERPLATE_ROLES
            or words & _BOILERPLATE_WORDS
            or node in comment_threads
            or (node not in in_article and "header" in (node.tag, *words))
        )
        # Some sites wrap the whole page in a form, or in an element with a class such as 'sidebar-left'.
        wraps_page = (
            node in contains_title
            and 2 * subtree_chars[node] > subtree_chars[nodes[0]]
            and not words & _COMMENT_WORDS
        )
        if (
            not is_boilerplate
            or node in contains_main
            or (wraps_page and node.tag not in ("aside", "footer", "header"))
        ):
            retained[node] = None

    for node in retained:
        node.children = [child for child in node.children if child in retained]
    return list(retained)


def _find_comment_threads(
    nodes: list[Node], subtree_chars: dict[Node, int]
) -> Iterator[Node]:
    """Yield elements that look like unmarked comment threads, i.e. lists of entries with bylines.

    A thread must follow the title and a paragraph, outside any article element. A byline contains a link; after an
    article element, it may also be a marked-up author name that appears on several entries.
    """
    first_lines: dict[Node, Node] = {}
    for node in reversed(nodes[1:]):
        if line := node if node.text else first_lines.get(node):
            first_lines[node.parent] = line

    def has_byline_candidate(entry: Node) -> bool:
        line = first_lines.get(entry)
        is_candidate = (
            line
            and line.tags
            and line.chars <= _MAX_BYLINE_CHARS
            and line.parent.tag not in HEADING_TAGS
        )
        return (
            bool(is_candidate)
            and entry.tag != "tr"
            and subtree_chars[entry] > line.chars
        )

    def find_entries_with_byline(node: Node, match_repeated_names: bool) -> list[Node]:
        bylines = {
            child: first_lines[child]
            for child in node.children
            if has_byline_candidate(child)
        }
        byline_counts = Counter(line.text for line in bylines.values())
        return [
            entry
            for entry, line in bylines.items()
            if line.link_tags or (match_repeated_names and byline_counts[line.text] > 1)
        ]

    in_article = set()
    after_title = False
    after_paragraph = False
    for node in nodes:
        after_title |= node.tag == "h1"
        after_paragraph |= (
            after_title and node.tag == "p" and subtree_chars[node] > _MAX_BYLINE_CHARS
        )
        if node.tag == "article" or node.parent in in_article:
            in_article.add(node)
        elif after_paragraph and len(node.children) >= _MIN_THREAD_ENTRIES:
            entry_lengths = [
                subtree_chars[entry]
                for entry in find_entries_with_byline(
                    node, match_repeated_names=bool(in_article)
                )
            ]
            if (
                len(entry_lengths) >= _MIN_THREAD_ENTRIES
                and subtree_chars[node] - sum(entry_lengths) <= _MAX_BYLINE_CHARS
            ):
                yield node


def _extract_name_words(node: Node) -> set[str]:
    if not node.attributes:
        return set()
    names = f"{node.attributes.get('class', '')} {'' if node.tag in HEADING_TAGS else node.attributes.get('id', '')}"
    return {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_QUALIFIER_PATTERN.sub("", names))
    }


def _is_hidden(node: Node) -> bool:
    attributes = node.attributes
    return "hidden" in attributes or (
        "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )


def _iter_self_and_ancestors(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _walk(root: Node, predicate: Callable[[Node], bool]) -> Iterator[Node]:
    """Yield ``root`` and its descendants in document order, skipping subtrees whose root fails ``predicate``."""
    stack = [root]
    while stack:
        yield (node := stack.pop())
        stack += filter(predicate, reversed(node.children))

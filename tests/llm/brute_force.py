"""Brute-force reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase


def find_repeated_spans(
    texts: Sequence[str | None], min_bytes: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte ranges covered by ``min_bytes``-long substrings that repeat in the corpus."""
    encoded_texts = [(text or "").encode() for text in texts]
    windows_by_text = [
        [
            content[start : start + min_bytes]
            for start in range(len(content) - min_bytes + 1)
        ]
        for content in encoded_texts
    ]
    counts = Counter(window for windows in windows_by_text for window in windows)
    result = []
    for windows in windows_by_text:
        spans: list[tuple[int, int]] = []
        for start in (
            start for start, window in enumerate(windows) if counts[window] > 1
        ):
            spans.append(
                (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start,
                    start + min_bytes,
                )
            )
        result.append(spans)
    return result


def outside(text: str | None, spans: Sequence[tuple[int, int]]) -> list[bytes]:
    """Return the byte segments of ``text`` that are not covered by ``spans``."""
    content = (text or "").encode()
    boundaries = [0, *(offset for span in spans for offset in span), None]
    return [content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def shingle_set(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def least_reachable(num_nodes: int, edges: Sequence[tuple[int, int]]) -> list[int]:
    """Return the smallest node id in the connected component of each node in ``range(num_nodes)``."""
    labels, changed = list(range(num_nodes)), True
    while changed:
        changed = False
        for a, b in edges:
            changed |= labels[a] != labels[b]
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def cluster_by_jaccard(
    texts: Sequence[str | None], percent: int = 80, width: int = 5
) -> list[int]:
    """Cluster texts transitively by Jaccard similarity and return the smallest index in each text's cluster."""
    shingle_sets = [shingle_set(text, width) for text in texts]
    inverted_index = defaultdict(list)
    for doc_id, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    sizes = [len(shingles) for shingles in shingle_sets]
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap >= percent * (sizes[a] + sizes[b] - overlap)
    ]
    return least_reachable(len(texts), edges)

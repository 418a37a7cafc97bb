"""Suffix array and longest common prefix (LCP) array construction for a single text shard."""

import numpy as np

from shelfcast.llm.arrays import sliding_uint64, run_start_mask

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
_POSITION_MASK = np.uint64((1 << _POSITION_BITS) - 1)
MAX_BYTES = (1 << _POSITION_BITS) - 1

_INITIAL_DEPTH = 5
_WORDS_PER_STEP = 1 << 20


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``data`` in byte order using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes with the same first h bytes form a group and share its rank. Sorting a group by the rank of the suffix
    h bytes later doubles h. Singleton groups are fully sorted and are skipped in later rounds.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"A shard may hold at most {MAX_BYTES} bytes.")
    slots = np.arange(size, dtype=np.int32)
    # Break ties on the unpadded length, so a suffix that ends sorts before one that continues with zero bytes.
    prefix_keys = (
        sliding_uint64(data, ">u8")[:size]
        >> np.uint64(64 - 8 * _INITIAL_DEPTH)
        << np.uint64(3)
    )
    suffixes, is_head = _sort_suffixes(
        prefix_keys | np.minimum(size - slots, _INITIAL_DEPTH).astype(np.uint64), slots
    )
    ranks = np.zeros(size + 1, np.int32)
    depth = _INITIAL_DEPTH
    ranks[suffixes] = np.maximum.accumulate(slots * is_head) + 1

    while not is_head.all():
        unsorted = np.flatnonzero(~(is_head & np.append(is_head[1:], True)))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        is_head = is_head[unsorted]
        group_ids = np.cumsum(is_head)
        next_ranks = ranks[depth:].take(suffixes)

        needs_split = np.zeros(group_ids[-1] + 1, bool)
        needs_split[
            group_ids[
                np.flatnonzero((next_ranks[1:] != next_ranks[:-1]) & ~is_head[1:])
            ]
        ] = True
        to_sort = np.flatnonzero(needs_split[group_ids])
        sorted_suffixes, sorted_is_head = _sort_suffixes(
            (group_ids[to_sort] << _POSITION_BITS | next_ranks[to_sort]).view(
                np.uint64
            ),
            suffixes[to_sort],
        )
        suffixes[to_sort], is_head[to_sort] = sorted_suffixes, sorted_is_head
        ranks[sorted_suffixes] = (
            np.maximum.accumulate(slots[to_sort] * sorted_is_head) + 1
        )
        depth *= 2

    suffix_array = np.empty(size, np.int32)
    suffix_array[ranks[:size] - 1] = np.arange(size, dtype=np.int32)
    return suffix_array


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length, in bytes, of each suffix in ``suffix_array`` and its predecessor (Kasai et al., 2001).

    In text order, the LCP decreases by at most one per position. When a suffix and its predecessor both just advance
    by one byte, it decreases by exactly one, so only the remaining (irreducible) pairs are compared.
    """
    size = len(data)
    positions = np.arange(size, dtype=np.int32)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]

    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data.take(predecessors[:-1], mode="clip")
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _match_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return (np.maximum.accumulate(match_ends) - positions)[suffix_array]


def _sort_suffixes(
    keys: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``suffixes`` sorted by key, and a mask marking the head (first element) of each group of equal keys."""
    packed = keys << np.uint64(_POSITION_BITS) | suffixes.astype(np.uint64)
    packed.sort()
    return (packed & _POSITION_MASK).astype(np.int32), run_start_mask(
        packed >> np.uint64(_POSITION_BITS)
    )


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each suffix pair, comparing 8-byte words in exponentially growing steps."""
    words = sliding_uint64(data)
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    step = 1
    while len(active_pairs):
        offsets = np.minimum(
            lengths[active_pairs] + 8 * np.arange(step)[:, None],
            max_lengths[active_pairs],
        )
        diff_bits = (
            words[left[active_pairs] + offsets] ^ words[right[active_pairs] + offsets]
        )
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        matched_bytes = np.where(
            diff_bits, 8 * np.arange(step)[:, None] + equal_bytes, 8 * step
        ).min(axis=0)
        lengths[active_pairs] += matched_bytes
        active_pairs = active_pairs[
            (matched_bytes == 8 * step)
            & (lengths[active_pairs] < max_lengths[active_pairs])
        ]
        step = min(2 * step, _WORDS_PER_STEP // (len(active_pairs) + 1) + 1)
    return np.minimum(lengths, max_lengths)

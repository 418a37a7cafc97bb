"""SimHash fingerprints of sliding word windows (Charikar, 2002), and an index for exact Hamming radius search."""

from collections.abc import Collection, Iterator

import numpy as np

from shelfcast.llm.arrays import lengths_to_offsets, concat_ranges

_NUM_BLOCKS = 4
_BLOCK_VALUES = np.arange(1 << 16, dtype=np.uint16)
_WINDOWS_PER_CHUNK = 1 << 14


def window_fingerprints(
    words: np.ndarray, sizes: Collection[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (window size, index of the first window, fingerprints) chunks covering all windows of the given sizes.

    Each fingerprint bit is a majority vote over the window's word hashes. Prefix sums make the cost the same for every
    window size. Several bit counters are packed into one uint64; carries cancel when two prefix sums are subtracted.
    """
    max_size = max(sizes, default=0)
    counter_dtype = np.min_scalar_type(max_size)
    chunk_size = max(_WINDOWS_PER_CHUNK, max_size)
    for start in range(0, len(words) if sizes else 0, chunk_size):
        bits = np.unpackbits(
            words[start : start + chunk_size + max_size - 1].view(np.uint8)
        ).reshape(-1, 64)
        counters = bits.astype(counter_dtype, copy=False).view(np.uint64)
        prefix_sums = np.zeros((len(counters) + 1, counters.shape[1]), np.uint64)
        np.cumsum(counters, axis=0, out=prefix_sums[1:])
        for size in sizes:
            end_sums = prefix_sums[size : size + chunk_size]
            if len(end_sums):
                bit_counts = (end_sums - prefix_sums[: len(end_sums)]).view(
                    counter_dtype
                )
                yield size, start, np.packbits(bit_counts > size // 2).view(np.uint64)


class HammingIndex:
    """Hamming radius search using multi-index hashing (Norouzi et al., 2012).

    If two fingerprints differ in at most r bits, one of their four 16-bit blocks differs in at most r // 4. Each block
    has a table that indexes a fingerprint under every value within that distance, so there are no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        flip_masks = _BLOCK_VALUES[
            np.bitwise_count(_BLOCK_VALUES) <= radius // _NUM_BLOCKS
        ]
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=len(_BLOCK_VALUES))
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return one row per distinct (query index, fingerprint index) pair within the Hamming radius."""
        pairs = []
        for block, (is_occupied, offsets, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(is_occupied.take(block))
            keys = block[hits].astype(np.intp)
            starts = offsets[keys]
            counts = offsets[keys + 1] - starts
            hits = np.repeat(hits, counts)
            candidates = entries[concat_ranges(starts, counts)]
            is_match = (
                np.bitwise_count(queries[hits] ^ self._fingerprints[candidates])
                <= self._radius
            )
            pairs.append(
                hits[is_match] * len(self._fingerprints) + candidates[is_match]
            )
        return np.column_stack(
            np.divmod(np.unique(np.concatenate(pairs)), max(len(self._fingerprints), 1))
        )


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T

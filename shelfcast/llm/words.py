"""Vectorized hashing of words and word shingles over batches of texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    get_byte_buffers,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    run_start_mask,
    find_true_runs,
)

# Fibonacci hashing constant (2**64 divided by the golden ratio): odd, with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Hashes(NamedTuple):
    """The concatenated word or shingle hashes of a batch of texts, and the number of hashes per text."""

    values: np.ndarray
    counts: np.ndarray


def iter_text_chunks(texts: pa.Array, limit: int) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) chunks of about ``limit`` bytes. Texts are never split; nulls become empty strings."""
    texts = texts.fill_null("")
    for rows in slice_by_size(pc.binary_length(texts).to_numpy() + 1, limit):
        yield rows, texts[rows]


def lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one UTF-8 buffer with a newline after each, and their offsets."""
    return get_byte_buffers(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
        )
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)


def is_digit(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(ord("0")) < 10


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of ASCII letters and all non-ASCII characters except Latin-1 symbols and general punctuation."""
    mask = ((data | 32) - np.uint8(ord("a")) < 26) | (data >= 0x80)
    symbol_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero(data == 0xE2)
    punct_starts = punct_starts[data.take(punct_starts + 1, mode="clip") <= 0x81]
    mask.put(
        np.concatenate(
            [
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        ),
        False,
        mode="clip",
    )
    return mask


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte blocks."""
    blocks = sliding_uint64(data)
    lengths = ends - starts
    hashes = (
        mix64(blocks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )

    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_blocks = (lengths[long_spans] - 1) // 8
        block_offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
        block_lengths = np.minimum(
            np.repeat(lengths[long_spans], extra_blocks) - block_offsets, 8
        )
        block_hashes = mix64(
            blocks[np.repeat(starts[long_spans], extra_blocks) + block_offsets]
            & _PREFIX_BYTE_MASKS[block_lengths]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(block_hashes + block_offsets.astype(np.uint64) * _HASH_MULTIPLIER),
            lengths_to_offsets(extra_blocks)[:-1],
        )
    return mix64(hashes)


def hash_words(data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray) -> Hashes:
    """Hash the words in a buffer returned by ``lines``. A word is a run of bytes for which ``word_mask`` is true."""
    starts, ends = find_true_runs(word_mask)
    return Hashes(
        hash_spans(data, starts, ends), np.diff(np.searchsorted(starts, offsets))
    )


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of every sliding window of ``width`` word hashes."""
    num_windows = max(len(words) - width + 1, 0)
    hashes = words[:num_windows].copy()
    for shift in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += words[shift : shift + num_windows]
    return mix64(hashes)


def hash_shingles(words: Hashes, width: int) -> Hashes:
    """Hash all shingles of ``width`` words. A shorter text yields one padded shingle, or none if it has no words."""
    padded_counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    pad_positions = np.repeat(np.cumsum(words.counts), padded_counts - words.counts)
    counts = np.maximum(padded_counts - width + 1, 0)
    windows = hash_windows(np.insert(words.values, pad_positions, 0), width)
    return Hashes(
        windows[concat_ranges(lengths_to_offsets(padded_counts)[:-1], counts)], counts
    )


def count_distinct(hashes: Hashes) -> tuple[Hashes, np.ndarray]:
    """Return the distinct hashes of each text and their frequencies in that text. Sorts ``hashes`` in place."""
    values = hashes.values
    offsets = lengths_to_offsets(hashes.counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_run_start = run_start_mask(values)
    is_run_start[offsets[:-1][hashes.counts > 0]] = True
    run_starts = np.flatnonzero(is_run_start)
    return Hashes(
        values[run_starts], np.diff(np.searchsorted(run_starts, offsets))
    ), np.diff(run_starts, append=len(values))

"""Benchmark decontamination: detect benchmark items in documents so that a model is not trained on its test set.

Sliding windows sized to the items move over every document, word by word. A window is a candidate if its SimHash is
within a Hamming radius of an item's. The document span aligned with the whole item is then verified by the exact
weighted Jaccard similarity of their word shingles. A copy may have words inserted or deleted, so the span is also
scored with a margin, and is always trimmed to the first and last shingle that it shares with the item.

Window sizes are rounded down to a small set of values, far enough that a copy truncated at either end still contains a
complete indexed window. An otherwise unchanged copy therefore always matches one indexed fingerprint exactly.

An item with fewer words than a shingle is treated as a single shingle and looked up by the exact hash of windows of
its length.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfcast.llm.arrays import (
    search_sorted,
    to_list_array,
    mix64,
    lengths_to_offsets,
    group_indices,
    pack_binary,
    slice_by_size,
    concat_ranges,
    run_start_mask,
    unpack_binary,
)
from shelfcast.llm.corpus import unique_column_name
from shelfcast.llm.simhash import HammingIndex, window_fingerprints
from shelfcast.llm.words import (
    Hashes,
    hash_shingles,
    hash_windows,
    hash_words,
    is_digit,
    is_letter,
    lines,
    iter_text_chunks,
)
from shelfcast.sources.scratch import Workspace

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "similarity": pa.float64(), "first_word": pa.int64()}
    )
)
_TEXT_CHUNK_BYTES = 1 << 19
_VERIFY_CHUNK_WORDS = 1 << 18
_STRIDES_PER_ITEM = 64

# Scripts written without spaces between words, and ideographic and full-width punctuation.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
_FULLWIDTH_PUNCTUATION_PATTERN = "[　-〄〈-〠・！-／：-＠［-｀｛-･]"


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection settings.

    ``radius`` is a Hamming distance on 64-bit fingerprints. ``block_words`` limits how much of the benchmark is
    broadcast at once.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 7
    block_words: int = 1 << 20

    @staticmethod
    def stride(item_words: int) -> int:
        """Return the step between an item's indexed windows. Adjacent long windows are nearly identical."""
        return math.ceil(item_words / _STRIDES_PER_ITEM)

    def window(self, item_words: int) -> int:
        """Return the largest allowed window size at which every sufficiently similar span contains an indexed window.

        Sizes are odd to avoid ties in SimHash's per-bit majority vote.
        """
        min_span_words = (
            math.ceil(self.threshold * (item_words - self.shingle_words + 1))
            + self.shingle_words
            - 1
        )
        size = 1
        while (
            next_size := max(size + 2, size * 5 // 4 | 1)
        ) <= min_span_words - self.stride(item_words) + 1:
            size = next_size
        return size


def mark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    output_col: str = "leaks",
) -> DataFrame:
    """Add or replace ``output_col`` in ``documents``, listing the ``benchmark`` items found in `text`.

    Each match has the `item_id`, its best `similarity`, and the `first_word` of the first span with that similarity.
    Words are case-insensitive runs of letters and digits, or single characters in scripts without spaces. Shingles are
    down-weighted by the number of items containing them, so boilerplate shared by a task's items does not count as a
    leak. An item shorter than a shingle matches wherever its words appear consecutively, however common they are.

    Null and empty texts have no matches, items without words never match, and duplicate items count once.
    Each document is evaluated on its text alone. Documents are not shuffled; they are read once per benchmark block.
    """
    if not 0 < settings.threshold <= 1:
        raise ValueError("threshold must lie above 0 and be at most 1.")
    item_texts = benchmark.select(
        col("item_id").cast("long"), make_valid_utf8("text").alias("text")
    ).distinct()
    schema = "item_id long, words binary, shingles array<long>"
    hashed_items = item_texts.mapInArrow(
        partial(_hash_items, settings=settings), schema
    )
    temp_col = unique_column_name(documents, f"{output_col}_found")
    marked_df = documents.withColumn(
        temp_col, array().cast(from_arrow_type(_LEAKS_TYPE))
    )

    with Workspace(documents.sparkSession) as workspace:
        items, total_words = workspace.measure(hashed_items, F.sum(length("words") / 8))
        num_blocks = math.ceil((total_words or 0) / settings.block_words)
        for block in range(num_blocks):
            if block:
                marked_df = (
                    workspace.keep(marked_df)
                    if block == num_blocks - 1
                    else workspace.save(marked_df)
                )
            in_block = pmod(xxhash64("item_id", "words"), lit(num_blocks)) == block
            marked_df = marked_df.withColumn(
                temp_col, concat(temp_col, _find_block_leaks(items, in_block, settings))
            )
    return marked_df.withColumn(output_col, sort_array(temp_col)).drop(temp_col)


def drop_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the rows of ``documents`` in which ``mark_leaks`` finds no leaks."""
    leaks_col = unique_column_name(documents, "leaks")
    return (
        mark_leaks(documents, benchmark, settings, leaks_col)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _hash_text_words(texts: pa.Array) -> Hashes:
    spaced = pc.replace_substring_regex(
        texts, f"({_UNSPACED_SCRIPT_PATTERN})|{_FULLWIDTH_PUNCTUATION_PATTERN}", r" \1 "
    )
    data, offsets = lines(pc.utf8_lower(spaced))
    return hash_words(data, offsets, is_letter(data) | is_digit(data))


def _hash_items(
    batches: Iterator[pa.RecordBatch], settings: LeakSettings
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"], _TEXT_CHUNK_BYTES):
            words = _hash_text_words(texts)
            shingles = hash_shingles(words, settings.shingle_words)
            columns = {
                "item_id": batch["item_id"][row_slice],
                "words": pack_binary(words.values, lengths_to_offsets(words.counts)),
                "shingles": to_list_array(
                    shingles.values.view(np.int64), shingles.counts
                ),
            }
            yield pa.record_batch(columns).filter(words.counts > 0)


def _find_block_leaks(
    items: DataFrame, in_block: Column, settings: LeakSettings
) -> Column:
    """Broadcast one block of items and return a column of its matches in `text`.

    Shingle frequencies are counted over all items, so splitting into blocks does not affect the weights.
    """
    item_shingles = items.select(
        in_block.alias("needed"), explode(array_distinct("shingles")).alias("shingle")
    )
    shingle_counts = item_shingles.groupBy("shingle").agg(
        count("*").alias("items"), F.max("needed").alias("needed")
    )
    shared_shingles = (
        shingle_counts.where(col("needed") & (col("items") > 1))
        .toArrow()
        .sort_by("shingle")
    )
    broadcast = items.sparkSession.sparkContext.broadcast(
        (items.where(in_block).drop("shingles").toArrow(), shared_shingles)
    )

    def find_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_items, shared_counts = broadcast.value
        is_short = (
            unpack_binary(block_items["words"], np.uint64)[1] < settings.shingle_words
        )
        fuzzy = _FuzzyMatcher(block_items.filter(~is_short), shared_counts, settings)
        exact = _ExactMatcher(block_items.filter(is_short))
        for texts in batches:
            leaks = []
            for _, chunk in iter_text_chunks(texts, _TEXT_CHUNK_BYTES):
                words = _hash_text_words(chunk)
                leaks += [
                    fuzzy_hits + exact_hits
                    for fuzzy_hits, exact_hits in zip(
                        fuzzy.search(words), exact.search(words)
                    )
                ]
            yield pa.array(leaks, _LEAKS_TYPE)

    return arrow_udf(find_leaks, from_arrow_type(_LEAKS_TYPE))(make_valid_utf8("text"))


class _ExactMatcher:
    """Exact matcher for a block's items that are shorter than a shingle, indexed by length and word-sequence hash."""

    def __init__(self, items: pa.Table):
        words, lengths = unpack_binary(items["words"], np.uint64)
        ids = items["item_id"].to_pylist()
        starts = lengths_to_offsets(lengths)
        self._keys, self._ids = {}, defaultdict(list)
        for size in np.unique(lengths).tolist():
            item_indices = np.flatnonzero(lengths == size)
            self._keys[size], key_indices = np.unique(
                hash_windows(words, size)[starts[item_indices]], return_inverse=True
            )
            for item_index, key_index in zip(
                item_indices.tolist(), key_indices.tolist()
            ):
                self._ids[size, key_index].append(ids[item_index])

    def search(self, words: Hashes) -> list[list[tuple]]:
        """Return the ``(item_id, similarity, first_word)`` matches for each text."""
        offsets = lengths_to_offsets(words.counts)
        leaks = [[] for _ in words.counts]
        for size, keys in self._keys.items():
            is_match, key_indices = search_sorted(
                keys, hash_windows(words.values, size)
            )
            starts = np.flatnonzero(is_match)
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            hits = np.stack(
                [starts - offsets[text_indices], key_indices[starts], text_indices]
            )[:, starts + size <= offsets[text_indices + 1]]
            hits = hits[:, np.lexsort(hits)]
            for first_word, key_index, text_index in hits[
                :, run_start_mask(*hits[1:])
            ].T.tolist():
                leaks[text_index] += [
                    (item_id, 1.0, first_word) for item_id in self._ids[size, key_index]
                ]
        return leaks


class _FuzzyMatcher:
    """Near-duplicate matcher for one block of items, indexed by the SimHash fingerprints of their windows.

    An item's shingle has weight 1 / (1 + ln n) if it occurs in n items. A shingle absent from the item has weight 1.
    """

    def __init__(
        self, items: pa.Table, shared_shingles: pa.Table, settings: LeakSettings
    ):
        words = Hashes(*unpack_binary(items["words"], np.uint64))
        self._settings = settings
        self._ids = items["item_id"].to_pylist()
        self._lengths = words.counts

        shingles, counts = hash_shingles(words, settings.shingle_words)
        self._keys, unique_indices = np.unique(
            _hash_shingle_item_pairs(shingles, group_indices(counts)), return_index=True
        )
        is_shared, shared_indices = search_sorted(
            shared_shingles["shingle"].to_numpy(),
            shingles[unique_indices].view(np.int64),
        )
        self._weights = np.ones(len(unique_indices))
        self._weights[is_shared] = 1 / (
            1 + np.log(shared_shingles["items"].to_numpy()[shared_indices[is_shared]])
        )
        self._totals = np.bincount(
            group_indices(counts)[unique_indices], self._weights, len(items)
        )
        self._margins = np.ceil(self._totals * (1 / settings.threshold - 1)).astype(
            np.int64
        )

        fingerprints = defaultdict(list)
        origins = defaultdict(list)
        for item_index, word_hashes in enumerate(
            np.split(words.values, np.cumsum(words.counts))[:-1]
        ):
            for size, chunk_start, chunk_fingerprints in window_fingerprints(
                word_hashes, [settings.window(len(word_hashes))]
            ):
                sampled = np.flatnonzero(
                    (chunk_start + np.arange(len(chunk_fingerprints)))
                    % settings.stride(len(word_hashes))
                    == 0
                )
                fingerprints[size].append(chunk_fingerprints[sampled])
                origins[size].append(
                    np.column_stack(
                        [np.full(len(sampled), item_index), chunk_start + sampled]
                    )
                )
        self._origins = {size: np.concatenate(parts) for size, parts in origins.items()}
        self._indexes = {
            size: HammingIndex(np.concatenate(fingerprints[size]), settings.radius)
            for size in origins
        }

    def search(self, words: Hashes) -> list[list[tuple]]:
        """Return the ``(item_id, similarity, first_word)`` matches for each text."""
        offsets = lengths_to_offsets(words.counts)
        best_by_text = [{} for _ in words.counts]
        shingles = hash_windows(words.values, self._settings.shingle_words)
        for text_indices, item_indices, starts in self._candidates(
            words.values, offsets
        ):
            for margins in (0, self._margins[item_indices]):
                span_starts = np.maximum(starts - margins, offsets[text_indices])
                span_ends = np.minimum(
                    starts + self._lengths[item_indices] + margins,
                    offsets[text_indices + 1],
                )
                counts = np.maximum(
                    span_ends - span_starts - self._settings.shingle_words + 1, 0
                )
                similarities, leading_counts = self._similarities(
                    item_indices,
                    Hashes(shingles[concat_ranges(span_starts, counts)], counts),
                )
                first_words = span_starts + leading_counts - offsets[text_indices]
                for hit in np.flatnonzero(similarities >= self._settings.threshold):
                    sort_key, best = (
                        -similarities[hit],
                        first_words[hit],
                    ), best_by_text[text_indices[hit]]
                    best[item_indices[hit]] = min(
                        sort_key, best.get(item_indices[hit], sort_key)
                    )
        return [
            [
                (self._ids[item_index], -neg_similarity, first_word)
                for item_index, (neg_similarity, first_word) in best.items()
            ]
            for best in best_by_text
        ]

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield chunks of candidates as text indices, item indices and the word offsets where the items would start."""
        for size, chunk_start, fingerprints in window_fingerprints(
            words, self._indexes
        ):
            windows, entries = self._indexes[size].search(fingerprints).T
            starts, (item_indices, window_offsets) = (
                windows + chunk_start,
                self._origins[size][entries].T,
            )
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            candidates = np.stack(
                [text_indices, item_indices, starts - window_offsets]
            )[:, starts + size <= offsets[text_indices + 1]]
            candidates = candidates[:, np.lexsort(candidates)]
            candidates = candidates[:, run_start_mask(*candidates)]
            span_lengths = (
                self._lengths[candidates[1]] + 2 * self._margins[candidates[1]]
            )
            yield from (
                candidates[:, chunk]
                for chunk in slice_by_size(span_lengths, _VERIFY_CHUNK_WORDS)
            )

    def _similarities(
        self, item_indices: np.ndarray, spans: Hashes
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weighted Jaccard similarity of each item and its span, trimmed to their first and last common
        shingle, and the number of leading shingles trimmed.
        """
        span_indices = group_indices(spans.counts)
        is_common, key_indices = search_sorted(
            self._keys,
            _hash_shingle_item_pairs(spans.values, item_indices[span_indices]),
        )
        prefix_sums = lengths_to_offsets(is_common)
        boundary_sums = prefix_sums[lengths_to_offsets(spans.counts)]
        is_leading = prefix_sums[1:] == boundary_sums[span_indices]
        is_trailing = prefix_sums[:-1] == boundary_sums[span_indices + 1]

        interior = np.flatnonzero(~is_leading & ~is_trailing)
        distinct = interior[
            np.unique(
                _hash_shingle_item_pairs(
                    spans.values[interior], span_indices[interior]
                ),
                return_index=True,
            )[1]
        ]
        common = distinct[is_common[distinct]]
        unmatched = distinct[~is_common[distinct]]
        intersections = np.bincount(
            span_indices[common], self._weights[key_indices[common]], len(item_indices)
        )
        unions = self._totals[item_indices] + np.bincount(
            span_indices[unmatched], minlength=len(item_indices)
        )
        return (intersections / unions).round(12), np.bincount(
            span_indices[is_leading], minlength=len(item_indices)
        )


def _hash_shingle_item_pairs(shingles: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Combine each shingle hash with the index of its item or span into a single hash."""
    return shingles + mix64(indices.astype(np.uint64))

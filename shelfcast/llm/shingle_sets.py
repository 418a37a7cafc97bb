"""Shingle sets sorted in a global order, rarest shingle first, and partitioned into fragments of that order.

Each set is identified by a 64-bit content hash, which deduplicates identical sets. Shingles unique to one set are only
counted, and a set with too many of them is pruned because it cannot reach the similarity threshold. This leaves a small
fraction of the corpus. Shingles are shuffled in packed binary arrays rather than as individual rows.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnotnull, lit, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.arrays import (
    sort_by_bucket,
    sliding_uint64,
    search_sorted,
    to_list_array,
    mix64,
    lengths_to_offsets,
    pack_binary,
    run_start_mask,
    runs,
    unpack_binary,
)
from shelfcast.llm.words import (
    Hashes,
    count_distinct,
    hash_shingles,
    hash_words,
    is_space,
    lines,
    iter_text_chunks,
)
from shelfcast.sources.scratch import Workspace

_SHINGLE_STATS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["doc_id", "id", "mark", "set_id", "size", "shingle", "sets"], pa.int64()
    )
)

_TEXT_CHUNK_BYTES = 4 << 20
_SHINGLES_PER_BUCKET = 3 << 20

# Within its bucket, a shingle is identified by a five-byte code: either its truncated hash, or a flag bit plus its
# index in the list of hot shingles.
_CODE_BYTES = 5
_CODE_BITS = 8 * _CODE_BYTES - 1
_HOT_FLAG = 1 << _CODE_BITS

# A shingle is hot if it occurs in at least this many sets in one text chunk. The most frequent ones are broadcast.
_HOT_MIN_COUNT_PER_CHUNK = 16
_MAX_HOT_SHINGLES = 1 << 17

# A rank stores log2 of a shingle's frequency in the high bits and its hash in the low _HASH_BITS bits. Each frequency
# class is split into two fragments.
_HASH_BITS = 57
_FRAGMENT_BITS = 56


class ShingleSets(NamedTuple):
    """The ordered shingle sets of a corpus.

    ``members`` maps each document's `doc_id` and key to its `set_id` and `size`.

    ``segments`` has one row per candidate set and `fragment` in which it has shared shingles. `ranks` holds their
    sorted ranks, and `before` is the number of shingles in the set that precede them.
    """

    members: DataFrame
    segments: DataFrame


def build_ordered_sets(
    texts: DataFrame, words: int, threshold: Fraction, workspace: Workspace
) -> ShingleSets:
    """Build the shingle sets of ``texts`` (`doc_id`, `id`, `mark`, `text`), which is read twice and never shuffled."""
    raw_stats = texts.mapInArrow(
        partial(_collect_shingle_stats, words=words),
        from_arrow_schema(_SHINGLE_STATS_SCHEMA),
    )
    stats, num_shingles = workspace.measure(raw_stats, F.sum("size"))
    members = stats.where(isnotnull("size")).drop("shingle", "sets")

    shingle_counts = (
        stats.where(isnotnull("shingle"))
        .groupBy("shingle")
        .agg(F.sum("sets").alias("sets"))
    )
    top_shingles = (
        shingle_counts.orderBy(desc("sets"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    hot = texts.sparkSession.sparkContext.broadcast(
        (top_shingles["shingle"].to_numpy(), top_shingles["sets"].to_numpy())
    )

    buckets = (num_shingles or 0) // _SHINGLES_PER_BUCKET + 1
    postings_schema = "bucket long, values binary, set_ids binary, counts binary"
    postings = texts.select("text").mapInArrow(
        partial(_emit_postings, words=words, buckets=buckets, hot=hot), postings_schema
    )
    ranked = postings.groupBy("bucket").applyInArrow(
        lambda table: _rank_shingles(table, buckets, hot), postings_schema
    )
    sizes = members.select(
        pmod("set_id", lit(buckets)).alias("bucket"), "set_id", "size"
    ).distinct()
    cogrouped = ranked.groupBy("bucket").cogroup(sizes.groupBy("bucket"))
    segments_schema = (
        "set_id long, size long, fragment long, before long, ranks array<long>"
    )
    segments = cogrouped.applyInArrow(
        lambda table, set_sizes: _build_segments(table, set_sizes, threshold),
        segments_schema,
    )
    return ShingleSets(members, workspace.save(segments))


def _compute_shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, Hashes]:
    """Return the set id and the distinct shingles of each text."""
    data, offsets = lines(pc.ascii_lower(texts))
    values, counts = hash_shingles(hash_words(data, offsets, ~is_space(data)), words)
    shingles, _ = count_distinct(Hashes(values.view(np.int64), counts))
    prefix_sums = lengths_to_offsets(
        mix64(shingles.values.view(np.uint64)).view(np.int64)
    )
    return np.diff(prefix_sums[lengths_to_offsets(shingles.counts)]), shingles


def _deduplicate_sets(
    set_ids: np.ndarray, shingles: Hashes
) -> tuple[np.ndarray, np.ndarray]:
    """Drop duplicate sets and return the remaining shingles with their set ids."""
    is_first = np.zeros(len(set_ids), bool)
    is_first[np.unique(set_ids, return_index=True)[1]] = True
    return shingles.values[np.repeat(is_first, shingles.counts)], np.repeat(
        set_ids, shingles.counts * is_first
    )


def _collect_shingle_stats(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document, plus one row per hot shingle in each text chunk."""
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"], _TEXT_CHUNK_BYTES):
            set_ids, shingles = _compute_shingle_sets(texts, words)
            sorted_shingles = np.sort(_deduplicate_sets(set_ids, shingles)[0])
            starts, counts = runs(sorted_shingles)
            is_hot = counts >= _HOT_MIN_COUNT_PER_CHUNK
            keys = {name: batch[name][row_slice] for name in ("doc_id", "id", "mark")}
            members = pa.table({**keys, "set_id": set_ids, "size": shingles.counts})
            hot = pa.table(
                {"shingle": sorted_shingles[starts[is_hot]], "sets": counts[is_hot]}
            )
            yield from pa.concat_tables(
                [members, hot], promote_options="default"
            ).combine_chunks().to_batches()


def _emit_postings(
    batches: Iterator[pa.RecordBatch], words: int, buckets: int, hot: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Bucket shingles by hash for counting. Hot shingles are already counted, so bucket them by set to avoid skew."""
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"], _TEXT_CHUNK_BYTES):
            values, set_ids = _deduplicate_sets(*_compute_shingle_sets(texts, words))
            is_hot, hot_indices = search_sorted(hot.value[0], values)
            codes = np.where(
                is_hot,
                _HOT_FLAG | hot_indices,
                values >> (64 - _CODE_BITS) & (_HOT_FLAG - 1),
            )
            yield _pack_postings(
                np.where(is_hot, set_ids, values) % buckets, codes, set_ids, _CODE_BYTES
            )


def _rank_shingles(postings: pa.Table, buckets: int, hot: Broadcast) -> pa.Table:
    """Rank the shared shingles in one bucket by frequency and re-bucket them by set id."""
    codes, set_ids = _unpack_postings(postings, _CODE_BYTES)
    order = np.argsort(codes)
    sorted_codes = codes[order]
    is_run_start = run_start_mask(sorted_codes)
    candidates = np.sort(
        order[
            ~(is_run_start & np.append(is_run_start[1:], True))
            | (sorted_codes >= _HOT_FLAG)
        ]
    )
    codes = codes[candidates]
    set_ids = set_ids[candidates]

    order = np.lexsort((set_ids, codes))
    order = order[run_start_mask(codes[order], set_ids[order])]
    _, lengths = runs(codes[order])
    frequencies = np.zeros(len(codes), np.int64)
    is_hot = codes >= _HOT_FLAG
    frequencies[order] = np.repeat(lengths, lengths)
    hot_positions = order[is_hot[order]]
    frequencies[hot_positions] = hot.value[1][codes[hot_positions] - _HOT_FLAG]

    is_shared = frequencies > 1
    bucket = postings["bucket"][0].as_py()
    hashes = mix64(codes.view(np.uint64)) + np.where(
        is_hot, 0, mix64(np.array([bucket], np.uint64))
    )
    log_frequencies = np.log2(frequencies[is_shared]).astype(np.int64)
    ranks = log_frequencies << _HASH_BITS | hashes[is_shared].view(np.int64) % (
        1 << _HASH_BITS
    )
    return pa.Table.from_batches(
        [_pack_postings(set_ids[is_shared] % buckets, ranks, set_ids[is_shared])]
    )


def _build_segments(
    postings: pa.Table, set_sizes: pa.Table, threshold: Fraction
) -> pa.Table:
    ranks, set_ids = _unpack_postings(postings)
    set_sizes = set_sizes.sort_by("set_id")
    sorted_set_ids = set_sizes["set_id"].to_numpy()
    sizes = set_sizes["size"].to_numpy()
    set_indices = np.searchsorted(sorted_set_ids, set_ids)
    shared_counts = np.bincount(set_indices, minlength=len(sizes))
    shared_counts[
        shared_counts * threshold.denominator < sizes * threshold.numerator
    ] = 0

    order = np.flatnonzero(shared_counts[set_indices])
    order = order[np.lexsort((ranks[order], set_indices[order]))]
    ranks = ranks[order]
    set_indices = set_indices[order]
    starts, lengths = runs(set_indices, ranks >> _FRAGMENT_BITS)
    set_indices = set_indices[starts]
    return pa.table(
        {
            "set_id": sorted_set_ids[set_indices],
            "size": sizes[set_indices],
            "fragment": ranks[starts] >> _FRAGMENT_BITS,
            "before": sizes[set_indices]
            - (np.cumsum(shared_counts)[set_indices] - starts),
            "ranks": to_list_array(ranks, lengths),
        }
    )


def _pack_postings(
    buckets: np.ndarray, values: np.ndarray, set_ids: np.ndarray, value_bytes: int = 8
) -> pa.RecordBatch:
    """Pack postings into one row per bucket, with ``value_bytes`` bytes per value and run-length encoded set ids."""
    order, bucket_ids, bounds = sort_by_bucket(buckets)
    set_ids = set_ids[order]
    low_bytes = (
        values[order].astype("<i8").view(np.uint8).reshape(-1, 8)[:, :value_bytes]
    )
    starts, lengths = runs(set_ids, np.repeat(bucket_ids, np.diff(bounds)))
    set_bounds = np.searchsorted(starts, bounds)
    encoded_set_ids = {
        "set_ids": pack_binary(set_ids[starts], set_bounds),
        "counts": pack_binary(lengths.astype(np.int32), set_bounds),
    }
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "values": pack_binary(low_bytes.ravel(), bounds * value_bytes),
            **encoded_set_ids,
        }
    )


def _unpack_postings(
    postings: pa.Table, value_bytes: int = 8
) -> tuple[np.ndarray, np.ndarray]:
    set_ids = unpack_binary(postings["set_ids"], np.int64)[0]
    counts = unpack_binary(postings["counts"], np.int32)[0]
    values = sliding_uint64(unpack_binary(postings["values"], np.uint8)[0])[
        :-1:value_bytes
    ] & np.uint64((1 << 8 * value_bytes) - 1)
    return values.view(np.int64), np.repeat(set_ids, counts)

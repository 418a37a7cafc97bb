"""Exact substring deduplication: find long repeated byte ranges in a corpus using sharded suffix arrays.

A *window* is the ``min_bytes``-long substring at a given byte offset. Its *signature* is its minimizer: the minimum
hash over its half-length substrings. Equal windows have equal signatures, and a *run* of consecutive windows shares one.

1. Count runs by signature. A window with a unique signature cannot repeat, which filters out most of the text.
2. Group the remaining windows into *segments* and shard them by content, so that duplicates tend to be co-located.
3. Build a suffix array and a longest common prefix (LCP) array per shard to group its windows into equivalence classes.
4. If a signature also occurs outside the shard, emit one 128-bit fingerprint per class to a merge bucket. Each bucket
   sorts the fingerprints from all shards and uses binary search to look up every window that was unique in its shard.

Shards are never compared pairwise, so the work is linear in corpus size. Copies of a very frequent passage are salted
across many shards, each of which emits it only once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_validate_utf8,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from shelfcast.llm.arrays import (
    get_byte_buffers,
    sort_by_bucket,
    mix64,
    group_indices,
    pack_binary,
    slice_by_size,
    concat_ranges,
    run_start_mask,
    runs,
    unpack_binary,
)
from shelfcast.llm.corpus import document_key, unique_column_name, utf8_bytes
from shelfcast.llm.suffix_arrays import MAX_BYTES, build_lcp_array, build_suffix_array
from shelfcast.operators.skew import skew_aware_join
from shelfcast.sources.scratch import Workspace

_KEY_COLUMNS = ["id", "mark"]
_RUN_DTYPE = np.dtype([("count", "i4"), ("signature", "u8"), ("total", "i8")])
_LOCATION_DTYPE = np.dtype([("id", "i8"), ("mark", "i8"), ("start", "i4")])
_FINGERPRINT_DTYPE = np.dtype("S16")

_SPANS_SCHEMA = pa.schema(
    {"id": pa.int64(), "mark": pa.int64(), "start": pa.int32(), "end": pa.int32()}
)
_MERGE_MESSAGES_SCHEMA = pa.schema(
    {
        "merge": pa.int64(),
        "known": pa.binary(),
        "lone": pa.binary(),
        "places": pa.binary(),
    }
)
_SHARD_RESULTS_SCHEMA = pa.unify_schemas([_SPANS_SCHEMA, _MERGE_MESSAGES_SCHEMA])

# Long documents are processed in chunks of this many windows, which also caps the segment length.
_CHUNK_SIZE = 1 << 16
_RUNS_PER_SEGMENT = 32
_COPIES_PER_ROUTING_KEY = 64
_RUNS_PER_MERGE = 1024
_WINDOWS_PER_MERGE = 1 << 20

# Each segment ends with a document-specific separator, so a shard full of duplicates is not one periodic string.
_SEPARATOR_BYTES = 4
_HASH_BASE = 0x9E3779B97F4A7C15


def mark_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    output_column: str = "repeats",
    shard_bytes: int = 1 << 18,
) -> DataFrame:
    """Add or replace ``output_column`` with the sorted repeated byte ranges of `text`.

    A byte is repeated if it is part of a substring of ``min_bytes`` UTF-8 bytes that also occurs at another position,
    in the same or another document. Occurrences may overlap but never cross document boundaries, and all are marked,
    including the first. Each range has a `start` and an exclusive `end`, and adjacent ranges are merged.

    Null, empty and short texts have no ranges. Duplicate rows count as repeats of each other, while rows that only
    share a `doc_id`, or have a null one, are treated as separate documents. ``shard_bytes`` limits the size of each
    suffix array and does not affect the result.
    """
    if not 1 <= min_bytes <= MAX_BYTES // 2 or shard_bytes > MAX_BYTES:
        raise ValueError(
            f"min_bytes must lie between 1 and {MAX_BYTES // 2}, and shard_bytes be at most {MAX_BYTES}."
        )
    key_columns = [value.alias(name) for name, value in document_key().items()]
    texts = documents.select(*key_columns, utf8_bytes("text").alias("content")).where(
        F.length("content") >= min_bytes
    )

    with Workspace(documents.sparkSession) as workspace:
        candidates, num_windows = workspace.measure(
            _find_candidate_runs(texts, min_bytes, workspace), F.sum("windows")
        )
        segments = texts.join(candidates, _KEY_COLUMNS).mapInArrow(
            partial(_build_segments, min_bytes=min_bytes),
            "route long, place binary, runs binary, content binary",
        )
        merges = (num_windows or 0) // _WINDOWS_PER_MERGE + 1
        search = partial(
            _search_shards, min_bytes=min_bytes, shard_bytes=shard_bytes, merges=merges
        )
        shards = segments.repartition("route").sortWithinPartitions("route")
        shard_results = workspace.save(
            shards.mapInArrow(search, from_arrow_schema(_SHARD_RESULTS_SCHEMA))
        )

        local_spans = shard_results.where(isnull("merge")).select(_SPANS_SCHEMA.names)
        messages = (
            shard_results.where(isnotnull("merge"))
            .select(_MERGE_MESSAGES_SCHEMA.names)
            .groupBy("merge")
        )
        cross_shard_spans = messages.applyInArrow(
            lambda table: _merge_shards(table, min_bytes),
            from_arrow_schema(_SPANS_SCHEMA),
        )
        spans = workspace.keep(
            _merge_overlapping_spans(local_spans.unionByName(cross_shard_spans))
        )

    temp_columns = [
        unique_column_name(documents, f"{output_column}_{name}")
        for name in spans.columns
    ]
    keyed = documents.withColumns(dict(zip(temp_columns, document_key().values())))
    marked = keyed.join(spans.toDF(*temp_columns), temp_columns[:2], "left")
    return marked.withColumn(output_column, coalesce(temp_columns[2], array())).drop(
        *temp_columns
    )


def non_repeated_bytes(
    text_column: str = "text", repeats_column: str = "repeats"
) -> Column:
    """Return the bytes of a text that fall outside its repeated ranges."""
    return array_join(_non_repeated_slices(text_column, repeats_column), "").cast(
        "binary"
    )


def remove_repeats(documents: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove the ranges found by ``mark_repeats`` from `text`, and update `n_chars` if present.

    A multi-byte character split by a range boundary is removed too. Documents with no text left are dropped.
    Documents without repeats, including null and empty ones, are unchanged.
    """
    repeats_column = unique_column_name(documents, "repeats")
    has_repeats = size(repeats_column) > 0

    def trim_partial_characters(piece: Column) -> Column:
        return coalesce(
            try_validate_utf8(piece), btrim(make_valid_utf8(piece), lit("�"))
        )

    remaining_text = array_join(
        transform(
            _non_repeated_slices("text", repeats_column), trim_partial_characters
        ),
        "",
    )
    deduplicated = mark_repeats(documents, min_bytes, repeats_column).withColumn(
        "text", when(has_repeats, remaining_text).otherwise(col("text"))
    )
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        deduplicated = deduplicated.withColumn(
            "n_chars", when(has_repeats, length).otherwise(col("n_chars"))
        )
    return deduplicated.where(~has_repeats | (col("text") != "")).drop(repeats_column)


def _non_repeated_slices(text_column: str, repeats_column: str) -> Column:
    def slice_between_repeats(content: Column) -> Column:
        starts = array_prepend(col(repeats_column)["end"], 0)
        ends = array_append(col(repeats_column)["start"], F.length(content))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(content, start + 1, end - start).cast(
                "string"
            ),
        )

    # Bind the text to a lambda argument so it is converted to bytes once rather than once per slice.
    return transform(array(utf8_bytes(text_column)), slice_between_repeats)[0]


def _find_candidate_runs(
    texts: DataFrame, min_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return each document's `runs` with a repeated signature, each with the `total` run count for that signature."""
    schema = "id long, mark long, first int, count int, signature long, recurs boolean"
    all_runs = workspace.save(
        texts.mapInArrow(partial(_compute_signature_runs, min_bytes=min_bytes), schema)
    )
    totals = all_runs.groupBy("signature").agg(
        count("*").alias("total"), F.max("recurs").alias("recurs")
    )
    repeated = totals.where((col("total") > 1) | col("recurs")).drop("recurs")
    candidates = skew_aware_join(
        all_runs.drop("recurs"), repeated, ["signature"]
    ).groupBy(_KEY_COLUMNS)
    sorted_runs = sort_array(collect_set(struct("first", *_RUN_DTYPE.names)))
    return candidates.agg(sorted_runs.alias("runs"), F.sum("count").alias("windows"))


def _compute_signature_runs(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per run of consecutive windows that share a signature.

    `recurs` is true if the signature's substring occurs more than once within the run, as it does in periodic text.
    """
    max_scan_bytes = 2 * _CHUNK_SIZE + min_bytes
    powers, inverse_powers = (
        np.full(max_scan_bytes, pow(_HASH_BASE, sign, 1 << 64), np.uint64).cumprod()
        for sign in (1, -1)
    )
    ngram_bytes = (min_bytes + 1) // 2

    def scan_chunks(
        data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
        hashes = (
            (prefix_sums[ngram_bytes:] - prefix_sums[:-ngram_bytes])
            * inverse_powers[: len(data) - ngram_bytes + 1]
            * powers[0]
        )
        signatures = _sliding_minimum(
            hashes.view(np.int64), min_bytes - ngram_bytes + 1
        )

        is_boundary = np.append(run_start_mask(signatures), True)
        is_boundary[starts] = is_boundary[starts + counts] = True
        boundaries = np.flatnonzero(is_boundary)
        minimizer_repeats = (
            hashes.view(np.int64)[: len(signatures)] == signatures
        ) & ~is_boundary[1:]
        recurs = np.logical_or.reduceat(minimizer_repeats, boundaries[:-1])
        is_valid_run = (
            boundaries[:-1]
            < (starts + counts)[np.searchsorted(starts, boundaries[:-1], "right") - 1]
        )
        run_starts = boundaries[:-1][is_valid_run]
        return (
            run_starts,
            np.diff(boundaries)[is_valid_run],
            signatures[run_starts],
            recurs[is_valid_run],
        )

    for batch in filter(len, batches):
        data, offsets = get_byte_buffers(batch["content"])
        window_counts = np.diff(offsets) - min_bytes + 1
        chunk_counts = -(-window_counts // _CHUNK_SIZE)
        chunk_offsets = _CHUNK_SIZE * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        starts = np.repeat(offsets[:-1], chunk_counts) + chunk_offsets
        counts = np.minimum(
            np.repeat(window_counts, chunk_counts) - chunk_offsets, _CHUNK_SIZE
        )

        results = []
        for chunk_slice in slice_by_size(counts + min_bytes - 1, max_scan_bytes):
            begin = starts[chunk_slice][0]
            end = starts[chunk_slice][-1] + counts[chunk_slice][-1] + min_bytes - 1
            run_starts, *run_fields = scan_chunks(
                data[begin:end], starts[chunk_slice] - begin, counts[chunk_slice]
            )
            results.append((run_starts + begin, *run_fields))
        run_starts, lengths, signatures, recurs = map(np.concatenate, zip(*results))
        row_indices = np.searchsorted(offsets, run_starts, "right") - 1
        columns = {
            "first": (run_starts - offsets[row_indices]).astype(np.int32),
            "count": lengths.astype(np.int32),
        }
        key_columns = {name: batch[name].take(row_indices) for name in _KEY_COLUMNS}
        yield pa.record_batch(
            {**key_columns, **columns, "signature": signatures, "recurs": recurs}
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _build_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs into segments.

    Boundaries and routing keys are derived from the signatures (content-defined chunking), so duplicates are split
    and routed the same way. Routing keys of frequent signatures are salted to avoid skew.
    """
    for batch in filter(len, batches):
        data, offsets = get_byte_buffers(batch["content"])
        row_indices, flat_runs = (
            group_indices(batch["runs"].value_lengths().to_numpy()),
            batch["runs"].flatten(),
        )
        run_starts = flat_runs.field("first").to_numpy()
        run_records = np.empty(len(flat_runs), _RUN_DTYPE)
        for name in _RUN_DTYPE.names:
            run_records[name] = flat_runs.field(name).to_numpy()

        run_hashes = mix64(run_records["signature"])
        is_segment_start = (
            run_start_mask(row_indices)
            | (run_starts % _CHUNK_SIZE == 0)
            | (run_hashes % _RUNS_PER_SEGMENT == 0)
        )
        is_segment_start[1:] |= (
            run_starts[1:] != (run_starts + run_records["count"])[:-1]
        )
        first_runs = np.flatnonzero(is_segment_start)
        locations = np.rec.fromarrays(
            [
                *(
                    batch[name].to_numpy()[row_indices[first_runs]]
                    for name in _KEY_COLUMNS
                ),
                run_starts[first_runs],
            ],
            _LOCATION_DTYPE,
        )

        min_hash_runs = np.lexsort((run_hashes, np.cumsum(is_segment_start)))[
            first_runs
        ]
        salts = mix64((locations["id"] ^ locations["mark"]).view(np.uint64))
        routing_keys = run_hashes[min_hash_runs] + salts % (
            run_records["total"][min_hash_runs] // _COPIES_PER_ROUTING_KEY + 1
        ).view(np.uint64)
        starts = offsets[row_indices[first_runs]] + run_starts[first_runs]
        ends = (
            starts + np.add.reduceat(run_records["count"], first_runs) + min_bytes - 1
        )
        contents = [
            data[start:end].tobytes() + salt.tobytes()[:_SEPARATOR_BYTES]
            for start, end, salt in zip(starts, ends, salts)
        ]
        packed = {
            "place": pack_binary(locations, np.arange(len(first_runs) + 1)),
            "runs": pack_binary(run_records, np.append(first_runs, len(run_records))),
        }
        yield pa.record_batch(
            {"route": routing_keys.view(np.int64), **packed, "content": contents}
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], min_bytes: int, shard_bytes: int, merges: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in slice_by_size(
            np.diff(get_byte_buffers(batch["content"])[1]), shard_bytes
        ):
            results = _search_shard(batch[shard], min_bytes, merges)
            yield from pa.concat_tables(
                results, promote_options="default"
            ).combine_chunks().to_batches()


def _search_shard(
    segments: pa.RecordBatch, min_bytes: int, merges: int
) -> tuple[pa.Table, pa.Table]:
    """Return the spans repeated within one shard, and the fingerprint messages for the cross-shard merge."""
    data, offsets = get_byte_buffers(segments["content"])
    suffix_array = build_suffix_array(data)
    class_by_position = np.empty(len(data), np.int32)
    class_by_position[suffix_array] = np.cumsum(
        build_lcp_array(data, suffix_array) < min_bytes, dtype=np.int32
    )

    window_counts = np.diff(offsets) - _SEPARATOR_BYTES - min_bytes + 1
    window_starts = concat_ranges(offsets[:-1], window_counts)
    class_ids = class_by_position[window_starts]
    is_repeated = (np.bincount(class_ids) > 1)[class_ids]

    def get_locations(positions: np.ndarray) -> np.ndarray:
        segment_indices = np.searchsorted(offsets, positions, "right") - 1
        locations = unpack_binary(segments["place"], _LOCATION_DTYPE)[0][
            segment_indices
        ]
        locations["start"] += positions - offsets[segment_indices]
        return locations

    repeated_starts = window_starts[is_repeated]
    first_indices, lengths = runs(repeated_starts - np.arange(len(repeated_starts)))
    spans = _build_span_table(
        get_locations(repeated_starts[first_indices]), lengths, min_bytes
    )

    run_records, _ = unpack_binary(segments["runs"], _RUN_DTYPE)
    _, signature_indices, local_counts = np.unique(
        run_records["signature"], return_inverse=True, return_counts=True
    )
    run_by_window = group_indices(run_records["count"])
    cross_shard_windows = np.flatnonzero(
        (local_counts[signature_indices] < run_records["total"])[run_by_window]
    )
    class_representative = np.empty(len(data) + 1, np.int64)
    class_representative[class_ids[cross_shard_windows]] = cross_shard_windows
    emitted = cross_shard_windows[
        class_representative[class_ids[cross_shard_windows]] == cross_shard_windows
    ]

    content = data.tobytes()
    emitted_runs = run_records[run_by_window[emitted]]
    digests = b"".join(
        [
            xxh3_128_digest(content[start : start + min_bytes])
            for start in window_starts[emitted].tolist()
        ]
    )
    salts = np.frombuffer(digests, np.uint64)[::2] % (
        emitted_runs["total"] // _RUNS_PER_MERGE + 1
    ).view(np.uint64)
    order, bucket_ids, bounds = sort_by_bucket(
        mix64(emitted_runs["signature"] + salts) % np.uint64(merges)
    )
    emitted, fingerprints = (
        emitted[order],
        np.frombuffer(digests, _FINGERPRINT_DTYPE)[order],
    )
    repeated_indices = np.flatnonzero(is_repeated[emitted])
    singleton_indices = np.flatnonzero(~is_repeated[emitted])
    message_columns = [
        pack_binary(
            fingerprints[repeated_indices], np.searchsorted(repeated_indices, bounds)
        ),
        pack_binary(
            fingerprints[singleton_indices], np.searchsorted(singleton_indices, bounds)
        ),
        pack_binary(
            get_locations(window_starts[emitted[singleton_indices]]),
            np.searchsorted(singleton_indices, bounds),
        ),
    ]
    return spans, pa.table(
        [bucket_ids, *message_columns], schema=_MERGE_MESSAGES_SCHEMA
    )


def _merge_shards(messages: pa.Table, min_bytes: int) -> pa.Table:
    """Return the spans of windows that are unique within their shard but also occur in another shard."""
    (singletons, _), (repeated, _) = unpack_binary(
        messages["lone"], _FINGERPRINT_DTYPE
    ), unpack_binary(messages["known"], _FINGERPRINT_DTYPE)
    fingerprints = np.sort(np.concatenate([singletons, repeated]))
    next_indices = np.searchsorted(fingerprints, singletons) + 1
    is_duplicate = (next_indices < len(fingerprints)) & (
        fingerprints.take(next_indices, mode="clip") == singletons
    )
    locations = unpack_binary(messages["places"], _LOCATION_DTYPE)[0][is_duplicate]
    first_indices, lengths = runs(
        locations["id"],
        locations["mark"],
        locations["start"] - np.arange(len(locations)),
    )
    return _build_span_table(locations[first_indices], lengths, min_bytes)


def _build_span_table(
    locations: np.ndarray, window_counts: np.ndarray, min_bytes: int
) -> pa.Table:
    """Return the byte span covered by ``window_counts`` consecutive windows starting at each location."""
    columns = [np.ascontiguousarray(locations[name]) for name in _LOCATION_DTYPE.names]
    return pa.table(
        [*columns, locations["start"] + window_counts + min_bytes - 1],
        schema=_SPANS_SCHEMA,
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    document_window = Window.partitionBy(_KEY_COLUMNS).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = spans.withColumn(
        "opening",
        when(coalesce(previous_max_end, lit(-1)) < col("start"), col("start")),
    )
    grouped = marked.withColumn(
        "start", F.max("opening").over(document_window)
    ).groupBy(*_KEY_COLUMNS, "start")
    merged = grouped.agg(F.max("end").alias("end")).groupBy(_KEY_COLUMNS)
    return merged.agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))

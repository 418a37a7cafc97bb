"""Random-indexing word vectors (Kanerva et al., 2000) and pooled document features.

Each word has a fixed, sparse, random index vector. Its word vector is the sum of the index vectors of its left and
right neighbours across the corpus, so words used in similar contexts get similar vectors. The sums use integer
arithmetic, so they do not depend on how the corpus is partitioned.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import pack_binary, run_start_mask, unpack_binary
from shelfcast.llm.words import (
    Hashes,
    hash_spans,
    is_digit,
    is_letter,
    is_space,
    lines,
    iter_text_chunks,
)
from shelfcast.session import get_shuffle_partitions

_TEXT_CHUNK_BYTES = 1 << 19
_WORDS_PER_CHUNK = 1 << 14
_NUM_TABLE_PARTITIONS = 64


def train_word_vectors(
    documents: DataFrame, dimensions: int = 32, word_bits: int = 16
) -> np.ndarray:
    """Train a table of 2 ** ``word_bits`` unit vectors on all words in `text`. Unused rows are zero.

    Words map to rows by hash (the hashing trick), so there are no out-of-vocabulary words and the table size is fixed,
    but rare words share a vector with other words. Tokenization is case-sensitive and treats a run of punctuation as
    one word.
    """
    spark = documents.sparkSession
    shape = (1 << word_bits, dimensions)
    schema = "part long, sums binary"
    # Each task shuffles a full table, so use only as many tasks as it takes to keep the cluster busy.
    texts = documents.select("text").coalesce(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )
    partial_sums = texts.mapInArrow(partial(_sum_context_vectors, shape=shape), schema)
    totals = (
        partial_sums.repartition("part")
        .mapInArrow(_merge_partial_sums, schema)
        .toArrow()
        .sort_by("part")
    )
    if not len(totals):
        return np.zeros(shape, np.float32)
    sums = unpack_binary(totals["sums"], np.int64)[0].reshape(shape)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(
        np.float32
    )


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one feature row per text: the mean word vector, its L2 norm, the mean cosine similarity of adjacent
    words, and log1p of the word count. All features are 0 for a text with no words.
    """
    pooled = np.zeros((len(texts), pooled_dimension(vectors)))
    for row_slice, chunk in iter_text_chunks(texts, _TEXT_CHUNK_BYTES):
        hashes, counts = _hash_text_words(chunk)
        indices_per_text = np.split(
            _hash_to_row_index(hashes, len(vectors)), np.cumsum(counts)[:-1]
        )
        for row, word_indices in zip(pooled[row_slice], indices_per_text):
            for start in range(0, len(word_indices), _WORDS_PER_CHUNK):
                word_vectors = vectors.take(
                    word_indices[start : start + _WORDS_PER_CHUNK + 1], axis=0
                )
                row[:-3] += np.einsum("ij->j", word_vectors[:_WORDS_PER_CHUNK])
                row[-2] += np.einsum("ij,ij->", word_vectors[:-1], word_vectors[1:])
        pooled[row_slice] /= np.maximum(counts, 1)[:, None]
        pooled[row_slice, -1] = np.log1p(counts)
    pooled[:, -3] = np.linalg.norm(pooled[:, :-3], axis=1)
    return pooled


def pooled_dimension(vectors: np.ndarray) -> int:
    return vectors.shape[1] + 3


def _hash_text_words(texts: pa.Array) -> Hashes:
    data, offsets = lines(texts)
    is_whitespace = is_space(data)
    boundaries = np.flatnonzero(
        run_start_mask(is_whitespace, is_letter(data) | is_digit(data))
    )
    is_word = ~is_whitespace[boundaries[:-1]]
    starts = boundaries[:-1][is_word]
    return Hashes(
        hash_spans(data, starts, boundaries[1:][is_word]),
        np.diff(np.searchsorted(starts, offsets)),
    )


def _hash_to_row_index(hashes: np.ndarray, num_rows: int) -> np.ndarray:
    return (hashes & np.uint64(num_rows - 1)).view(np.int64)


def _sum_context_vectors(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    """Sum the index vectors of each word's neighbours within one partition.

    An index vector has one +1 and one -1 entry, at positions that differ for left and right neighbours.
    """
    sums = np.zeros(shape[0] * shape[1], np.int64)
    dimensions = shape[1]
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"], _TEXT_CHUNK_BYTES):
            hashes, counts = _hash_text_words(texts)
            has_next = np.ones(len(hashes), bool)
            has_next[np.cumsum(counts)[counts > 0] - 1] = False
            left = hashes[has_next]
            right = hashes[1:][has_next[:-1]]
            for words, neighbours, shift in ((left, right, 24), (right, left, 44)):
                row_offsets = _hash_to_row_index(words, shape[0]) * dimensions
                np.add.at(
                    sums,
                    row_offsets
                    + (
                        _hash_to_row_index(neighbours >> np.uint64(shift), 1024)
                        * dimensions
                        >> 10
                    ),
                    1,
                )
                np.add.at(
                    sums,
                    row_offsets
                    + (
                        _hash_to_row_index(neighbours >> np.uint64(shift + 10), 1024)
                        * dimensions
                        >> 10
                    ),
                    -1,
                )
    if sums.any():
        bounds = (
            np.arange(_NUM_TABLE_PARTITIONS + 1) * len(sums) // _NUM_TABLE_PARTITIONS
        )
        yield pa.record_batch(
            {
                "part": np.arange(_NUM_TABLE_PARTITIONS),
                "sums": pack_binary(sums, bounds),
            }
        )


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray | int] = defaultdict(int)
    for batch in batches:
        for partition_id, sums in zip(batch["part"].to_pylist(), batch["sums"]):
            totals[partition_id] = totals[partition_id] + np.frombuffer(
                sums.as_py(), np.int64
            )
    for partition_id, sums in totals.items():
        yield pa.record_batch({"part": [partition_id], "sums": [sums.tobytes()]})

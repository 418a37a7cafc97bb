"""Toxicity scoring for documents, applied after deobfuscation.

A term is a word or a word prefix (stem), which generalizes to inflections not seen in training. One explicit insult
makes even a long text toxic, while an ambiguous word does so only if it is used often. Each term therefore yields a
presence feature, plus a second feature if it is frequent in the text. A sparse logistic regression is fitted on the
terms most strongly associated with the label.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    ln,
    make_valid_utf8,
    try_divide,
    when,
)

from shelfcast.llm.arrays import (
    sliding_uint64,
    search_sorted,
    mix64,
    lengths_to_offsets,
    group_indices,
    pack_binary,
    sigmoid,
    find_true_runs,
    unpack_binary,
)
from shelfcast.llm.deobfuscation import Decoder, train_character_model
from shelfcast.llm.examples import sample_labelled_examples
from shelfcast.llm.words import (
    Hashes,
    count_distinct,
    hash_spans,
    is_letter,
    lines,
    iter_text_chunks,
)
from shelfcast.sources.scratch import Workspace

TOXICITY_THRESHOLD = 0.7

_STEM_LENGTHS = range(4, 9)
_FREQUENT_TERM_RATIO = 1 / 200
_PREFILTER_MASK = 0xFFFE
_TEXT_CHUNK_BYTES = 1 << 18
_EXAMPLES_PER_CHUNK = 2048

# G-test critical values for p = 1e-3 and p = 1e-6.
_MIN_G_STATISTIC = 10.83
_HIGH_CONFIDENCE_G_STATISTIC = 23.93
_L1_PENALTY = 0.3
_L2_PENALTY = 0.01
_NUM_EPOCHS = 20
# Fraction of an example's terms kept in each of its dropout samples.
_DROPOUT_KEEP_RATES = np.linspace(0.2, 1, 8)


@dataclass(frozen=True)
class ToxicityClassifier:
    """A character model plus sorted term hashes and their weights. Model size does not grow with the corpus."""

    costs: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        max_examples: int = 20_000,
        max_terms: int = 2048,
    ) -> Self:
        """Train the character model on all ``documents``, and term weights on up to ``max_examples`` labelled ones.

        Features come from `text` only. See ``sample_labelled_examples`` for how null and duplicate ids and labels are
        handled. Unless both classes are present, all texts get the same score (0.5 if there are no examples).
        """
        spark = documents.sparkSession
        costs = train_character_model(documents)
        examples = sample_labelled_examples(documents, labels, label, max_examples)
        featurize = partial(
            _extract_term_batches, costs=spark.sparkContext.broadcast(costs)
        )
        texts = examples.withColumn("text", make_valid_utf8("text"))

        with Workspace(spark) as workspace:
            features = texts.mapInArrow(
                featurize, "draw long, label double, terms binary"
            )
            features, (num_toxic, num_examples) = workspace.measure(
                features, array(count_if(col("label") == 1), count("*"))
            )
            terms, g_statistics = _select_discriminative_terms(
                features, num_toxic, num_examples, max_terms
            )
            indexed = features.mapInArrow(
                partial(_index_terms, terms=terms), features.schema
            )
            weights, bias = _fit_weights(
                indexed.toArrow().sort_by("draw"),
                g_statistics >= _HIGH_CONFIDENCE_G_STATISTIC,
            )
        return cls(costs, terms[weights > 0], weights[weights > 0], bias)

    def restore(self, documents: DataFrame, column: str = "restored") -> DataFrame:
        """Add ``column`` with the lowercased, deobfuscated text used for scoring. Nulls become empty strings."""
        costs = documents.sparkSession.sparkContext.broadcast(self.costs)

        def deobfuscate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(costs.value)
            for texts in batches:
                yield pa.concat_arrays(
                    [
                        decoder.restore(chunk)
                        for _, chunk in iter_text_chunks(texts, _TEXT_CHUNK_BYTES)
                    ]
                )

        return documents.withColumn(
            column, arrow_udf(deobfuscate, "string")(make_valid_utf8("text"))
        )

    def score(self, documents: DataFrame, column: str = "score") -> DataFrame:
        """Add or replace ``column`` with the probability that `text` as a whole is toxic.

        Null and empty texts get the minimum score, the same as a text with no matching terms. Requires no shuffle.
        """
        costs = documents.sparkSession.sparkContext.broadcast(self.costs)
        terms = self.terms
        weights = self.weights
        bias = self.bias

        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(costs.value)
            for texts in batches:
                logits = np.full(len(texts), bias)
                for rows, chunk in iter_text_chunks(texts, _TEXT_CHUNK_BYTES):
                    text_indices, term_indices = _lookup_term_indices(
                        _extract_terms(decoder.restore(chunk), terms), terms
                    )
                    logits[rows] += np.bincount(
                        text_indices, weights[term_indices], len(chunk)
                    )
                yield pa.array(sigmoid(logits))

        return documents.withColumn(
            column, arrow_udf(predict_proba, "double")(make_valid_utf8("text"))
        )


def _extract_terms(texts: pa.Array, vocabulary: np.ndarray | None = None) -> Hashes:
    """Return the distinct term hashes of each deobfuscated text. ``vocabulary`` prefilters most other terms out.

    Term hashes are even; hash + 1 is the feature indicating that the term is frequent in the text.
    """
    data, offsets = lines(texts)
    starts, ends = find_true_runs(is_letter(data))
    word_counts = np.diff(np.searchsorted(starts, offsets))
    prefixes = sliding_uint64(data)[starts]
    stems = [mix64(prefixes << np.uint64(64 - 8 * length)) for length in _STEM_LENGTHS]
    hashes = (
        np.column_stack([hash_spans(data, starts, ends), *stems]).view(np.int64) & ~1
    )
    is_term = (ends - starts)[:, None] >= [0, *_STEM_LENGTHS]
    if vocabulary is not None:
        is_term &= np.bincount(
            vocabulary & _PREFILTER_MASK, minlength=_PREFILTER_MASK + 1
        ).astype(bool)[hashes & _PREFILTER_MASK]

    flat_indices = np.flatnonzero(is_term)
    counts = np.diff(
        np.searchsorted(flat_indices, lengths_to_offsets(word_counts) * hashes.shape[1])
    )
    (terms, counts), frequencies = count_distinct(
        Hashes(hashes.ravel()[flat_indices], counts)
    )
    text_indices = group_indices(counts)
    frequent = np.flatnonzero(
        (frequencies > 1)
        & (frequencies >= _FREQUENT_TERM_RATIO * word_counts[text_indices])
    )
    frequent_counts = np.bincount(text_indices[frequent], minlength=len(counts))
    return Hashes(
        np.insert(terms, frequent, terms[frequent] + 1), counts + frequent_counts
    )


def _lookup_term_indices(
    hashes: Hashes, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and term index of every hash found in the sorted ``terms``."""
    is_term, term_indices = search_sorted(terms, hashes.values)
    return group_indices(hashes.counts)[is_term], term_indices[is_term].astype(np.int32)


def _extract_term_batches(
    batches: Iterator[pa.RecordBatch], costs: Broadcast
) -> Iterator[pa.RecordBatch]:
    decoder = Decoder(costs.value)
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"], _TEXT_CHUNK_BYTES):
            terms, counts = _extract_terms(decoder.restore(texts))
            yield batch[rows].drop_columns("text").append_column(
                "terms", pack_binary(terms, lengths_to_offsets(counts))
            )


def _select_discriminative_terms(
    features: DataFrame, num_toxic: int, num_examples: int, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and G statistics of the terms most significantly overrepresented in toxic examples."""
    if not 0 < num_toxic < num_examples:
        return np.empty(0, np.int64), np.empty(0)
    counts = features.mapInArrow(
        _count_terms, "term long, toxic long, total long"
    ).groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    toxic_rate = num_toxic / num_examples
    doc_freq = col("total")

    def g_for_cell(observed: Column, expected: Column) -> Column:
        return when(
            observed > 0, observed * ln(try_divide(observed, expected))
        ).otherwise(0)

    def g_for_row(positives: Column, total: Column) -> Column:
        return g_for_cell(positives, total * toxic_rate) + g_for_cell(
            total - positives, total * (1 - toxic_rate)
        )

    g_statistic = 2 * (
        g_for_row(col("toxic"), doc_freq)
        + g_for_row(num_toxic - col("toxic"), num_examples - doc_freq)
    )
    candidates = counts.filter(col("toxic") > doc_freq * toxic_rate).select(
        "term", g_statistic.alias("evidence")
    )
    top_terms = (
        candidates.filter(col("evidence") >= _MIN_G_STATISTIC)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    selected = top_terms.toArrow().sort_by("term")
    return selected["term"].to_numpy(), selected["evidence"].to_numpy()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _EXAMPLES_PER_CHUNK):
            chunk = batch.slice(start, _EXAMPLES_PER_CHUNK)
            hashes, counts = unpack_binary(chunk["terms"], np.int64)
            terms, doc_freqs = np.unique(hashes, return_counts=True)
            toxic_indices = np.searchsorted(
                terms, hashes[np.repeat(chunk["label"].to_numpy() == 1, counts)]
            )
            yield pa.record_batch(
                {
                    "term": terms,
                    "toxic": np.bincount(toxic_indices, minlength=len(terms)),
                    "total": doc_freqs,
                }
            )


def _index_terms(
    batches: Iterator[pa.RecordBatch], terms: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_indices, term_indices = _lookup_term_indices(
            Hashes(*unpack_binary(batch["terms"], np.int64)), terms
        )
        packed = pack_binary(
            term_indices,
            lengths_to_offsets(np.bincount(text_indices, minlength=len(batch))),
        )
        yield batch.drop_columns("terms").append_column("terms", packed)


def _fit_weights(
    examples: pa.Table, is_high_confidence: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the term weights and the bias in two stages.

    Insults tend to co-occur, so a few of them would explain all examples and leave no weight for the others. The
    high-confidence terms are therefore fitted first with feature dropout, and those weights become lower bounds for
    the final fit. The other terms may have been selected by chance, so they only explain the residual.
    """
    labels, (term_indices, counts) = examples["label"].to_numpy(), unpack_binary(
        examples["terms"], np.int32
    )
    order = np.argsort(term_indices, kind="stable")
    num_terms = len(is_high_confidence)
    rows_by_term = np.split(
        group_indices(counts)[order],
        np.searchsorted(term_indices[order], np.arange(1, num_terms)),
    )
    terms_by_precision = sorted(
        range(num_terms),
        key=lambda term: -labels[rows_by_term[term]].sum()
        / (len(rows_by_term[term]) + 2),
    )

    high_confidence_rows = {
        term: rows_by_term[term]
        for term in terms_by_precision
        if is_high_confidence[term]
    }
    lower_bounds, _ = _descend(
        labels, high_confidence_rows, np.zeros(num_terms), _DROPOUT_KEEP_RATES
    )
    return _descend(
        labels,
        {term: rows_by_term[term] for term in terms_by_precision},
        lower_bounds,
        np.ones(1),
    )


def _descend(
    labels: np.ndarray,
    rows_by_term: dict[int, np.ndarray],
    lower_bounds: np.ndarray,
    keep_rates: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression by coordinate descent, with weights of at least ``lower_bounds``.

    Each epoch takes one damped Newton step per weight.
    """
    weights = lower_bounds.copy()
    bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    logits = np.full((len(labels), len(keep_rates)), bias)
    for term, rows in rows_by_term.items():
        logits[rows] += weights[term]

    def compute_derivatives(
        rows: np.ndarray | slice, keep_mask: np.ndarray | bool = True
    ) -> list[float]:
        probs = sigmoid(logits[rows])
        return [
            (keep_mask * derivative).sum() / len(keep_rates)
            for derivative in (probs - labels[rows, None], probs * (1 - probs))
        ]

    for _ in range(_NUM_EPOCHS if rows_by_term else 0):
        # Reseed every epoch to regenerate the same dropout masks instead of storing them.
        rng = np.random.default_rng(0)
        for term, rows in rows_by_term.items():
            keep_mask = rng.random((len(rows), len(keep_rates))) < keep_rates
            gradient, hessian = compute_derivatives(rows, keep_mask)
            gradient += _L1_PENALTY + _L2_PENALTY * weights[term]
            step = max(
                min(-gradient / (hessian + _L2_PENALTY), 2),
                -2,
                lower_bounds[term] - weights[term],
            )
            weights[term] += step
            logits[rows] += step * keep_mask
        gradient, hessian = compute_derivatives(slice(None))
        # Add one toxic pseudo-example with no terms, or the bias would drop as far as the lower bounds allow.
        base_prob = sigmoid(bias)
        step = np.clip(
            (1 - base_prob - gradient)
            / (hessian + base_prob * (1 - base_prob) + _L2_PENALTY),
            -1,
            1,
        )
        bias, logits = bias + step, logits + step
    return weights, float(bias)

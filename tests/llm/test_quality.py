import zlib

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.arrays import sigmoid
from shelfcast.llm.corpus import read_table
from shelfcast.llm.examples import sample_labelled_examples
from shelfcast.llm.network import Network, fit_temperature
from shelfcast.llm.quality import QualityClassifier
from shelfcast.llm.queries import quality_scores
from shelfcast.llm.random_indexing import pool_word_vectors, train_word_vectors
from shelfcast.sources.schemas import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows

LABEL_SCHEMA = "doc_id long, quality int"


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            "we like tea today",
            "we like cake today",
            "rain falls down",
            generate_text(0, 500),
        ],
    )
    vectors = train_word_vectors(docs_df)
    tea, cake, falls = pool_word_vectors(pa.array(["tea", "cake", "falls"]), vectors)[
        :, :32
    ]
    assert tea @ cake == pytest.approx(1) and tea @ falls < 0.6
    assert np.array_equal(vectors, train_word_vectors(docs_df.coalesce(1)))


def test_long_text_is_pooled_without_truncation():
    vectors = np.random.default_rng(0).normal(size=(256, 4))
    a, b, combined, empty = pool_word_vectors(
        pa.array(["a", "b", "a " * 20_000 + "b " * 20_000, None]), vectors
    )
    adjacent_dot_sum = 19_999 * (a[:4] @ a[:4] + b[:4] @ b[:4]) + a[:4] @ b[:4]
    assert combined[:4] == pytest.approx((a[:4] + b[:4]) / 2) and combined[
        -2
    ] == pytest.approx(adjacent_dot_sum / 40_000)
    assert not empty.any()


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(6000, 2))
    labels = (rng.random(6000) < sigmoid(10 * points.prod(axis=1))).astype(float)
    probs = Network.fit(points[:4000], labels[:4000]).probabilities(points[4000:])
    accuracy = np.mean((probs > 0.5) == labels[4000:])
    assert accuracy > 0.85 and np.maximum(probs, 1 - probs).mean() == pytest.approx(
        accuracy, abs=0.03
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(20_000) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.08)


def test_sampled_examples_respect_limit_and_exclude_ambiguous_labels(spark):
    docs_df = documents(
        spark, ["a", "c", "b", "d", "e", None, "g"], [1, 2, 2, 3, 4, 5, None]
    )
    labels_df = create_small_df(
        spark,
        [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (5, 1), (None, 1), (9, 0)],
        LABEL_SCHEMA,
    )
    assert_same_rows(
        sample_labelled_examples(docs_df, labels_df, "quality", 10).drop("draw"),
        [(1.0, "a"), (0.0, "b"), (1.0, None)],
    )
    assert sample_labelled_examples(docs_df, labels_df, "quality", 2).count() == 2


def test_empty_training_set_keeps_all_documents(spark):
    untrained_model = QualityClassifier.train(
        documents(spark, []), create_small_df(spark, [], LABEL_SCHEMA)
    )
    docs_df = documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS))
    assert_same_rows(untrained_model.keep_good(docs_df), docs_df)
    assert {row.score for row in untrained_model.score(docs_df).collect()} == {0.5}


def test_held_out_accuracy_on_sample_data(spark, larger_sample_dir):
    scores_pdf = quality_scores(spark, larger_sample_dir).toPandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_pdf.doc_id
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        read_table(spark, larger_sample_dir, "labels").toPandas()
    )
    assert (
        scores_pdf.score.between(0, 1).all()
        and (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.95
    )

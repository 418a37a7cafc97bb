import math

import numpy as np
import pytest

from shelfcast.llm.neighbours import (
    CollisionIndex,
    SearchSettings,
    measure_recall,
    find_nearest_neighbours,
)
from shelfcast.sources.schemas import create_small_df


def table(spark, rows):
    return create_small_df(
        spark,
        [(*row, "own") for row in rows],
        "vec_id long, embedding array<float>, shard string",
    )


@pytest.mark.parametrize(
    ("dimensions", "norm_spread"), [(64, 0), (64, 0.3), (3, 0.3), (200, 0)]
)
def test_index_reaches_90_percent_recall_without_verifying_most_vectors(
    dimensions, norm_spread
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, dimensions))
    vectors *= rng.uniform(1 - norm_spread, 1, (4000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    index = CollisionIndex(np.arange(4000), vectors, SearchSettings())
    queries = rng.normal(size=(40, dimensions))
    hits = [
        np.isin(np.argsort(vectors @ query)[-20:], index.search(-1, query)[0])
        for query in queries
    ]
    assert np.mean(hits) >= 0.9 and index.verified < 0.5 * 40 * 4000


def test_sharded_search_agrees_with_brute_force(spark):
    vectors = (
        np.random.default_rng(2).normal(size=(900, 16)).astype(np.float32).astype(float)
    )
    df = table(spark, enumerate(vectors.tolist()))
    settings = SearchSettings(shard_rows=250)
    neighbours = (
        find_nearest_neighbours(df, df.where("vec_id % 3 = 0"), settings)
        .orderBy("query_id", "rank")
        .toPandas()
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)

    assert list(neighbours["rank"]) == list(range(1, 21)) * 300
    assert np.allclose(
        neighbours.score, scores[neighbours.query_id, neighbours.vec_id], rtol=1e-12
    )
    assert neighbours.groupby("query_id").score.is_monotonic_decreasing.all()
    recall = np.mean(
        scores[neighbours.query_id, neighbours.vec_id]
        >= np.sort(scores)[neighbours.query_id, -20]
    )
    assert recall >= 0.9 and measure_recall(
        df, df.where("vec_id % 3 = 0"), settings
    ) == pytest.approx(recall)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (2, [2.0, -5.0]),
        (1, [-1.0, 0.0]),
        (4, [1.0] * 3),
    ]
    df = table(
        spark, [*valid_rows, (None, [9.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours = (
        find_nearest_neighbours(df, df.where("vec_id NOT IN (1, 2, 3)"))
        .orderBy("query_id", "rank")
        .collect()
    )
    assert neighbours == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]
    assert find_nearest_neighbours(table(spark, []), df).isEmpty()


def test_search_among_duplicate_vectors_returns_smallest_ids():
    vectors = np.r_[
        np.ones((300, 8)), np.random.default_rng(3).uniform(-1, 1, (100, 8))
    ]
    ids, _ = CollisionIndex(np.arange(400), vectors, SearchSettings()).search(
        5, vectors[5]
    )
    assert ids.tolist() == [*range(5), *range(6, 21)]

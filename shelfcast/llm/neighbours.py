"""Approximate maximum inner product search using collision-counting LSH (Gan et al., 2012; Huang et al., 2015).

Each shard's index holds one sorted array of vector projections per random direction. A query centres a bucket on its
own projection in each array, and vectors that collide with it in enough buckets are scored exactly. The buckets widen
iteratively, increasing the search radius without rehashing, until the radius covers the requested number of
neighbours. An extra coordinate reduces maximum inner product search to nearest neighbour search.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task searches one shard
for one block of queries.
"""

import math
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    inline,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.scratch import materialize

_NEIGHBOURS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.list_(pa.int64()),
        "score": pa.list_(pa.float64()),
    }
)

# Bucket half-width as a multiple of the search radius, and the radius growth per iteration.
_BUCKET_HALF_WIDTH = 1.3
_RADIUS_GROWTH_FACTOR = 1.25
# The maximum distance on the unit sphere is 2.
_LEAST_RADIUS, _FULL_RADIUS = 2.0**-6, 2.0
_NUM_PROBES = 15


@dataclass(frozen=True)
class SearchSettings:
    """Configuration for nearest neighbour search.

    ``recall`` is the minimum probability of finding each true neighbour; 1 means brute-force search. An index uses two
    projections per dimension, because distances concentrate in high dimensions, with a minimum of ``projections``.
    """

    neighbours: int = 20
    recall: float = 0.93
    projections: int = 128
    shard_rows: int = 16_384
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.neighbours, self.projections, self.shard_rows) < 1
            or not 0 < self.recall <= 1
        ):
            raise ValueError(
                "The sizes must be positive, and recall must lie above 0 and be at most 1."
            )

    def least_collisions(self, num_projections: int) -> int:
        """Return the collision count that a vector exactly at the search radius reaches with probability ``recall``."""
        if self.recall == 1:
            return 0
        collision_prob = 2 * NormalDist().cdf(_BUCKET_HALF_WIDTH) - 1
        collision_dist = NormalDist(
            num_projections * collision_prob,
            math.sqrt(num_projections * collision_prob * (1 - collision_prob)),
        )
        return max(math.floor(collision_dist.inv_cdf(1 - self.recall) + 0.5), 0)


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for up to ``settings.neighbours`` nearest vectors per query.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the double-precision inner
    product, ties are broken by the smaller id, and a query never matches its own id. Rows with a null id are dropped,
    as are vectors that are null, empty, all zero or contain a null or non-finite value. Duplicate ids are deduplicated
    by keeping the maximum vector. Only vectors of the same dimension are compared. If either input is empty, the
    result is empty.
    """
    vectors, queries = materialize(_clean_vectors(vectors)), materialize(
        _clean_vectors(queries)
    )
    num_shards, num_blocks = (
        df.count() // settings.shard_rows + 1 for df in (vectors, queries)
    )

    def partition_and_replicate(
        df: DataFrame,
        partition_column: str,
        num_partitions: int,
        replica_column: str,
        num_replicas: int,
    ) -> GroupedData:
        partition_id = pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")
        replicated = df.withColumn(partition_column, partition_id).withColumn(
            replica_column, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        # The groups are small but CPU-heavy, so set the partition count explicitly to stop AQE coalescing them by size.
        return replicated.repartition(
            get_shuffle_partitions(df.sparkSession), "shard", "block"
        ).groupBy("shard", "block")

    cogrouped = partition_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).cogroup(
        partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
    )
    shard_results = cogrouped.applyInArrow(
        lambda shard, block: _search_shard_block(shard, block, settings),
        from_arrow_schema(_NEIGHBOURS_SCHEMA),
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = shard_results.select(
        "query_id", inline(arrays_zip("vec_id", "score"))
    ).withColumn("rank", rank)
    return ranked.where(col("rank") <= settings.neighbours).select(
        "query_id", "rank", "vec_id", "score"
    )


def measure_recall(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> float:
    """Return the recall of a search with ``settings`` against brute force, or 1 if there are no true neighbours."""
    exact = find_nearest_neighbours(vectors, queries, replace(settings, recall=1))
    approximate = find_nearest_neighbours(vectors, queries, settings).select(
        "query_id", "vec_id", lit(1).alias("found")
    )
    recall = avg(coalesce("found", lit(0)))
    return (
        exact.join(approximate, ["query_id", "vec_id"], "left")
        .agg(coalesce(recall, lit(1.0)))
        .first()[0]
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_df = df.where(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def _group_by_dimension(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each embedding dimension to its sorted ids and the corresponding matrix of vectors."""
    table, matrices = table.sort_by("vec_id"), {}
    dimensions = pc.list_value_length(table["embedding"]).to_numpy()
    for dimension in np.unique(dimensions):
        subset = table.filter(dimensions == dimension)
        values = pc.list_flatten(subset["embedding"]).to_numpy().astype(np.float64)
        matrices[dimension] = subset["vec_id"].to_numpy(), values.reshape(-1, dimension)
    return matrices


def _search_shard_block(
    shard: pa.Table, block: pa.Table, settings: SearchSettings
) -> pa.Table:
    vectors_by_dim = _group_by_dimension(shard)
    queries_by_dim = _group_by_dimension(block)
    results = []
    for dimension in vectors_by_dim.keys() & queries_by_dim.keys():
        index = CollisionIndex(*vectors_by_dim[dimension], settings)
        for query_id, query in zip(*queries_by_dim[dimension]):
            ids, scores = index.search(query_id, query)
            results.append({"query_id": query_id, "vec_id": ids, "score": scores})
    return pa.Table.from_pylist(results, _NEIGHBOURS_SCHEMA)


class CollisionIndex:
    """LSH index of one shard's sorted projections. ``verified`` counts the exact inner products computed by searches."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: SearchSettings):
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        self.verified = 0
        norms = np.linalg.norm(vectors, axis=1)
        num_projections = max(settings.projections, 2 * vectors.shape[1])
        self._scale = norms.max()
        self._least_collisions = settings.least_collisions(num_projections)
        augmented = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )

        self._lines = _random_projections(
            augmented.shape[1], num_projections, settings.seed
        )
        projections = self._lines @ augmented.T
        order = np.argsort(projections, axis=1)
        self._sorted = np.take_along_axis(projections, order, axis=1)
        # Each vector's position in each sorted array, used to count collisions without scanning the buckets.
        self._places = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self._places, order, np.arange(len(ids)), axis=1)

        probes = np.linspace(0, len(ids) - 1, _NUM_PROBES).astype(int)
        cosines = (
            np.sort(vectors[probes] / norms[probes, None] @ vectors.T, axis=1)[:, ::-1]
            / self._scale
        )
        median_kth_distance = _cosine_to_distance(
            np.median(cosines[:, min(settings.neighbours, len(ids) - 1)])
        )
        self._first_radius = max(median_kth_distance, _LEAST_RADIUS)

    def search(self, query_id: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the approximate nearest neighbours, in descending score order."""
        norm = np.linalg.norm(query)
        k = self._settings.neighbours
        query_projections = self._lines[:, :-1] @ (query / norm)
        is_unverified = self._ids != query_id
        radius = self._first_radius
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        while True:
            candidates = np.flatnonzero(
                is_unverified & self._collide(query_projections, radius)
            )
            is_unverified[candidates] = False
            self.verified += len(candidates)
            top_ids = np.append(top_ids, self._ids[candidates])
            scores = np.append(scores, (self._vectors[candidates] * query).sum(axis=1))
            order = np.lexsort((top_ids, -scores))[:k]
            top_ids, scores = top_ids[order], scores[order]

            required_radius = (
                _cosine_to_distance(scores[-1] / norm / self._scale)
                if len(top_ids) == k
                else _FULL_RADIUS
            )
            if required_radius <= radius:
                return top_ids, scores
            radius = min(radius * _RADIUS_GROWTH_FACTOR, required_radius)

    def _collide(self, query_projections: np.ndarray, radius: float) -> np.ndarray:
        """Return a boolean mask of the vectors that reach the collision threshold at ``radius``."""
        if radius >= _FULL_RADIUS or not self._least_collisions:
            return np.ones(len(self._ids), bool)
        bucket_bounds = query_projections[
            :, None
        ] + _BUCKET_HALF_WIDTH * radius * np.array([-1, 1])
        bucket_ranges = np.array(
            [
                array.searchsorted(bounds)
                for array, bounds in zip(self._sorted, bucket_bounds)
            ],
            self._places.dtype,
        )
        starts = bucket_ranges[:, :1]
        sizes = bucket_ranges[:, 1:] - bucket_ranges[:, :1]
        in_bucket = self._places - starts < sizes
        return (
            in_bucket.view(np.uint8).sum(
                axis=0, dtype=np.min_scalar_type(len(in_bucket))
            )
            >= self._least_collisions
        )


def _cosine_to_distance(cosine: float) -> float:
    return min(math.sqrt(max(2 - 2 * cosine, 0)), _FULL_RADIUS)


def _random_projections(dimensions: int, num_projections: int, seed: int) -> np.ndarray:
    """Return random directions scaled so that a unit vector's projection has variance 1.

    The directions are orthogonalised to reduce the variance of collision counts.
    """
    rng = np.random.default_rng(seed)
    basis_dim = max(dimensions, 64)
    directions = []
    for start in range(0, num_projections, basis_dim):
        basis, _ = np.linalg.qr(
            rng.normal(size=(basis_dim, min(basis_dim, num_projections - start)))
        )
        directions.append(basis.T[:, :dimensions])
    return np.vstack(directions) * math.sqrt(basis_dim)

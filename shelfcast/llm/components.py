"""Distributed connected components for graphs of any size and topology."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from shelfcast.operators.skew import skew_aware_join
from shelfcast.sources.scratch import Workspace


def connected_components(
    edges: DataFrame, workspace: Workspace, edges_per_task: int = 1 << 20
) -> DataFrame:
    """Return `node` and `component` for an edge list with integer columns `a` and `b`.

    Each component is identified by a root node, which is omitted from the result. While the graph has more than
    ``edges_per_task`` edges, it is reduced by random-mate contraction: each node is hashed to head or tail, and each
    tail merges into a neighbouring head. This removes a quarter of the nodes or more per iteration, regardless of path
    length. The remaining graph is solved in a single task.
    """
    merges: list[DataFrame] = []
    while True:
        normalized = (
            edges.filter(col("a") != col("b"))
            .select(least("a", "b"), greatest("a", "b"))
            .toDF("a", "b")
        )
        edges, edge_count = workspace.measure(
            normalized.distinct() if merges else normalized, count("*")
        )
        if edge_count <= edges_per_task:
            break
        a_is_head, b_is_head = (
            xxhash64(endpoint, lit(len(merges))) < 0 for endpoint in "ab"
        )
        by_tail = edges.filter(a_is_head != b_is_head).groupBy(
            _choose_column(a_is_head, "b", "a").alias("node")
        )
        merges.append(
            workspace.save(
                by_tail.agg(
                    F.min(_choose_column(a_is_head, "a", "b")).alias("component")
                )
            )
        )
        edges = with_component(
            with_component(edges, merges[-1], "a", "a"), merges[-1], "b", "b"
        )

    components = workspace.save(
        edges.coalesce(1).mapInArrow(
            _find_local_components, "node long, component long"
        )
    )
    for merge_df in reversed(merges):
        relabelled = with_component(merge_df, components, "component", "component")
        components = workspace.save(components.unionByName(relabelled))
    return components


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str = "component"
) -> DataFrame:
    """Add the component of ``node_col`` to ``df`` as ``output_col``. Unmatched nodes are their own component."""
    labels = components.select(
        col("node").alias(node_col), col("component").alias("label")
    )
    return (
        skew_aware_join(df, labels, [node_col], "left")
        .withColumn(output_col, coalesce("label", node_col))
        .drop("label")
    )


def _choose_column(condition: Column, true_col: str, false_col: str) -> Column:
    return when(condition, col(true_col)).otherwise(col(false_col))


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find: link each root to its smallest adjacent root and compress paths until no edge joins two roots."""
    edges = np.concatenate(
        [np.empty((2, 0), np.int64), *([batch["a"], batch["b"]] for batch in batches)],
        axis=1,
    )
    nodes, edges = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    is_merged = roots != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[is_merged], "component": nodes[roots[is_merged]]}
    )

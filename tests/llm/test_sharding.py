import zlib

import pytest
from pyspark.sql.functions import col, lit

from shelfcast.llm.corpus import read_table
from shelfcast.llm.queries import shard_manifest
from shelfcast.llm.sharding import Shard, Topology, assign_shards, shard_for_key
from shelfcast.session import session_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, get_executed_plan

UNEVEN_TOPOLOGY = (
    *(Shard("east", "a", 1), Shard("east", "a", 3), Shard("east", "b", 2)),
    *(Shard("west", "a", 0), Shard("west", "b", 4)),
)


def compute_shard_assignments(spark, *topologies):
    shard_cols = [
        shard_for_key(col("id"), topology).alias(f"by_{index}")
        for index, topology in enumerate(topologies)
    ]
    return spark.range(20_000).select(*shard_cols).toPandas().to_numpy().T


def test_shard_sizes_are_proportional_to_weights(spark):
    (shards,) = compute_shard_assignments(spark, Topology(UNEVEN_TOPOLOGY))
    assert [(shards == shard_id).mean() for shard_id in range(5)] == pytest.approx(
        [0.1, 0.3, 0.2, 0, 0.4], abs=0.015
    )


def test_adding_shard_moves_only_its_share_of_keys(spark):
    before, after = compute_shard_assignments(
        spark, Topology.regular(8), Topology.regular(8).grown()
    )
    assert set(after[after != before]) == {8} and (after == 8).mean() == pytest.approx(
        1 / 9, abs=0.01
    )
    assert Topology.regular(8).grown() == Topology.regular(9)


def test_rows_move_only_within_reweighted_subtree(spark):
    swapped = (UNEVEN_TOPOLOGY[1], UNEVEN_TOPOLOGY[0], *UNEVEN_TOPOLOGY[2:])
    before, after = compute_shard_assignments(
        spark, Topology(UNEVEN_TOPOLOGY), Topology(swapped)
    )
    assert set(zip(before[before != after], after[before != after])) == {(1, 0)}


def test_slots_are_contiguous_for_edge_case_rows_and_any_partitioning(spark):
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS * 20, *map(str, range(200))],
        [None, 7, 7] * 40 + list(range(200)),
    )
    sharded_pdf = assign_shards(docs_df, Topology.regular(3)).toPandas()
    assert (
        list(sharded_pdf) == [*docs_df.columns, "shard", "slot"]
        and len(sharded_pdf) == 320
        and set(sharded_pdf.part) == {"own"}
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )
    assert sharded_pdf.groupby("doc_id", dropna=False).shard.nunique().max() == 1
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        single_partition_rows = assign_shards(
            docs_df.withColumn("shard", lit("replaced")).coalesce(1),
            Topology.regular(3),
        ).collect()
    assert_same_rows(single_partition_rows, assign_shards(docs_df, Topology.regular(3)))


def test_empty_input_returns_empty_result(spark):
    assert assign_shards(documents(spark, []), Topology.regular(2)).isEmpty()


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="Weights"):
        Topology(tuple(Shard("east", "a", weight) for weight in weights))


def test_manifest_covers_all_documents_without_python_udfs(spark, sample_dir):
    manifest_df = shard_manifest(spark, sample_dir)
    doc_rows = read_table(spark, sample_dir, "documents").collect()
    expected = [
        (row.doc_id, len(row.text.encode()) + 1, zlib.crc32(row.text.encode()))
        for row in doc_rows
    ]
    plan = get_executed_plan(manifest_df)
    assert (
        "Python" not in plan and "Arrow" not in plan and "SinglePartition" not in plan
    )
    assert_same_rows([row[:3] for row in manifest_df.collect()], expected)

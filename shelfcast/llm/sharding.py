"""Shard assignment by weighted rendezvous hashing over a hierarchy of regions, racks and shards.

At each level, every child gets a score from a hash of the row's key, scaled by the child's weight, and the row goes to
the highest-scoring child (CRUSH straw buckets; Weil et al., 2006). Each score is independent of the other children, so
when weights change, a row is only reassigned at a level where it leaves a subtree that lost weight or enters one that
gained weight.

Only built-in Spark functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    from_json,
    lit,
    ln,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from shelfcast.llm.corpus import unique_column_name
from shelfcast.session import get_shuffle_partitions

_LEVEL_TYPE = "array<array<struct<name string, weight double, node int>>>"

# Row limit for the broadcast table of slot offsets. If there are more shards than this, it has one row per shard.
_MAX_SLOT_RANGES = 1 << 20


class Shard(NamedTuple):
    """A shard's location and relative weight. A shard with weight 0 receives no rows."""

    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class Topology:
    """A hierarchy of shards, numbered by position. A rack's or region's weight is the sum of its shards' weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
            raise ValueError(
                "Weights must be finite and not negative, and at least one must be positive."
            )

    @classmethod
    def regular(
        cls, num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
    ) -> Topology:
        """Build a topology of equally weighted shards, filling racks and regions in order."""
        racks = [shard_id // shards_per_rack for shard_id in range(num_shards)]
        return cls(
            tuple(
                Shard(f"region-{rack // racks_per_region}", f"rack-{rack}")
                for rack in racks
            )
        )

    def grown(self, weight: float = 1.0) -> Topology:
        """Return a copy with one more shard in a new region. Other subtrees are unchanged, so rows only move to it."""
        regions = {shard.region for shard in self.shards}
        racks = {shard[:2] for shard in self.shards}
        region = f"region-{len(regions)}"
        while region in regions:
            region += "+"
        return Topology((*self.shards, Shard(region, f"rack-{len(racks)}", weight)))

    def levels(self) -> list[list[list[dict]]]:
        """Return each node's children, with their next-level indices, for the root, region and rack levels."""
        paths = {
            (region, rack, str(shard_id)): weight
            for shard_id, (region, rack, weight) in enumerate(self.shards)
        }
        levels = []
        for depth in (1, 2, 3):
            weights, children = Counter(), defaultdict(list)
            for path, weight in sorted(paths.items()):
                weights[path[:depth]] += weight
            for position, (path, weight) in enumerate((+weights).items()):
                node = int(path[-1]) if depth == 3 else position
                children[path[:-1]].append(
                    {"name": json.dumps(path), "weight": weight, "node": node}
                )
            levels.append(list(children.values()))
        return levels


def shard_for_key(key: Column, topology: Topology) -> Column:
    """Return the shard id for ``key``. Equal keys map to the same shard, as do all null keys."""

    def score_child(child: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, child["name"]), 11) + 1) / float(
            1 << 53
        )
        return struct(
            (ln(uniform) / child["weight"]).alias("length"), child["node"].alias("node")
        )

    node = lit(0)
    for level in topology.levels():
        children = from_json(lit(json.dumps(level)), _LEVEL_TYPE)[node]
        node = array_max(transform(children, score_child))["node"]
    return node


def assign_shards(
    df: DataFrame, topology: Topology, key_column: str = "doc_id"
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the whole row, giving a pseudo-random order that is independent of partitioning. To
    avoid sorting a shard in a single task, it is split into hash ranges that are numbered separately and then offset by
    the sizes of the preceding ranges. This also spreads out hot keys. ``df`` is read twice and must not contain maps.

    Duplicate rows get consecutive slots, and empty input gives empty output. Existing `shard` and `slot` columns are
    replaced.
    """
    df = df.drop("shard", "slot")
    hash_column, range_column, offset_column = (
        unique_column_name(df, name) for name in ("ticket", "part", "before")
    )
    target_ranges = min(16 * get_shuffle_partitions(df.sparkSession), _MAX_SLOT_RANGES)
    range_bits = max(target_ranges // len(topology.shards), 1).bit_length() - 1

    sharded = df.withColumns(
        {
            hash_column: xxhash64(struct("*")),
            "shard": shard_for_key(col(key_column), topology),
        }
    )
    sharded = sharded.withColumn(
        range_column, shiftright(hash_column, 64 - range_bits) if range_bits else lit(0)
    )
    shard_window = Window.partitionBy("shard").orderBy(range_column)
    range_sizes = sharded.groupBy("shard", range_column).count()
    offsets = range_sizes.select(
        "shard",
        range_column,
        (F.sum("count").over(shard_window) - col("count")).alias(offset_column),
    )

    range_window = Window.partitionBy("shard", range_column).orderBy(
        hash_column, key_column
    )
    numbered = sharded.withColumn("slot", row_number().over(range_window) - 1).join(
        broadcast(offsets), ["shard", range_column]
    )
    input_columns = [col("`" + name.replace("`", "``") + "`") for name in df.columns]
    return numbered.select(
        *input_columns, "shard", (col("slot") + col(offset_column)).alias("slot")
    )

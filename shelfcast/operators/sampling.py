"""Deterministic random sampling.

Random values are a hash of a row's ID columns and a seed, so they do not depend on row order or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from shelfcast.operators.skew import null_safe_broadcast_join, route_hot_groups

DEFAULT_SEED = 42


def uniform(id_cols: Sequence[Column | str], seed: int, salt: str) -> Column:
    """Return a uniform value in [0, 1) determined by the row's ``id_cols``. Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(seed), lit(salt), *id_cols), 11) / float(
        2**53
    )


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Sample exactly ``sample_size`` rows uniformly from each group, keeping smaller groups in full.

    The rows with the lowest random values are selected. Hot groups first count these values in power-of-two buckets
    and shuffle only the lowest buckets needed to reach ``sample_size`` rows. ``df`` is scanned more than once.
    """

    def keep_lowest_buckets(hot_df: DataFrame) -> DataFrame:
        bucketed_df = hot_df.withColumn("_band", floor(log2(col("_draw") + 2.0**-53)))
        bucket_keys = [*keys, "_band"]
        preceding_count = F.sum("count").over(
            Window.partitionBy(*keys).orderBy("_band")
        ) - col("count")
        # Each group has at most 54 buckets.
        buckets_df = (
            bucketed_df.groupBy(*bucket_keys)
            .count()
            .withColumn("_below", preceding_count)
            .filter(col("_below") < sample_size)
        )
        return null_safe_broadcast_join(
            bucketed_df, buckets_df.select(*bucket_keys), bucket_keys
        ).drop("_band")

    randomized_df = df.withColumn("_draw", uniform([*keys, *id_cols], seed, "sample"))
    return (
        route_hot_groups(
            randomized_df,
            keys,
            ordinary=lambda regular_df: regular_df,
            hot=keep_lowest_buckets,
        )
        .withColumn(
            "_place",
            row_number().over(Window.partitionBy(*keys).orderBy("_draw", *id_cols)),
        )
        .filter(col("_place") <= sample_size)
        .select(*df.columns)
    )

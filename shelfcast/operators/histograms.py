"""Exact equal-width histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    when,
)

from shelfcast.functions.numbers import has_multiple_values, zero_if_null
from shelfcast.operators.skew import skew_aware_join
from shelfcast.sources.scratch import materialize


def compute_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    num_bins: Column,
    weight_col: str | None = None,
) -> DataFrame:
    """Return one row per group and ``bin``, including empty bins, with its count ``n`` and the group's range ``lo`` to ``hi``.

    The range spans the group's minimum to its maximum, and the last bin includes its upper edge. A constant group
    gets a range of width 1 centered on its value. ``num_bins`` may depend on the keys. ``df`` is scanned twice.
    """
    non_null_df = df.filter(col(value_col).isNotNull())
    margin = when(has_multiple_values(value_col), 0.0).otherwise(0.5)
    ranges_df = non_null_df.groupBy(*keys).agg(
        (F.min(value_col) - margin).alias("lo"), (F.max(value_col) + margin).alias("hi")
    )

    bin_index = floor(
        try_divide(num_bins * (col(value_col) - col("lo")), col("hi") - col("lo"))
    )
    bin_counts_df = (
        skew_aware_join(non_null_df, materialize(ranges_df), keys)
        .groupBy(
            *keys, "lo", "hi", least(bin_index, num_bins - 1).cast("int").alias("bin")
        )
        .agg(F.sum(weight_col or lit(1)).alias("n"))
    )
    return (
        bin_counts_df.groupBy(*keys, "lo", "hi")
        .agg(map_from_entries(collect_list(struct("bin", "n"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(0), num_bins - 1)))
        .select(
            *keys, "bin", "lo", "hi", zero_if_null(col("counts")[col("bin")]).alias("n")
        )
    )

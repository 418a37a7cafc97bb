"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module ranks values with a
cumulative sum of weights instead, which can spill to disk. Hot (skewed) groups avoid a full sort: a fine-grained
histogram identifies the buckets that contain the target ranks, and only the values in those buckets are shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, isnotnull, lit, log1p, signum, when

from shelfcast.functions.numbers import snap_to_zero, zero_if_null
from shelfcast.operators.scans import (
    GroupSum,
    RunningSum,
    with_window_measures,
    with_window_measures_unsliced,
)
from shelfcast.operators.skew import null_safe_broadcast_join, route_hot_groups
from shelfcast.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
OUTLIER_BOUND_TOLERANCE = 1e-9

# Buckets are 0.001 wide on a log scale, so all finite doubles map to at most 1.5 million buckets.
_BUCKETS_PER_LOG_UNIT = 1_000


def compute_value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return the total ``weight`` of each distinct non-null value per group, materialized for reuse.

    Sales values repeat so often that the result is much smaller than ``df``, which then needs only one scan.
    """
    return materialize(
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(_sum_weights(weight_col))
    )


def compute_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    weight_col: str | None = None,
) -> DataFrame:
    """Return one row per group with its non-null count ``n`` and one quantile column per entry of ``levels``.

    Quantile p is linearly interpolated at rank p * (n - 1) of the sorted values. ``weight_col`` holds frequency
    weights. ``df`` is scanned more than once, so materialize it first if it is expensive to compute.
    """
    calculator = _QuantileCalculator(keys, value_col, levels, weight_col)
    return route_hot_groups(
        df.filter(isnotnull(value_col)),
        keys,
        calculator.by_sorting,
        calculator.by_buckets,
    )


def with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    weight_col: str | None = None,
) -> DataFrame:
    """Drop rows with a null value and add each group's ``compute_quantiles`` columns, at the cost of one shuffle."""
    calculator = _QuantileCalculator(keys, value_col, levels, weight_col)
    return route_hot_groups(
        df.filter(isnotnull(value_col)),
        keys,
        calculator.attached_by_window,
        calculator.attached_by_join,
    )


def get_outlier_bounds(factor: float = IQR_MULTIPLIER) -> tuple[Column, Column]:
    """Return Tukey's lower and upper outlier bounds, computed from the columns ``q1`` and ``q3``."""
    margin = factor * (col("q3") - col("q1"))
    return col("q1") - margin, col("q3") + margin


def remove_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str | None = None,
    factor: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Keep the rows within their group's outlier bounds, adding ``lower_bound``, ``upper_bound`` and ``median``."""
    lower, upper = (
        snap_to_zero(bound, OUTLIER_BOUND_TOLERANCE)
        for bound in get_outlier_bounds(factor)
    )
    with_bounds_df = with_quantiles(df, keys, value_col, QUARTILES, weight_col).select(
        *df.columns,
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        col("q2").alias("median"),
    )
    return with_bounds_df.filter(
        col(value_col).between(
            col("lower_bound") - OUTLIER_BOUND_TOLERANCE,
            col("upper_bound") + OUTLIER_BOUND_TOLERANCE,
        )
    )


def _weight_column(weight_col: str | None) -> Column:
    return col(weight_col) if weight_col else lit(1)


def _sum_weights(weight_col: str | None) -> Column:
    return F.sum(_weight_column(weight_col)).alias("weight")


def _with_cumulative_weight(
    df: DataFrame, keys: Sequence[str], order_col: str, weight_col: str | None
) -> DataFrame:
    """Add the group's cumulative weight, including the current row (``_through``), and its total weight (``_n``)."""
    return with_window_measures_unsliced(
        df,
        keys,
        [order_col],
        _through=RunningSum(_weight_column(weight_col)),
        _n=GroupSum(_weight_column(weight_col)),
    )


@dataclass(frozen=True)
class _QuantileCalculator:
    """Computes the requested quantiles, with two strategies for regular groups and two for hot groups."""

    keys: Sequence[str]
    value: str
    levels: Mapping[str, float]
    weight: str | None

    def by_sorting(self, df: DataFrame) -> DataFrame:
        return (
            _with_cumulative_weight(df, self.keys, self.value, self.weight)
            .groupBy(*self.keys)
            .agg(*self._results())
        )

    def by_buckets(self, df: DataFrame) -> DataFrame:
        bucket_id = floor(
            signum(self.value) * log1p(F.abs(self.value)) * _BUCKETS_PER_LOG_UNIT
        )
        df = df.withColumn("_bucket", bucket_id)
        bucket_keys = [*self.keys, "_bucket"]
        histogram_df = _with_cumulative_weight(
            df.groupBy(*bucket_keys).agg(_sum_weights(self.weight)),
            self.keys,
            "_bucket",
            "weight",
        )

        end_rank = col("_through")
        start_rank = col("_through") - col("weight")
        contains_rank = [
            (start_rank <= ceil(rank)) & (floor(rank) < end_rank)
            for rank in self._positions()
        ]
        # This leaves at most two buckets per quantile level and hot group.
        target_buckets_df = histogram_df.filter(reduce(or_, contains_rank)).select(
            *bucket_keys, start_rank.alias("_before"), "_n"
        )

        candidates_df = null_safe_broadcast_join(df, target_buckets_df, bucket_keys)
        counts_df = compute_value_counts(
            candidates_df, [*self.keys, "_before", "_n"], self.value, self.weight
        )
        counts_df = with_window_measures(
            counts_df,
            [*self.keys, "_before"],
            [self.value],
            _within=RunningSum(col("weight")),
        )
        counts_df = counts_df.withColumn("_through", col("_before") + col("_within"))
        return counts_df.groupBy(*self.keys).agg(*self._results())

    def attached_by_window(self, df: DataFrame) -> DataFrame:
        result_cols = self._results(
            lambda agg: agg.over(Window.partitionBy(*self.keys))
        )
        return _with_cumulative_weight(df, self.keys, self.value, self.weight).select(
            *df.columns, *result_cols
        )

    def attached_by_join(self, df: DataFrame) -> DataFrame:
        return null_safe_broadcast_join(df, self.by_buckets(df), self.keys)

    def _positions(self) -> list[Column]:
        return [level * (col("_n") - 1) for level in self.levels.values()]

    def _results(
        self, over_group: Callable[[Column], Column] = lambda agg: agg
    ) -> list[Column]:
        def value_at(rank: Column) -> Column:
            return over_group(F.min(when(col("_through") > rank, col(self.value))))

        result_cols = [zero_if_null(over_group(F.max("_n"))).alias("n")]
        for name, rank in zip(self.levels, self._positions()):
            lower = value_at(floor(rank))
            upper = value_at(ceil(rank))
            result_cols.append(
                (lower + (upper - lower) * over_group(F.max(rank - floor(rank)))).alias(
                    name
                )
            )
        return result_cols

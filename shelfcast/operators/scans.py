"""Skew-tolerant ordered window functions that also handle groups too large for one task.

A regular group is a single window partition. A hot group is range-partitioned into contiguous slices.
Each slice is windowed independently, then adjusted by a small carry value aggregated from the group's other slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    reverse,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from shelfcast.functions.numbers import zero_if_null
from shelfcast.operators.skew import null_safe_broadcast_join, route_hot_groups
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.scratch import materialize

SortOrder = Sequence[Column | str]

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


class WindowMeasure(Protocol):
    """A window function that can be computed per slice and merged across slices."""

    def over(self, rows: WindowSpec) -> Column:
        """Apply the function over one ordered window partition."""

    def summary(self, rows_after: Column) -> Column:
        """Return a slice's partial aggregate. ``rows_after`` is the number of rows that follow a row in its slice."""

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry value from the partial aggregates of its group."""

    def continued(
        self, local_result: Column, carry: Column, row_number: Column
    ) -> Column:
        """Merge ``carry`` into the slice-local result of the row at ``row_number`` (one-based within the slice)."""


def _null_safe_add(first: Column, second: Column) -> Column:
    return coalesce(first + second, first, second)


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum of the non-null values, including the current row."""

    value: Column

    def over(self, rows: WindowSpec) -> Column:
        return F.sum(self.value).over(rows.rowsBetween(_START, 0))

    def summary(self, rows_after: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(slice_window.rowsBetween(_START, -1))

    def continued(
        self, local_result: Column, carry: Column, row_number: Column
    ) -> Column:
        return _null_safe_add(local_result, carry)


@dataclass(frozen=True)
class GroupSum:
    """Sum of a value over the entire group."""

    value: Column

    def over(self, rows: WindowSpec) -> Column:
        return F.sum(self.value).over(rows.rowsBetween(_START, _END))

    def summary(self, rows_after: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(slice_window.rowsBetween(_START, _END))

    def continued(
        self, local_result: Column, carry: Column, row_number: Column
    ) -> Column:
        return carry


@dataclass(frozen=True)
class RunningMax:
    """Cumulative maximum of the non-null values, including the current row."""

    value: Column

    def over(self, rows: WindowSpec) -> Column:
        return F.max(self.value).over(rows.rowsBetween(_START, 0))

    def summary(self, rows_after: Column) -> Column:
        return F.max(self.value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.max(summary).over(slice_window.rowsBetween(_START, -1))

    def continued(
        self, local_result: Column, carry: Column, row_number: Column
    ) -> Column:
        return greatest(local_result, carry)


@dataclass(frozen=True)
class RollingSum:
    """Sum of the non-null integers in the last ``length`` rows, including the current row; null if all are null."""

    value: Column
    length: int

    def over(self, rows: WindowSpec) -> Column:
        # Spark re-aggregates a sliding frame for every row. Subtracting two running totals is O(1) per row.
        def over_rolling_window(agg: Column) -> Column:
            lagged_total = agg.over(rows.rowsBetween(_START, -self.length))
            return agg.over(rows.rowsBetween(_START, 0)) - zero_if_null(lagged_total)

        return when(
            over_rolling_window(count(self.value)) > 0,
            over_rolling_window(F.sum(self.value)),
        )

    def summary(self, rows_after: Column) -> Column:
        entry = struct(rows_after.alias("age"), self.value.alias("value"))
        return sort_array(collect_list(when(rows_after < self.length, entry)))["value"]

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Return an array of the sums of the last 1, 2, ..., ``length`` rows before the slice."""

        def prefix_sum(values: Column, index: Column) -> Column:
            return aggregate(
                F.slice(values, 1, index + 1), lit(None).cast("long"), _null_safe_add
            )

        newest_first = flatten(
            reverse(
                collect_list(summary).over(slice_window.rowsBetween(-self.length, -1))
            )
        )
        return transform(array_repeat(newest_first, self.length), prefix_sum)

    def continued(
        self, local_result: Column, carry: Column, row_number: Column
    ) -> Column:
        return _null_safe_add(local_result, get(carry, self.length - row_number - 1))


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    sized_by: DataFrame | None = None,
    **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys``. ``order`` must be unique within each group.

    Hot groups are detected in ``sized_by``, a cheaper DataFrame with the same groups, which defaults to ``rows``.
    """
    return route_hot_groups(
        rows,
        keys,
        ordinary=lambda regular_df: with_window_measures_unsliced(
            regular_df, keys, order, **measures
        ),
        hot=lambda hot_df: with_window_measures_sliced(hot_df, keys, order, **measures),
        sized_by=sized_by,
    )


def with_window_measures_unsliced(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **measures: WindowMeasure
) -> DataFrame:
    """Like ``with_window_measures``, for groups that are known to fit in a single task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: measure.over(window) for name, measure in measures.items()}
    )


def with_window_measures_sliced(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **measures: WindowMeasure
) -> DataFrame:
    """Like ``with_window_measures``, but always range-partitions into slices, so groups can be of any size."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    slice_keys = ["_range", *keys]
    partitioned_df = rows.repartitionByRange(
        num_partitions, *keys, *order
    ).sortWithinPartitions(*keys, *order)
    partitioned_df = partitioned_df.withColumns(
        {"_range": spark_partition_id(), "_position": monotonically_increasing_id()}
    )
    # Range boundaries come from sampling, so materialize to guarantee that every pass below sees the same slices.
    sliced_df = materialize(partitioned_df)

    row_number = RunningSum(lit(1))
    local_df = with_window_measures_unsliced(
        sliced_df.repartitionById(num_partitions, "_range"),
        slice_keys,
        ["_position"],
        _place=row_number,
        **measures
    )
    result_cols = [
        measure.continued(col(name), col("_carry")[name], col("_place")).alias(name)
        for name, measure in measures.items()
    ]
    # Safe to broadcast: there is one slice per range partition, plus one for each hot group that starts mid-partition.
    return null_safe_broadcast_join(
        local_df, _compute_slice_carries(sliced_df, keys, measures), slice_keys
    ).select(*rows.columns, *result_cols)


def _compute_slice_carries(
    sliced_df: DataFrame, keys: Sequence[str], measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    """Return one row per slice with a ``_carry`` struct holding each measure's carry from the group's other slices."""
    slice_keys = ["_range", *keys]
    slice_window = Window.partitionBy(*keys).orderBy("_range")
    slice_ends_df = sliced_df.groupBy(*slice_keys).agg(F.max("_position").alias("_end"))
    summary_aggs = [
        measure.summary(col("_end") - col("_position")).alias(name)
        for name, measure in measures.items()
    ]
    carry = struct(
        *[
            measure.carry(col(name), slice_window).alias(name)
            for name, measure in measures.items()
        ]
    )
    summaries_df = (
        null_safe_broadcast_join(sliced_df, slice_ends_df, slice_keys)
        .groupBy(*slice_keys)
        .agg(*summary_aggs)
    )
    return summaries_df.select(*slice_keys, carry.alias("_carry"))

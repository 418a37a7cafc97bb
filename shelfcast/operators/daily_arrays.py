"""Time series stored as dense arrays with one element per calendar day.

Rows are aggregated to daily values first, so array size depends on the date range, not on the number of records.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    date_diff,
    flatten,
    floor,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    zip_with,
)

from shelfcast.columns import DAYS_PER_WEEK
from shelfcast.functions.numbers import zero_if_null
from shelfcast.operators.packed_arrays import pack_weeks
from shelfcast.session import get_shuffle_partitions


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of consecutive dates."""

    first: date
    last: date

    @classmethod
    def covering(cls, df: DataFrame) -> DayRange:
        """Return the range from the earliest to the latest ``date`` in ``df``, or an empty range if it has no rows."""
        min_date, max_date = df.agg(F.min("date"), F.max("date")).first()
        return (
            cls(min_date, max_date)
            if min_date
            else cls(date(1970, 1, 2), date(1970, 1, 1))
        )

    @classmethod
    def around(
        cls, start_dates: Iterable[date], lookback_days: int, horizon_days: int
    ) -> DayRange:
        """Return the range covering ``lookback_days`` before each start date and ``horizon_days`` starting on it."""
        start_dates = list(start_dates)
        return cls(
            min(start_dates) - timedelta(lookback_days),
            max(start_dates) + timedelta(horizon_days - 1),
        )

    @classmethod
    def before(cls, cutoff: date) -> DayRange:
        return cls(date.min, cutoff - timedelta(1))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def dates(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``date`` in the range."""
        date_col = date_add(lit(self.first), col("id").cast("int"))
        return spark.range(len(self), numPartitions=1).select(date_col.alias("date"))

    def holds(self, date_col: str) -> Column:
        return col(date_col).between(self.first, self.last)

    def index(self, date_col: Column | str) -> Column:
        """Return the zero-based index of a date within the range."""
        return date_diff(date_col, lit(self.first))


ALL_DAYS = DayRange(date.min, date.max)


@dataclass(frozen=True)
class DailyAggregation:
    """A per-day aggregation of ``value``. ``aggregate`` must ignore nulls; days without a value default to 0."""

    aggregate: Callable[[Column], Column]
    value: Column

    def of_week(self, weekday: Column) -> Column:
        """Aggregate a week into an array of seven daily values, indexed by the zero-based ``weekday``."""
        return array(
            *[
                zero_if_null(self.aggregate(when(weekday == day, self.value)))
                for day in range(DAYS_PER_WEEK)
            ]
        )


def daily_means(*columns: str) -> dict[str, DailyAggregation]:
    """Return the default aggregation for each column: the daily mean, so duplicate records are averaged, not summed."""
    return {name: DailyAggregation(avg, col(name)) for name in columns}


def daily_presence() -> DailyAggregation:
    """Return an indicator aggregation that is 1 on days with at least one row."""
    return DailyAggregation(F.max, lit(1))


def to_daily_arrays(
    df: DataFrame,
    keys: Sequence[str],
    day_range: DayRange,
    aggs: Mapping[str, DailyAggregation],
    **flags: Column,
) -> DataFrame:
    """Return one row per group of ``keys``, with an array over ``day_range`` for each entry of ``aggs``.

    Each condition in ``flags`` becomes a boolean column that is true if any row in the group meets it, even outside
    ``day_range``. Rows are pre-aggregated by week, which leaves a seventh as many to sort and collect.
    """
    weekly_df = _aggregate_by_week(df, keys, day_range, aggs, flags)
    defaults = dict.fromkeys(aggs, array_repeat(lit(0), DAYS_PER_WEEK))
    arrays_df = _collect_dense_arrays(
        weekly_df,
        keys,
        col("_week"),
        math.ceil(len(day_range) / DAYS_PER_WEEK),
        defaults,
        *_aggregate_flags(flags),
    )
    return arrays_df.withColumns(
        {name: F.slice(flatten(name), 1, len(day_range)) for name in aggs}
    )


def to_packed_arrays(
    df: DataFrame,
    keys: Sequence[str],
    day_range: DayRange,
    aggs: Mapping[str, DailyAggregation],
) -> DataFrame:
    """Like ``to_daily_arrays``, but with packed arrays, which are much cheaper to build, store and read for long ranges."""
    weekly_df = _aggregate_by_week(df, keys, day_range, aggs, {}).withColumn(
        "day", col("_week") * DAYS_PER_WEEK
    )
    element_types = {
        name: weekly_df.schema[name].dataType.elementType.simpleString()
        for name in aggs
    }
    return pack_weeks(weekly_df, keys, len(day_range), element_types)


def _aggregate_flags(flags: Iterable[str]) -> list[Column]:
    return [bool_or(name).alias(name) for name in flags]


def _aggregate_by_week(
    df: DataFrame,
    keys: Sequence[str],
    day_range: DayRange,
    aggs: Mapping[str, DailyAggregation],
    flags: Mapping[str, Column],
) -> DataFrame:
    """Compute, per group and ``_week``, seven daily values for each of ``aggs`` and whether any row meets each flag."""
    # Rows outside the range get a null week, so partial aggregation reduces them to one row per group before the shuffle.
    day_index = when(day_range.holds("date"), day_range.index("date"))
    return (
        df.withColumns(
            {
                **flags,
                "_week": floor(day_index / DAYS_PER_WEEK).cast("int"),
                "_weekday": day_index % DAYS_PER_WEEK,
            }
        )
        .groupBy(*keys, "_week")
        .agg(
            *[agg.of_week(col("_weekday")).alias(name) for name, agg in aggs.items()],
            *_aggregate_flags(flags),
        )
        # The data is small but expensive to slice into windows later, so AQE must not coalesce the partitions by size.
        .repartition(get_shuffle_partitions(df.sparkSession), *keys)
    )


def _collect_dense_arrays(
    df: DataFrame,
    keys: Sequence[str],
    index: Column,
    length: int,
    defaults: Mapping[str, Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Collect each column in ``defaults`` into a gap-filled array per group, ordered by ``index``, and add ``extra_aggs``."""
    dtypes = dict(df.dtypes)
    defaults = {name: default.cast(dtypes[name]) for name, default in defaults.items()}
    entry = struct(
        index.alias("_index"),
        *[coalesce(name, default).alias(name) for name, default in defaults.items()],
    )
    default_entry = struct(
        lit(-1).alias("_index"),
        *[default.alias(name) for name, default in defaults.items()],
    )
    sorted_entries = sort_array(collect_list(when(index.isNotNull(), entry)))
    grouped_df = df.groupBy(*keys).agg(sorted_entries.alias("_found"), *extra_aggs)

    def gap_size(pos: Column) -> Column:
        """Count the missing entries before the one at ``pos``, or after the last one if ``pos`` is past the end."""
        current_index, previous_index = (
            get("_found", i)["_index"] for i in (pos, pos - 1)
        )
        return (
            coalesce(current_index, lit(length)) - coalesce(previous_index, lit(-1)) - 1
        )

    def pad_segment(start: Column, size: Column) -> Column:
        return concat(
            array_repeat(default_entry, gap_size(start)),
            F.slice("_found", start + 1, size),
        )

    segmented_df = grouped_df.withColumn(
        "_edges",
        get_segment_boundaries(F.size("_found"), lambda pos: gap_size(pos) > 0),
    )
    dense_entries = concat(
        flat_map_segments("_edges", pad_segment),
        array_repeat(default_entry, gap_size(F.size("_found"))),
    )
    arrays = [col("_all")[name].alias(name) for name in defaults]
    return segmented_df.withColumn("_all", dense_entries).select(
        *grouped_df.drop("_found").columns, *arrays
    )


def get_segment_boundaries(
    length: Column, is_start: Callable[[Column], Column]
) -> Column:
    """Return the segment boundaries of an array: 0, each index where ``is_start`` is true, and ``length``."""
    return F.filter(
        sequence(lit(0), length),
        lambda pos: (pos == 0) | (pos == length) | is_start(pos),
    )


def flat_map_segments(
    boundaries_col: str, map_segment: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``map_segment`` to the start index and size of each segment and concatenate the resulting arrays.

    Spark interprets lambdas instead of compiling them, so copying whole segments is much cheaper than mapping each day.
    """
    starts, ends = (
        F.slice(boundaries_col, pos, F.size(boundaries_col) - 1) for pos in (1, 2)
    )
    return flatten(
        zip_with(starts, ends, lambda start, end: map_segment(start, end - start))
    )


def build_calendar_arrays(
    calendar_df: DataFrame, day_range: DayRange, columns: Mapping[str, Column]
) -> Column:
    """Build a struct of daily arrays as a scalar subquery. ``calendar_df`` must have at most one row per date."""
    daily_df = (
        day_range.dates(calendar_df.sparkSession)
        .join(calendar_df, "date", "left")
        .withColumns(dict(columns))
    )
    sorted_entries = sort_array(collect_list(struct("date", *columns)))
    return daily_df.agg(
        struct(*[sorted_entries[name].alias(name) for name in columns])
    ).scalar()


def collect_calendar_arrays(
    calendar_df: DataFrame, day_range: DayRange, columns: Mapping[str, Column]
) -> dict[str, np.ndarray]:
    """Collect ``build_calendar_arrays`` as float arrays for use in task closures. Their size depends only on ``day_range``."""
    (arrays,) = (
        calendar_df.sparkSession.range(0, 1, 1, 1)
        .select(build_calendar_arrays(calendar_df, day_range, columns))
        .first()
    )
    return {name: np.array(arrays[name], float) for name in columns}


def reindex_daily_array(
    values: Column | str, source_range: DayRange, target_range: DayRange
) -> Column:
    """Reindex a daily array from ``source_range`` to ``target_range``, filling days outside the source with 0."""
    left_pad = min(
        max((source_range.first - target_range.first).days, 0), len(target_range)
    )
    offset = max((target_range.first - source_range.first).days, 0)
    overlap_days = max(min(len(source_range) - offset, len(target_range) - left_pad), 0)
    overlap = F.slice(values, offset + 1, overlap_days)
    if overlap_days == len(target_range):
        return overlap
    return concat(
        array_repeat(lit(0), left_pad),
        overlap,
        array_repeat(lit(0), len(target_range) - left_pad - overlap_days),
    )

"""Time-based splits: the prediction start dates used for training, validation and test."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    size,
)

from shelfcast.columns import HORIZON_DAYS, SERIES_KEYS
from shelfcast.operators.daily_arrays import ALL_DAYS, DayRange
from shelfcast.operators.distinct_days import count_distinct_days
from shelfcast.sources.schemas import create_small_df
from shelfcast.sources.tables import Tables

SPLITS = ["train", "val", "test"]
ACTIVE_SINCE = date(2016, 1, 1)


class LeakageError(ValueError):
    """Raised when the target dates of two splits overlap."""


@dataclass(frozen=True)
class SplitPlan:
    """The prediction start dates of each split's windows.

    Training uses ``offsets`` start dates, going back from ``train_start`` in steps of ``step_days``. If
    ``active_since`` is set, it uses only series with a sales record between that date and ``train_start``.
    """

    train_start: date
    val_start: date
    test_start: date
    offsets: int = 20
    step_days: int = 7
    active_since: date | None = ACTIVE_SINCE

    @classmethod
    def ending_at(cls, test_start: date) -> SplitPlan:
        """Create a leakage-free plan in which training and validation each end the day before the next split begins."""
        return cls(
            test_start - timedelta(2 * HORIZON_DAYS),
            test_start - timedelta(HORIZON_DAYS),
            test_start,
        )

    def starts(self, split: str) -> list[date]:
        if split == "train":
            return [
                self.train_start - timedelta(self.step_days * offset)
                for offset in range(self.offsets)
            ]
        return [{"val": self.val_start, "test": self.test_start}[split]]

    def days(self, history: int, splits: Sequence[str] = SPLITS) -> DayRange:
        """Return the date range covered by the windows of ``splits``."""
        return DayRange.around(
            [start for split in splits for start in self.starts(split)],
            history,
            HORIZON_DAYS,
        )

    @property
    def active_days(self) -> DayRange:
        """The date range in which a sales record qualifies its series for training."""
        return (
            DayRange(self.active_since, self.train_start)
            if self.active_since
            else ALL_DAYS
        )

    def makes_active(self) -> Column:
        """Return a predicate matching the sales records that qualify their series for training."""
        return self.active_days.holds("date") if self.active_since else lit(True)

    def shared_days(self) -> dict[tuple[str, str], list[date]]:
        """Return the overlapping target dates for each pair of splits."""

        def get_target_dates(split: str) -> set[date]:
            return {
                start + timedelta(day)
                for start in self.starts(split)
                for day in range(HORIZON_DAYS)
            }

        return {
            (first, second): sorted(get_target_dates(first) & get_target_dates(second))
            for first, second in combinations(SPLITS, 2)
        }

    def require_no_leakage(self) -> None:
        for (first, second), days in self.shared_days().items():
            if days:
                raise LeakageError(
                    f"{first} and {second} share {len(days)} target days, from {days[0]} to {days[-1]}."
                )


# 'standard' is kept for comparison with earlier experiments although its validation and test windows overlap.
# 'submission' forecasts the unlabelled period. 'disjoint' is used to train and test the forecasters.
PRESETS = {
    "standard": SplitPlan(date(2017, 7, 9), date(2017, 7, 25), date(2017, 7, 26)),
    "submission": SplitPlan(
        date(2017, 7, 5),
        date(2017, 7, 26),
        date(2017, 8, 16),
        offsets=16,
        active_since=None,
    ),
    "disjoint": SplitPlan.ending_at(date(2017, 7, 26)),
}


def active_series(
    spark: SparkSession, data_dir: str, plan: SplitPlan = PRESETS["standard"]
) -> DataFrame:
    """Return the series with sales records in the training range, with the count and span of their distinct dates."""
    return count_distinct_days(
        Tables(spark, data_dir).train.filter(plan.makes_active()), SERIES_KEYS
    )


def split_leakage_check(
    spark: SparkSession,
    data_dir: str,
    presets: dict[str, SplitPlan] = PRESETS,
    strict: bool = False,
) -> DataFrame:
    """Count the overlapping target dates and the affected sales records and series, per preset and pair of splits.

    If ``strict`` is set, raise ``LeakageError`` instead when a preset has an overlap.
    """
    if strict:
        for plan in presets.values():
            plan.require_no_leakage()
    pairs = [
        (name, *splits, days)
        for name, plan in presets.items()
        for splits, days in plan.shared_days().items()
    ]
    overlaps = create_small_df(
        spark, pairs, "preset string, split_a string, split_b string, days array<date>"
    )
    pair_keys = ["preset", "split_a", "split_b"]
    overlap_dates = sorted({day for *_, days in pairs for day in days})

    sales = Tables(spark, data_dir).train.filter(
        col("date").isin(overlap_dates) & isnotnull("sales")
    )
    affected_counts = (
        sales.join(overlaps.withColumn("date", explode("days")), "date")
        .groupBy(*pair_keys)
        .agg(
            count("*").alias("shared_rows"),
            count_distinct(*SERIES_KEYS).alias("shared_series"),
        )
    )
    overlap_sizes = overlaps.select(
        *pair_keys, size("days").alias("shared_days"), (size("days") > 0).alias("leaks")
    )
    return overlap_sizes.join(affected_counts, pair_keys, "left").fillna(0)

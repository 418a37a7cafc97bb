"""Promotion history features per series, over row-based or calendar-day windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_diff, lit, unix_date, when

from shelfcast.columns import HOLIDAY_ATTRIBUTES, SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.functions.numbers import zero_if_null
from shelfcast.operators.scans import (
    RunningMax,
    RunningSum,
    RollingSum,
    with_window_measures,
)
from shelfcast.operators.skew import route_hot_groups
from shelfcast.plans.features.holidays import with_holiday_copies
from shelfcast.sources.tables import Tables

PROMO_WINDOWS = (7, 30)
NEVER_PROMOTED = -1


def promo_date() -> Column:
    """Return the row's date if exactly one item is on promotion, the condition used by ``days_since_last_promo``."""
    return when(col("onpromotion") == 1, col("date"))


def days_since(event_date: Column | str, date: Column | str = "date") -> Column:
    return coalesce(date_diff(date, event_date), lit(NEVER_PROMOTED))


def with_promo_history(
    df: DataFrame, order: Sequence[str], sized_by: DataFrame | None = None
) -> DataFrame:
    """Add the row number ``row_no`` and the promotion history features, partitioned by series and split.

    ``promo_roll_sum_7`` and ``promo_roll_sum_30`` span rows, not days: holiday duplicates and repeated sales records
    count towards the window, missing days do not. ``days_since_last_promo`` requires exactly one promoted item,
    ``days_since_any_promo`` at least one.
    """
    rolling_sums = {
        f"promo_roll_sum_{size}": RollingSum(col("onpromotion"), size)
        for size in PROMO_WINDOWS
    }
    last_promo_dates = {
        "days_since_last_promo": RunningMax(promo_date()),
        "days_since_any_promo": RunningMax(when(col("onpromotion") >= 1, col("date"))),
    }
    windowed = with_window_measures(
        df,
        [*SERIES_KEYS, "split"],
        order,
        sized_by,
        row_no=RunningSum(lit(1)),
        **rolling_sums,
        **last_promo_dates,
    )
    return windowed.withColumns(
        {name: col(name).cast("double") for name in rolling_sums}
        | {name: days_since(name) for name in last_promo_dates}
    )


def build_promo_features(
    sales: DataFrame, holidays: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Expand ``sales`` into its holiday duplicates and add the promotion history features."""
    expanded = with_holiday_copies(sales, holidays).drop(*HOLIDAY_ATTRIBUTES)
    return with_promo_history(
        expanded, ["date", "id", "copy_no"], sales if sized_by is None else sized_by
    )


def with_promo_calendar(df: DataFrame) -> DataFrame:
    """Add ``promo_sum_7d``, ``promo_sum_30d`` and ``days_since_last_promo`` over whole calendar days.

    Regular series are windowed directly. Skewed series (hot keys) are pre-aggregated to one row per day.
    """
    epoch_day = unix_date("date")
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy(epoch_day)

    def running_total(lag_days: int) -> Column:
        return zero_if_null(
            F.sum("onpromotion").over(
                series_window.rangeBetween(Window.unboundedPreceding, -lag_days)
            )
        )

    # Subtracting running totals keeps the cost independent of the number of rows in a window frame.
    features = {
        f"promo_sum_{days}d": running_total(0) - running_total(days)
        for days in PROMO_WINDOWS
    }
    features["days_since_last_promo"] = days_since(
        F.max("promo_date").over(series_window)
    )

    def join_daily_features(series: DataFrame) -> DataFrame:
        daily = series.groupBy(*SERIES_DAY_KEYS).agg(
            F.sum("onpromotion").alias("onpromotion"),
            F.max("promo_date").alias("promo_date"),
        )
        return series.join(
            daily.withColumns(features).select(*SERIES_DAY_KEYS, *features),
            SERIES_DAY_KEYS,
        )

    promo_df = df.withColumn("promo_date", promo_date())
    return route_hot_groups(
        promo_df,
        SERIES_KEYS,
        lambda series: series.withColumns(features),
        join_daily_features,
    ).drop("promo_date")


def promo_rolling_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row of the merged table with its series' 7-row and 30-row rolling promotion sums."""
    tables = Tables(spark, data_dir)
    return build_promo_features(tables.sales, tables.holidays).select(
        "split",
        "id",
        "copy_no",
        "date",
        *SERIES_KEYS,
        "onpromotion",
        "promo_roll_sum_7",
        "promo_roll_sum_30",
    )


def days_since_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every train and test row with the days since its series was last promoted, or -1 if it never was."""
    df = with_promo_history(Tables(spark, data_dir).sales, order=["date", "id"])
    return df.select(
        "split",
        "id",
        "date",
        *SERIES_KEYS,
        "days_since_last_promo",
        "days_since_any_promo",
    )


def promo_calendar_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotion history over calendar-day windows that span the train/test boundary."""
    df = with_promo_calendar(Tables(spark, data_dir).sales)
    return df.select(
        "split",
        "id",
        "date",
        *SERIES_KEYS,
        "promo_sum_7d",
        "promo_sum_30d",
        "days_since_last_promo",
    )

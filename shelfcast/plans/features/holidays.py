"""Joins between the holiday calendar and sales rows.

A date can have several calendar entries, so the join fans out: the merged table contains each sales row once per
entry. Statistics over the merged table count each of these *holiday duplicates*.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    date_diff,
    explode,
    floor,
    lag,
    row_number,
    sequence,
    unix_date,
    when,
)

from shelfcast.columns import HOLIDAY_ATTRIBUTES
from shelfcast.functions.numbers import indicator, zero_if_null
from shelfcast.sources.tables import Tables

HOLIDAY_TYPE = "Holiday"

# At this bin size, all dates up to the year 9999 fit in about 114,000 bins.
_RANGE_JOIN_BIN_DAYS = 32


def is_holiday() -> Column:
    """Return 1 if ``holiday_type`` is exactly 'Holiday', regardless of locale or transfer status, else 0."""
    return indicator(col("holiday_type") == HOLIDAY_TYPE)


def _holiday_sort_order() -> list[Column]:
    return [asc_nulls_last(name) for name in HOLIDAY_ATTRIBUTES]


def with_holiday_copies(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Repeat each row once per calendar entry on its date, adding the entry's attributes and a ``copy_no``."""
    copy_no = row_number().over(
        Window.partitionBy("date").orderBy(*_holiday_sort_order())
    )
    entries = holidays.select("date", copy_no.alias("copy_no"), *HOLIDAY_ATTRIBUTES)
    return df.join(entries, "date", "left").fillna({"copy_no": 1})


def count_rows_by_calendar_entry(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return the merged table's row count ``n_rows`` for each date in ``sales`` and each ``copy_no``."""
    return with_holiday_copies(
        sales.groupBy("date").agg(count("*").alias("n_rows")), holidays
    )


def with_copy_count(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the holiday duplicate count ``copies`` as a weight, so that aggregations can avoid the join fan-out."""
    counts = holidays.groupBy("date").agg(count("*").alias("copies"))
    return df.join(counts, "date", "left").fillna({"copies": 1})


def with_single_holiday(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Join at most one calendar entry per date, preferring type 'Holiday', and add the entry count ``n_events``."""
    priority_window = Window.partitionBy("date").orderBy(
        is_holiday().desc(), *_holiday_sort_order()
    )
    full_window = priority_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    deduplicated = (
        holidays.withColumns(
            {
                "place": row_number().over(priority_window),
                "n_events": count("*").over(full_window),
            }
        )
        .filter(col("place") == 1)
        .select("date", *HOLIDAY_ATTRIBUTES, "n_events")
    )
    joined = df.join(deduplicated, "date", "left")
    return joined.withColumns(
        {"n_events": zero_if_null("n_events"), "is_holiday": is_holiday()}
    )


def with_holiday_distance(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``days_to_holiday`` and ``days_from_holiday`` using a forward and backward as-of join.

    Each interval between consecutive holidays is exploded into the date bins it overlaps. This turns the as-of join
    into an equi-join against a table that stays small even if a year was mistyped. After the last holiday,
    ``days_to_holiday`` is null. Up to the first holiday, ``days_from_holiday`` is relative to it and so is 0 or negative.
    """

    def date_bin(date_col: str) -> Column:
        return floor(unix_date(date_col) / _RANGE_JOIN_BIN_DAYS)

    holiday_dates = holidays.filter(is_holiday() == 1).select(
        col("date").alias("next_holiday")
    )
    intervals = (
        holiday_dates.withColumn(
            "previous_holiday", lag("next_holiday").over(Window.orderBy("next_holiday"))
        )
        .filter(col("previous_holiday") < col("next_holiday"))
        .withColumn(
            "block",
            explode(sequence(date_bin("previous_holiday"), date_bin("next_holiday"))),
        )
    )
    in_interval = (col("previous_holiday") < col("date")) & (
        col("date") <= col("next_holiday")
    )
    first_holiday, last_holiday = (
        holiday_dates.agg(agg_fn("next_holiday")).scalar() for agg_fn in (F.min, F.max)
    )
    next_holiday = coalesce(
        "next_holiday", when(col("date") <= first_holiday, first_holiday)
    )
    previous_holiday = coalesce(
        "previous_holiday",
        when(col("date") > last_holiday, last_holiday),
        first_holiday,
    )
    return df.join(
        broadcast(intervals), (date_bin("date") == col("block")) & in_interval, "left"
    ).select(
        *df.columns,
        date_diff(next_holiday, "date").alias("days_to_holiday"),
        date_diff("date", previous_holiday).alias("days_from_holiday"),
    )


def holiday_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every train and test row with the days until the next holiday and since the previous one."""
    tables = Tables(spark, data_dir)
    return with_holiday_distance(
        tables.sales.select("split", "id", "date"), tables.holidays
    )


def single_holiday_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every train and test row to at most one calendar entry, keeping ids unique and avoiding double counting."""
    tables = Tables(spark, data_dir)
    df = with_single_holiday(tables.sales, tables.holidays)
    return df.select(
        "split", "id", "date", *HOLIDAY_ATTRIBUTES, "n_events", "is_holiday"
    )
